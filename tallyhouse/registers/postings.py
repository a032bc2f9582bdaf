"""Bank postings, deduplicated across overlapping statement files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from tallyhouse.config import BUSINESS_DATE
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.statement_files import StatementSource, get_statement_source
from tallyhouse.sources.tables import KeyedTable, Table
from tallyhouse.statements.history import claim_new_files
from tallyhouse.statements.records import RECORDS_SQL, parse_records, sifted

_MERGE_KEYS = ("cod_account_number", "bank_reference_number")
_PRECEDENCE_COLUMNS = ("delivered_at", "file_path", "line_no")
_VALUE_COLUMNS = (
    "transaction_date",
    "value_date",
    "narration",
    "drcr_flag",
    "amount",
    "running_balance",
)


@scratch_scope()
def merge_statements(
    source: StatementSource | DataFrame,
    folder: str,
    delivered_before: date | None = None,
) -> KeyedTable:
    """Upsert new files into the postings table in `folder`, keeping the last delivered record per key.

    `copies` counts all records for the key. Invalid records go to the rejects table, as do records missing the
    account number or bank reference, which get the reason 'key'.
    """
    postings = KeyedTable(
        source.sparkSession, f"{folder}/statement_postings", _MERGE_KEYS
    )
    batch = claim_new_files(source, postings, delivered_before)
    if batch is None:
        return postings
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in _MERGE_KEYS))
    records = parse_records(batch.lines).withColumn(
        "reason", coalesce("reason", when(has_null_key, "key"))
    )
    with sifted(
        records.select(
            *_MERGE_KEYS, *_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS, "line", "reason"
        )
    ) as (valid_rows, rejected_rows):
        Table(postings.spark, f"{postings.path}_rejects").append(
            rejected_rows, batch.label
        )
        merged = (
            postings.with_stored(valid_rows.withColumn("copies", lit(1)))
            .groupBy(*_MERGE_KEYS)
            .agg(
                F.max(struct(*_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS)).alias("winner"),
                F.sum("copies").alias("copies"),
            )
        )
        postings.upsert(merged.select(*_MERGE_KEYS, "winner.*", "copies"), batch.label)
    return postings


def statement_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    cutoff: date = BUSINESS_DATE,
) -> DataFrame:
    """Merge overlapping statement files into a deduplicated table of bank postings, and return it.

    Files delivered before `cutoff` form the initial load. The rest are merged twice to exercise idempotency.
    """
    source = get_statement_source(spark, data_dir, statement_dir)
    folder = resolve_output_dir(spark, output_dir)
    merge_statements(source, folder, delivered_before=cutoff)
    merge_statements(source, folder)
    return merge_statements(source, folder).read().drop("delivered_at", "line_no")


MERGED_POSTINGS_SQL = f"""
WITH {RECORDS_SQL}
SELECT cod_account_number, bank_reference_number, file_path, {", ".join(_VALUE_COLUMNS)}, count(*) OVER posting AS copies
FROM good_records WHERE cod_account_number IS NOT NULL AND bank_reference_number IS NOT NULL
WINDOW posting AS (PARTITION BY cod_account_number, bank_reference_number)
QUALIFY 1 = row_number() OVER (posting ORDER BY delivered_at DESC, file_path DESC, line_no DESC)"""
