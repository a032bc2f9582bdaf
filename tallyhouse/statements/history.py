"""Maintain the append-only history of statement records, loading each file exactly once."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.config import BUSINESS_DATE
from tallyhouse.functions.times import moment
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.statement_files import (
    TableStatementSource,
    StatementSource,
    get_day_dir,
    get_statement_source,
)
from tallyhouse.sources.tables import Table
from tallyhouse.statements.records import (
    LOG_COLUMNS,
    RECORDS_SQL,
    build_date_format_repairs,
    parse_records,
    sifted,
)

HISTORY_COLUMNS = ("file_path", "file_day", *LOG_COLUMNS)


class FileClaim(NamedTuple):
    """Lines from files not yet loaded into a table, and the commit label that must be used to write them."""

    lines: DataFrame
    label: str


def claim_new_files(
    source: StatementSource | DataFrame,
    target: Table,
    delivered_before: date | None = None,
    last_file_day: date | None = None,
) -> FileClaim | None:
    """Claim and read only the files not yet loaded into `target`. Return None if it is up to date.

    A manifest table next to the target tracks loaded files. Each load records its files there under the next load
    number, then writes the target under the same number. If it fails between the two writes, the next load reuses
    that number and replaces its manifest entries.
    """
    label = str(int(target.label() or 0) + 1)
    manifest = Table(
        target.spark, f"{target.path}_files", "file_path string, load string"
    )
    source = TableStatementSource(source) if isinstance(source, DataFrame) else source
    files = source.files
    if last_file_day is not None:
        files = files.where(
            col("file_path") < get_day_dir(last_file_day + timedelta(days=1))
        )
    if delivered_before is not None:
        files = files.where(col("delivered_at") < moment(delivered_before))
    if target.exists():
        files = files.join(
            manifest.read().where(col("load") != label), "file_path", "anti"
        )
    manifest.append(files.select("file_path", lit(label).alias("load")), label)

    claimed_files = manifest.read().where(col("load") == label)
    if target.exists() and claimed_files.isEmpty():
        return None
    return FileClaim(source.lines_of(claimed_files), label)


def append_statements(
    source: StatementSource | DataFrame,
    output_dir: str,
    delivered_before: date | None = None,
    date_format: str | None = None,
    last_file_day: date | None = None,
) -> Table:
    """Append valid records from new files to the history in `output_dir`, and invalid ones to its rejects table."""
    history = Table(source.sparkSession, f"{output_dir}/statement_history")
    with scratch_scope():
        if claim := claim_new_files(source, history, delivered_before, last_file_day):
            with sifted(
                parse_records(claim.lines, build_date_format_repairs(date_format))
            ) as (valid, rejected):
                Table(history.spark, f"{history.path}_rejects").append(
                    rejected, claim.label
                )
                history.append(valid.select(*HISTORY_COLUMNS), claim.label)
    return history


def statement_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    cutoff: date = BUSINESS_DATE,
) -> DataFrame:
    """Append statement records for all virtual accounts to the history, loading each file exactly once.

    Load the files delivered before `cutoff`, then the remaining files, then repeat the second load to simulate a
    scheduler retry. Return the full history.
    """
    source = get_statement_source(spark, data_dir, statement_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    append_statements(source, base_dir, delivered_before=cutoff)
    append_statements(source, base_dir)
    return append_statements(source, base_dir).read()


STATEMENT_HISTORY_SQL = (
    f"WITH {RECORDS_SQL} SELECT {', '.join(HISTORY_COLUMNS)} FROM good_records"
)
