"""Quarantine invalid statement records and replay those rejected because of a known format change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace

from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.sources.tables import publish
from tallyhouse.statements.records import (
    RECORDS_SQL,
    TYPED_FIELDS_SQL,
    parse_records,
    get_rejected_records,
    sifted,
)

QUARANTINE_TABLE = "statement_quarantine"
RELEASED_TABLE = "statement_released"
RELEASED_COLUMNS = (
    "file_path",
    "line_no",
    "transaction_date",
    "cod_account_number",
    "narration",
    "value_date",
    "drcr_flag",
    "amount",
    "running_balance",
    "bank_reference_number",
)


def statement_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement_dir: str | None = None,
) -> DataFrame:
    """Validate all statement files against the declared schema and quarantine each invalid record with its reason."""
    return publish(
        get_rejected_records(parse_records(read_lines(spark, data_dir, statement_dir))),
        output_dir,
        QUARANTINE_TABLE,
    )


def _build_known_repairs() -> dict[str, Column]:
    """Build repairs for known formats only: day-first timestamps without seconds, digit grouping and 'CR' balances."""
    day_first_pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
    return {
        "transaction_date": regexp_replace(
            "transaction_date", day_first_pattern, "$3-$2-$1 $4:00"
        ),
        "amount": expr("nullif(replace(amount, ',', ''), '')"),
        "running_balance": expr(
            r"nullif(regexp_replace(replace(running_balance, ',', ''), r' CR\z', ''), '')"
        ),
    }


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Re-parse quarantined records with the known repairs applied. `reason` holds any remaining validation error."""
    return parse_records(quarantined.drop("reason"), _build_known_repairs())


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement_dir: str | None = None,
) -> DataFrame:
    """Repair quarantined records and release them for loading. Records that are still invalid stay in quarantine."""
    base_dir = resolve_output_dir(spark, output_dir)
    quarantined = statement_quarantine(spark, data_dir, base_dir, statement_dir)
    with sifted(repair_records(quarantined)) as (repaired, rejected):
        released = publish(repaired.select(*RELEASED_COLUMNS), base_dir, RELEASED_TABLE)
        publish(rejected, base_dir, QUARANTINE_TABLE, "replayed")
    return released


STATEMENT_QUARANTINE_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_path, line_no, line, reason FROM records WHERE reason IS NOT NULL"""

QUARANTINE_REPLAY_SQL = f"""
WITH {RECORDS_SQL},
repaired_texts AS (
    SELECT * REPLACE (
        CASE WHEN time_text SIMILAR TO '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}'
             THEN concat(time_text[7:10], '-', time_text[4:5], '-', time_text[1:2], time_text[11:], ':00')
             ELSE time_text END AS time_text,
        nullif(replace(amount_text, ',', ''), '') AS amount_text,
        nullif(regexp_replace(replace(balance_text, ',', ''), ' CR$', ''), '') AS balance_text)
    FROM field_texts SEMI JOIN (SELECT * FROM records WHERE reason IS NOT NULL) USING (file_path, line_no))
SELECT {", ".join(RELEASED_COLUMNS)} FROM (SELECT *, {TYPED_FIELDS_SQL} FROM repaired_texts) WHERE reason IS NULL"""
