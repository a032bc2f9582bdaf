"""Load one business day's statement files into the statement log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.config import (
    BUSINESS_DATE,
    DEFAULT_SETTINGS,
    WALLET_ACCOUNT,
    ReportSettings,
)
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.sources.tables import Table
from tallyhouse.statements.records import (
    LOG_COLUMNS,
    RECORDS_SQL,
    build_date_format_repairs,
    good_records,
    parse_records,
    sifted,
)

LOG_TABLE = "statement_ingest"
REJECTS_TABLE = "statement_rejects"


def filter_by_virtual_account(
    records: DataFrame, virtual_account: str = WALLET_ACCOUNT
) -> DataFrame:
    """Return records whose virtual account, parsed from the narration, exactly matches `virtual_account`."""
    return records.where(col("txns_id") == virtual_account)


def extract_log_records(
    lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse `lines` into statement log records, keeping the valid ones for the configured virtual account."""
    return filter_by_virtual_account(
        good_records(lines, settings.date_format), settings.virtual_account
    )


def load_statement_log(
    lines: DataFrame,
    log_table: Table,
    rejects_table: Table,
    label: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Overwrite `rejects_table` with the invalid records in `lines`, then `log_table` with the account's valid ones."""
    with sifted(
        parse_records(lines, build_date_format_repairs(settings.date_format))
    ) as (valid, rejected):
        rejects_table.replace(rejected, label)
        log_table.replace(
            filter_by_virtual_account(valid, settings.virtual_account).select(
                *LOG_COLUMNS
            ),
            label,
        )


def statement_ingest(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the statement log with one day's valid records for the wallet's virtual account, and return it.

    Files are selected by directory date, regardless of the dates in their records. Invalid records from any account
    are written to a rejects table next to the log.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    log_table = Table(spark, f"{base_dir}/{LOG_TABLE}")
    rejects_table = Table(spark, f"{base_dir}/{REJECTS_TABLE}")
    lines = read_lines(spark, data_dir, statement_dir, business_date, settings)
    load_statement_log(lines, log_table, rejects_table, str(business_date), settings)
    return log_table.read()


def statement_log(
    spark: SparkSession,
    data_dir: str,
    statement_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the statement log for all file dates, matching what each daily load would write."""
    records = extract_log_records(read_lines(spark, data_dir, statement_dir), settings)
    return records.where("file_day IS NOT NULL").select("file_day", *LOG_COLUMNS)


STATEMENT_LOG_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_day, {", ".join(LOG_COLUMNS)} FROM good_records
WHERE txns_id = '{WALLET_ACCOUNT}' AND file_day IS NOT NULL"""

STATEMENT_INGEST_SQL = f"SELECT * EXCLUDE (file_day) FROM ({STATEMENT_LOG_SQL}) WHERE file_day = DATE '{BUSINESS_DATE}'"
