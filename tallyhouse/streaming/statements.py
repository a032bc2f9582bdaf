"""Load statement files into the statement log as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.config import WALLET_ACCOUNT
from tallyhouse.sources.statement_files import add_batch_line_numbers
from tallyhouse.sources.tables import Table
from tallyhouse.statements.history import HISTORY_COLUMNS
from tallyhouse.statements.ingest import filter_by_virtual_account
from tallyhouse.statements.records import get_valid_records, parse_records, sifted
from tallyhouse.streaming.jobs import LiveTable, start


def start_statement_log(
    files: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    virtual_account: str = WALLET_ACCOUNT,
) -> LiveTable:
    """Append the account's valid records from `stream_statement_files` to the log, and invalid records to its rejects.

    The file source tracks the paths it has processed, so each file is loaded once, however late it arrives.
    """

    def select_log_rows(valid_df: DataFrame) -> DataFrame:
        return filter_by_virtual_account(valid_df, virtual_account).select(
            *HISTORY_COLUMNS
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with sifted(parse_records(add_batch_line_numbers(batch_df))) as (
            valid_df,
            rejected_df,
        ):
            rejects_table.append(rejected_df, label)
            log_table.append(select_log_rows(valid_df), label)

    schema_df = parse_records(files.withColumn("line_no", lit(None).cast("bigint")))
    log_table = Table(
        files.sparkSession,
        f"{output_dir}/live_statement_log",
        select_log_rows(get_valid_records(schema_df)).schema,
    )
    rejects_table = Table(files.sparkSession, f"{log_table.path}_rejects")
    return start(files, "append", log_table, write_batch, every)
