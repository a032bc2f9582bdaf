"""Scheduler entry point for loading individual incremental tables."""

from __future__ import annotations

from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.breaks.balances import get_balance_movements
from tallyhouse.functions.times import moment
from tallyhouse.plans.backfill import RECON_BY_DAY_TABLE
from tallyhouse.plans.restatement import restate
from tallyhouse.registers.gateway_status import merge_notifications
from tallyhouse.registers.open_items import merge_movements
from tallyhouse.registers.postings import merge_statements
from tallyhouse.registers.wallet_owners import merge_owners
from tallyhouse.reports.books import Books
from tallyhouse.sources.feeds import read_bank, read_clients, read_gateway
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.statement_files import get_statement_source
from tallyhouse.sources.tables import DailyTable, Table
from tallyhouse.statements.history import append_statements

IncrementalTableName = Literal[
    "statement_history",
    "statement_postings",
    "gateway_status",
    "wallet_owners",
    "open_items",
    "recon_by_day",
]


def load(
    spark: SparkSession,
    table: IncrementalTableName,
    data_dir: str,
    output_dir: str,
    loaded_since: date | None = None,
    statement_dir: str | None = None,
) -> DataFrame:
    """Incrementally load one table. Overlapping or repeated loads are safe.

    Gateway, bank and ledger rows that arrived before the `loaded_since` watermark are treated as already processed.
    Statement files are tracked by path. `recon_by_day` restates backfilled days that have late-arriving rows.
    """
    watermark = loaded_since or datetime.min

    def filter_by_watermark(feed: DataFrame) -> DataFrame:
        return feed.where(col("loaded_at") >= moment(watermark))

    with scratch_scope():
        match table:
            case "statement_history":
                result_table = append_statements(
                    get_statement_source(spark, data_dir, statement_dir), output_dir
                )
            case "statement_postings":
                result_table = merge_statements(
                    get_statement_source(spark, data_dir, statement_dir), output_dir
                )
            case "gateway_status":
                result_table = merge_notifications(
                    filter_by_watermark(read_gateway(spark, data_dir)), output_dir
                )
            case "wallet_owners":
                result_table = merge_owners(read_clients(spark, data_dir), output_dir)
            case "open_items":
                movements = get_balance_movements(
                    read_gateway(spark, data_dir), read_bank(spark, data_dir)
                )
                result_table = merge_movements(
                    filter_by_watermark(movements), output_dir
                )
            case "recon_by_day":
                result_table = Table(spark, f"{output_dir}/recon_changes")
                recon_table = DailyTable(spark, f"{output_dir}/{RECON_BY_DAY_TABLE}")
                restate(
                    Books.read(spark, data_dir), recon_table, result_table, watermark
                )
            case _:
                raise ValueError(f"{table!r} is not a kept table.")
    return result_table.read()
