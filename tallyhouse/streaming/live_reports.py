"""Streaming tracker and reconciliation reports. Both accept arbitrarily late data, so neither has a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.config import CREDITED
from tallyhouse.functions.money import AMOUNT, signed_bank_amount, total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.tracker import compute_net_totals
from tallyhouse.sources.tables import KeyedTable
from tallyhouse.streaming.jobs import LiveTable, start


def start_tracker(
    ledger: DataFrame,
    gateway: DataFrame,
    lines: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
) -> LiveTable:
    """Maintain each day's three control totals and their differences. The state is one row per day.

    `lines` is a stream of the lines table or of the statement files. Lines read from files have no line numbers,
    which is safe here because a header never parses as a valid record.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", lit(0))
    daily_totals = compute_net_totals(ledger, gateway, lines).selectExpr(
        "recon_date",
        "ledger_amount AS ledger_net",
        "gateway_amount AS gateway_net",
        "bank_amount AS bank_credit",
        "bank_amount - ledger_amount AS diff_bank_ledger",
        "bank_amount - gateway_amount AS diff_bank_gateway",
    )
    table = KeyedTable(
        ledger.sparkSession,
        f"{output_dir}/live_tracker",
        ["recon_date"],
        daily_totals.schema,
    )
    return start(daily_totals, "update", table, table.upsert, every)


def aggregate_reference_states(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Compare, per reference, the amount expected from the latest gateway notification with the bank's net amount.

    This is a single max and sum aggregation, so it is independent of arrival order and also works on batch DataFrames.
    """
    events = union_by_name(
        gateway.selectExpr(
            "transfer_unique_no AS reference",
            "struct(loaded_at, status, transfer_amt) AS word",
        ),
        bank.select(
            col("rrn_num").alias("reference"), signed_bank_amount().alias("bank_amount")
        ),
    )
    return (
        events.where(is_non_empty("reference"))
        .groupBy("reference")
        .agg(F.max("word").alias("word"), total("bank_amount").alias("bank_amount"))
        .selectExpr(
            "reference",
            "word.status AS gateway_status",
            f"cast(if(word.status = '{CREDITED}', coalesce(word.transfer_amt, 0), 0) AS {AMOUNT}) AS expected_amount",
            "bank_amount",
        )
        .selectExpr(
            "*",
            """CASE WHEN expected_amount = bank_amount THEN if(bank_amount = 0, 'VOID', 'MATCHED')
                    WHEN bank_amount = 0 THEN 'AWAITING_BANK' WHEN expected_amount = 0 THEN 'AWAITING_GATEWAY'
                    ELSE 'AMOUNT_DIFFERS' END AS state""",
        )
    )


def start_recon_state(
    gateway: DataFrame, bank: DataFrame, output_dir: str, every: timedelta | None = None
) -> LiveTable:
    """Maintain the reconciliation state of every reference. Each batch upserts only the references it updated."""
    states = aggregate_reference_states(gateway, bank)
    table = KeyedTable(
        gateway.sparkSession, f"{output_dir}/recon_state", ["reference"], states.schema
    )
    return start(states, "update", table, table.upsert, every)
