"""Close each month's books per retailer, and carry forward funds received but not yet transferred to wallets.

Rows are assigned to an accounting period that was open at load time, so a closed month never changes.
Late-arriving rows are booked as adjustments in the earliest month that was still open.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tallyhouse.config import RECHARGE, RECHARGE_REVERSAL
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    signed_bank_amount,
    signed_ledger_amount,
    total,
    sum_where,
)
from tallyhouse.functions.times import day_of, month_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.operators.running import asof_join
from tallyhouse.registers.wallet_owners import deduplicate_assignments
from tallyhouse.sources.feeds import (
    filter_entries_by_comment,
    filter_not_null,
    read_bank,
    read_clients,
    read_ledger,
)
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.tables import DailyTable, Table

CLOSE_DELAY = timedelta(hours=6)
_WALLET_KEYS = ["retailer_wallet_id"]
_MONTH_COLUMNS = ["own_month", "period_start"]
_IS_LATE = "period_start > own_month"


class MonthlyTable(DailyTable):
    DAY = "period_start"


def build_bookings(
    bank: DataFrame, ledger: DataFrame, closes_after: timedelta = CLOSE_DELAY
) -> DataFrame:
    """Union bank postings and recharges, and assign each row to an accounting period (`period_start`).

    `effect` is the signed balance change and `own_month` is the transaction month. `closes_after` is the grace
    period between month end and close. Rows with a null date or amount are dropped.
    """
    postings = bank.select(
        lit("BANK").alias("source"),
        col("rrn_num").alias("reference"),
        col("aggent_id").alias("retailer_id"),
        signed_bank_amount().alias("effect"),
        month_of("value_date").alias("own_month"),
        "loaded_at",
    )
    recharges = filter_entries_by_comment(ledger, RECHARGE, RECHARGE_REVERSAL).select(
        lit("LEDGER").alias("source"),
        col("unique_identification_no").alias("reference"),
        *_WALLET_KEYS,
        "transfer_date",
        (-signed_ledger_amount()).alias("effect"),
        month_of(day_of("transfer_date")).alias("own_month"),
        "loaded_at",
    )
    first_open_month = month_of((col("loaded_at") - lit(closes_after)).cast("date"))
    valid_transactions = filter_not_null(
        union_by_name(postings, recharges), "effect", "own_month"
    )
    return valid_transactions.withColumn(
        "period_start", greatest("own_month", first_open_month)
    )


def monthly_balances(bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one balance row per retailer and month with bookings.

    Recharges are attributed to the wallet's owner as of the transfer time.
    """
    grouped_entries = bookings.where("source = 'LEDGER'").groupBy(
        "source", *_WALLET_KEYS, "transfer_date", *_MONTH_COLUMNS
    )
    owners = deduplicate_assignments(clients).toDF(
        *_WALLET_KEYS, "transfer_date", "retailer_id"
    )
    entries_with_owner = asof_join(
        grouped_entries.agg(F.sum("effect").alias("effect")),
        owners,
        _WALLET_KEYS,
        "transfer_date",
        "retailer_id",
    )

    is_late = expr(_IS_LATE)
    is_bank = col("source") == "BANK"
    monthly_totals = union_by_name(bookings.where(is_bank), entries_with_owner).groupBy(
        "period_start", "retailer_id"
    )
    monthly_totals = monthly_totals.agg(
        sum_where(~is_late & is_bank, "effect").alias("received"),
        (-sum_where(~is_late & ~is_bank, "effect")).alias("passed_on"),
        sum_where(is_late, "effect").alias("adjustments"),
        total("effect").alias("change"),
    )
    closing_balance = F.sum("change").over(
        Window.partitionBy("retailer_id").orderBy("period_start")
    )
    return monthly_totals.select(
        "period_start",
        "retailer_id",
        (closing_balance - col("change")).cast(TOTAL_TYPE).alias("opening_balance"),
        *("received", "passed_on", "adjustments"),
        closing_balance.alias("closing_balance"),
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closes_after: timedelta = CLOSE_DELAY,
) -> DataFrame:
    """Write and return monthly retailer balances. Also write rows that arrived after close to `late_bookings`."""
    base_dir = resolve_output_dir(spark, output_dir)
    balances_table = MonthlyTable(spark, f"{base_dir}/monthly_balances")
    late_table = Table(spark, f"{base_dir}/late_bookings")
    bookings = build_bookings(
        read_bank(spark, data_dir), read_ledger(spark, data_dir), closes_after
    )
    write_balances = partial(
        balances_table.replace_days,
        monthly_balances(bookings, read_clients(spark, data_dir)),
        balances_table.days(),
    )
    run_concurrently(
        spark, [write_balances, partial(late_table.replace, bookings.where(_IS_LATE))]
    )
    return balances_table.read()


MONTHLY_BALANCES_SQL = f"""
WITH owners AS (
    SELECT ret_wallet_id, updated_at, max(retailer_id) AS retailer_id FROM client_details
    WHERE retailer_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL),
flows AS (
    SELECT aggent_id AS retailer_id, value_date AS day, loaded_at, if(drcr_flag = 'C', amount, -amount) AS money_in,
        0 AS money_out
    FROM ra_bank_statement WHERE drcr_flag IN ('C', 'D')
    UNION ALL
    SELECT retailer_id, transfer_date::DATE, loaded_at, 0, if(comments = '{RECHARGE}', 1, -1) * amount_transferred
    FROM cme_wallet ASOF LEFT JOIN owners ON retailer_wallet_id = ret_wallet_id AND transfer_date >= updated_at
    WHERE comments IN ('{RECHARGE}', '{RECHARGE_REVERSAL}')),
booked AS (
    SELECT *, date_trunc('month', greatest(day, (loaded_at - INTERVAL 6 HOUR)::DATE))::DATE AS period_start
    FROM flows WHERE day IS NOT NULL AND money_in + money_out IS NOT NULL),
months AS (
    SELECT period_start, retailer_id, sum(if(day >= period_start, money_in, 0)) AS received,
        sum(if(day >= period_start, money_out, 0)) AS passed_on,
        sum(if(day < period_start, money_in - money_out, 0)) AS adjustments
    FROM booked GROUP BY ALL)
SELECT period_start, retailer_id, coalesce(sum(received + adjustments - passed_on) OVER (
        PARTITION BY retailer_id ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS opening_balance,
    received, passed_on, adjustments, opening_balance + received + adjustments - passed_on AS closing_balance
FROM months"""
