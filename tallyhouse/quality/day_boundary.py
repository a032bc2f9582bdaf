"""The impact on daily totals of using local midnight instead of UTC midnight as the day boundary."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import sum_where
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import (
    BOOKS_SQL,
    get_dated_credits,
    get_dated_entries,
    filter_reconcilable_entries,
)
from tallyhouse.sources.feeds import read_gateway, read_ledger

LOCAL_OFFSET = timedelta(hours=5, minutes=30)


def measure_day_boundary_shift(
    ledger: DataFrame, gateway: DataFrame, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Return the UTC and local totals per book and day, with the amounts that shift into and out of that day."""
    transfers = union_by_name(
        filter_reconcilable_entries(get_dated_entries(ledger)).selectExpr(
            "'LEDGER' AS side",
            "recon_date AS utc_day",
            "transfer_date AS time",
            "amount_transferred AS amount",
        ),
        get_dated_credits(gateway).selectExpr(
            "'GATEWAY' AS side",
            "recon_date AS utc_day",
            "transfer_timestamp AS time",
            "transfer_amt AS amount",
        ),
    )
    local_day = (col("time") + lit(local_offset)).cast("date").alias("local_day")
    totals = transfers.groupBy("side", "utc_day", local_day).agg(
        F.sum("amount").alias("amount")
    )
    unpivoted = totals.selectExpr(
        "*", "stack(2, false, utc_day, true, local_day) AS (is_local, recon_date)"
    )
    is_local = col("is_local")
    is_shifted = col("utc_day") != col("local_day")
    return unpivoted.groupBy("side", "recon_date").agg(
        sum_where(~is_local, "amount").alias("utc_amount"),
        sum_where(is_local, "amount").alias("local_amount"),
        sum_where(is_local & is_shifted, "amount").alias("moved_in"),
        sum_where(~is_local & is_shifted, "amount").alias("moved_out"),
    )


def day_boundary_shift(
    spark: SparkSession, data_dir: str, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Measure how daily ledger and gateway totals change when the day boundary is local midnight."""
    return measure_day_boundary_shift(
        read_ledger(spark, data_dir), read_gateway(spark, data_dir), local_offset
    )


DAY_BOUNDARY_SHIFT_SQL = f"""
WITH {BOOKS_SQL},
amounts AS (
    SELECT side, t::DATE AS utc_day, (t + INTERVAL '{LOCAL_OFFSET}')::DATE AS local_day, amount
    FROM (SELECT 'LEDGER' AS side, transfer_date AS t, amount_transferred AS amount FROM entries
          UNION ALL SELECT 'GATEWAY', transfer_timestamp, transfer_amt FROM credits))
SELECT side, recon_date, coalesce(sum(amount) FILTER (utc_day = recon_date), 0) AS utc_amount,
    coalesce(sum(amount) FILTER (local_day = recon_date), 0) AS local_amount,
    coalesce(sum(amount) FILTER (utc_day <> recon_date), 0) AS moved_in,
    coalesce(sum(amount) FILTER (local_day <> recon_date), 0) AS moved_out
FROM (SELECT *, unnest(list_distinct([utc_day, local_day])) AS recon_date FROM amounts) GROUP BY ALL"""
