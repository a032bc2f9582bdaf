"""Velocity checks on each retailer's rolling collection totals."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.times import HOUR, to_ticks
from tallyhouse.operators.running import with_running_sums
from tallyhouse.sources.feeds import credited, select_distinct_non_null, read_gateway

VELOCITY_WINDOW = timedelta(hours=24)
VELOCITY_LIMIT = Decimal("1000000.00")
TRANSFER_COLUMNS = (
    "client_id",
    "transfer_unique_no",
    "transfer_timestamp",
    "transfer_amt",
)


def flag_velocity_breaches(
    gateway: DataFrame, limit: Decimal = VELOCITY_LIMIT
) -> DataFrame:
    """Return the distinct transfers at which the retailer's rolling 24-hour total exceeds `limit`.

    A transfer enters the window at its timestamp and leaves exactly 24 hours later, so the rolling metrics are
    running sums over these two events. A sliding window frame would re-aggregate the whole window for every row,
    and would put all rows of a high-volume retailer in a single task.
    """
    transfers = select_distinct_non_null(credited(gateway), *TRANSFER_COLUMNS)
    events = transfers.withColumn("sign", explode(lit([1, -1])))
    timestamp = col("transfer_timestamp")
    deltas = events.groupBy(
        "client_id",
        when(col("sign") < 0, timestamp + lit(VELOCITY_WINDOW))
        .otherwise(timestamp)
        .alias("transfer_timestamp"),
    ).agg(
        F.sum("sign").alias("count_24h"),
        expr("sum(if(sign < 0, -transfer_amt, transfer_amt)) AS amount_24h"),
    )
    metrics = {name: col(name) for name in ("count_24h", "amount_24h")}
    rolling_totals = with_running_sums(
        deltas,
        ["client_id"],
        ["transfer_timestamp"],
        to_ticks("transfer_timestamp", HOUR),
        metrics,
    )
    breaches = transfers.join(
        rolling_totals.where(col("amount_24h") > limit),
        ["client_id", "transfer_timestamp"],
    )
    return breaches.select(
        *TRANSFER_COLUMNS, "count_24h", col("amount_24h").cast(TOTAL_TYPE)
    )


def client_velocity(
    spark: SparkSession, data_dir: str, limit: Decimal = VELOCITY_LIMIT
) -> DataFrame:
    """Flag transfers at which a retailer's rolling 24-hour collections exceed a limit."""
    return flag_velocity_breaches(read_gateway(spark, data_dir), limit)


CLIENT_VELOCITY_SQL = f"""
WITH transfers AS (
    SELECT DISTINCT client_id, transfer_unique_no, transfer_timestamp, transfer_amt FROM ec_notify_request
    WHERE status = 'CREDITED' AND client_id IS NOT NULL AND transfer_unique_no IS NOT NULL
        AND transfer_timestamp IS NOT NULL AND transfer_amt IS NOT NULL)
SELECT *, count(*) OVER span AS count_24h, sum(transfer_amt) OVER span AS amount_24h FROM transfers
WINDOW span AS (PARTITION BY client_id ORDER BY epoch_us(transfer_timestamp) RANGE 86399999999 PRECEDING)
QUALIFY amount_24h > {VELOCITY_LIMIT}"""
