"""Latency between a request's gateway credit and its posting to the wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.config import RECHARGE
from tallyhouse.functions.times import day_of, to_ticks
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.percentiles import exact_percentiles
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import (
    credited,
    filter_entries_by_comment,
    filter_not_null,
    read_gateway,
    read_ledger,
)

PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
_GROUP_KEYS = ["recon_date", "transfer_type"]


def measure_posting_lag(gateway: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute exact percentiles of posting lag per day and transfer type.

    Lag is the time from a request's first credit to its first recharge, rounded down to whole seconds.
    """
    credits = filter_not_null(credited(gateway), "transfer_type", "transfer_timestamp")
    events = union_by_name(
        credits.selectExpr(
            "request_id", "struct(transfer_timestamp AS time, transfer_type) AS start"
        ),
        filter_entries_by_comment(ledger, RECHARGE).selectExpr(
            "unique_identification_no AS request_id", "transfer_date"
        ),
    )
    requests = (
        filter_not_null(events, "request_id")
        .groupBy("request_id")
        .agg(F.min("start").alias("start"), F.min("transfer_date").alias("posted_at"))
        .where("start IS NOT NULL")
        .select(
            day_of("start.time").alias("recon_date"),
            "start.transfer_type",
            (to_ticks("posted_at") - to_ticks("start.time")).alias("micros"),
        )
    )
    lag_counts = materialize(
        requests.groupBy(
            *_GROUP_KEYS, expr("(micros - pmod(micros, 1000000)) div 1000000 AS lag")
        ).count()
    )
    totals = lag_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("requests"),
        expr("sum(if(lag IS NULL, 0, count)) AS posted"),
        expr("sum(if(lag > 3600, count, 0)) AS over_one_hour"),
        F.max("lag").alias("max_seconds"),
    )
    percentiles = exact_percentiles(
        filter_not_null(lag_counts, "lag"), _GROUP_KEYS, "lag", "count", PERCENTILES
    )
    return totals.join(percentiles, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS, "requests", "posted", "over_one_hour", *PERCENTILES, "max_seconds"
    )


def posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long credited requests take to post to the wallet, per day and transfer type."""
    return measure_posting_lag(
        read_gateway(spark, data_dir), read_ledger(spark, data_dir)
    )


_PERCENTILES_SQL = ", ".join(
    f"list(seconds ORDER BY seconds)[({percent} * posted + 99) // 100] AS {name}"
    for name, percent in PERCENTILES.items()
)

POSTING_LAG_SQL = f"""
WITH requests AS (
    SELECT transfer_timestamp::DATE AS recon_date, transfer_type,
        floor((epoch_us((SELECT min(transfer_date) FROM cme_wallet
                         WHERE comments = '{RECHARGE}' AND unique_identification_no = request_id))
               - epoch_us(transfer_timestamp)) / 1e6)::BIGINT AS seconds
    FROM ec_notify_request
    WHERE status = 'CREDITED' AND request_id IS NOT NULL AND transfer_type IS NOT NULL AND recon_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY transfer_timestamp, transfer_type))
SELECT recon_date, transfer_type, count(*) AS requests, count(seconds) AS posted,
    count(*) FILTER (seconds > 3600) AS over_one_hour, {_PERCENTILES_SQL}, max(seconds) AS max_seconds
FROM requests GROUP BY recon_date, transfer_type"""
