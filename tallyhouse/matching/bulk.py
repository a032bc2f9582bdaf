"""Many-to-one matching, where a single bank credit settles all unmatched transfers in a request."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence

from tallyhouse.functions.money import AMOUNT, total
from tallyhouse.functions.times import MICROSECOND, to_ticks
from tallyhouse.matching.leftovers import (
    ITEM_COLUMNS,
    UNMATCHED_ITEMS_SQL,
    UnmatchedItems,
    read_unmatched_items,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.feeds import filter_not_null

MAX_DELAY = timedelta(minutes=60)
_REQUEST_KEYS = ["request_id", "client_id"]
_PAYMENT_KEYS = ["client_id", "amount"]
_BUCKETS_PER_DELAY = 4


def _deduplicate_transfers(unmatched: UnmatchedItems) -> DataFrame:
    """Drop incomplete transfers and deduplicate per request and retailer, keeping the max amount and earliest time."""
    complete_transfers = filter_not_null(
        unmatched.transfers, *_REQUEST_KEYS, "amount", "time"
    )
    return complete_transfers.groupBy(*_REQUEST_KEYS, "reference").agg(
        F.max("amount").alias("amount"), F.min("time").alias("time")
    )


def _aggregate_bulk_requests(unmatched: UnmatchedItems) -> DataFrame:
    return (
        _deduplicate_transfers(unmatched)
        .groupBy(*_REQUEST_KEYS)
        .agg(
            count("*").alias("transfers"),
            total("amount").alias("amount"),
            F.min("time").alias("earliest"),
        )
        .where("transfers >= 2")
    )


def _time_bucket(time_col: str, max_delay: timedelta) -> Column:
    return to_ticks(time_col, max(max_delay / _BUCKETS_PER_DELAY, MICROSECOND))


def _join_requests_to_credits(
    requests: DataFrame, credits: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Range join on retailer, amount and time bucket, so each request is compared only with credits close in time."""
    buckets = sequence(
        _time_bucket("earliest", max_delay), _time_bucket("latest", max_delay)
    )
    return (
        requests.withColumn("latest", col("earliest") + lit(max_delay))
        .withColumn("slot", explode(buckets))
        .join(
            credits.withColumn("slot", _time_bucket("time", max_delay)),
            [*_PAYMENT_KEYS, "slot"],
        )
        .where("time BETWEEN earliest AND latest")
    )


def _get_bucket_time_bounds(
    df: DataFrame, time_col: str, max_delay: timedelta
) -> DataFrame:
    """Return the min and max `time_col` per retailer, amount and time bucket.

    If any row in a bucket satisfies the range join, one of these bounds does too.
    """
    bounds = df.groupBy(*_PAYMENT_KEYS, _time_bucket(time_col, max_delay)).agg(
        array(F.min(time_col), F.max(time_col)).alias("ends")
    )
    return bounds.select(*_PAYMENT_KEYS, explode("ends").alias(time_col))


def match_bulk(
    unmatched: UnmatchedItems, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Pair each request of two or more unmatched transfers with every unmatched credit that could settle it.

    The credit must match the request's retailer and total, and fall within `max_delay` after its earliest transfer.
    """
    pairs = _join_requests_to_credits(
        _aggregate_bulk_requests(unmatched), unmatched.credits.distinct(), max_delay
    )
    return pairs.selectExpr(
        *_REQUEST_KEYS,
        "reference AS rrn_num",
        "time AS transaction_date",
        "transfers",
        "amount",
    )


def find_bulk_matched_transfers(
    unmatched: UnmatchedItems, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the transfers in the requests that `match_bulk` would match, without generating every pair."""
    matched_requests = _join_requests_to_credits(
        _aggregate_bulk_requests(unmatched),
        _get_bucket_time_bounds(unmatched.credits, "time", max_delay),
        max_delay,
    )
    return skew_join(
        _deduplicate_transfers(unmatched),
        matched_requests.select(*_REQUEST_KEYS),
        _REQUEST_KEYS,
        "semi",
    )


def find_bulk_matched_credits(
    unmatched: UnmatchedItems, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the credits that `match_bulk` would match, without generating every pair. May contain duplicates."""
    matched_credits = _join_requests_to_credits(
        _get_bucket_time_bounds(
            _aggregate_bulk_requests(unmatched), "earliest", max_delay
        ),
        unmatched.credits.distinct(),
        max_delay,
    )
    return matched_credits.select(*ITEM_COLUMNS).withColumn(
        "amount", col("amount").cast(AMOUNT)
    )


def bulk_credit_matches(
    spark: SparkSession, data_dir: str, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Match bulk bank credits to the multi-transfer requests they settle."""
    return match_bulk(read_unmatched_items(spark, data_dir), max_delay)


BULK_CREDIT_MATCHES_SQL = f"""
WITH {UNMATCHED_ITEMS_SQL},
members AS (
    SELECT request_id, client_id, transfer_unique_no, max(transfer_amt) AS amount, min(transfer_timestamp) AS started
    FROM open_transfers WHERE request_id IS NOT NULL AND transfer_amt IS NOT NULL AND transfer_timestamp IS NOT NULL
    GROUP BY ALL),
requests AS (
    SELECT request_id, client_id, count(*) AS transfers, sum(amount) AS amount, min(started) AS started
    FROM members GROUP BY ALL HAVING count(*) > 1)
SELECT DISTINCT request_id, client_id, rrn_num, transaction_date, transfers, r.amount
FROM requests r JOIN open_credits c ON aggent_id = client_id AND c.amount = r.amount
WHERE transaction_date BETWEEN started AND started + INTERVAL '{MAX_DELAY}'"""
