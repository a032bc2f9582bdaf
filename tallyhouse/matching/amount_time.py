"""Final one-to-one matching rule: when references do not match, fall back to retailer, amount and nearest time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.matching.leftovers import UnmatchedItems, read_unmatched_items
from tallyhouse.operators.pairing import pair_by_time
from tallyhouse.sources.feeds import filter_not_null

MAX_GAP = timedelta(minutes=30)
_MATCH_KEYS = ("client_id", "amount")


def match_by_amount_and_time(
    leftovers: UnmatchedItems, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Pair distinct unmatched transfers and credits, closest in time first, using each at most once."""
    transfers, credits = (
        filter_not_null(df, *_MATCH_KEYS, "time").selectExpr(
            *_MATCH_KEYS, "time", "reference AS id"
        )
        for df in leftovers
    )
    return pair_by_time(transfers, credits, _MATCH_KEYS, max_gap).selectExpr(
        "left_id AS transfer_unique_no",
        *_MATCH_KEYS,
        "left_time AS transfer_timestamp",
        "right_id AS rrn_num",
        "right_time AS transaction_date",
    )


def amount_time_matching(
    spark: SparkSession, data_dir: str, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Pair unmatched transfers and bank credits one-to-one by retailer, amount and nearest timestamp."""
    return match_by_amount_and_time(read_unmatched_items(spark, data_dir), max_gap)
