"""Fuzzy matching of mistyped references: same retailer and amount, close in time, and edit distance at most two.

A high-volume retailer has many unmatched rows with the same amount, so blocking on retailer and amount alone would
produce too many candidate pairs. Large blocks also use reference signatures as a join key, which loses no matches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

from tallyhouse.functions.signatures import (
    MAX_EDITS,
    signatures_of_mistyped,
    signatures_of_original,
)
from tallyhouse.functions.times import MICROSECOND, to_ticks
from tallyhouse.matching.leftovers import (
    ITEM_COLUMNS,
    UNMATCHED_ITEMS_SQL,
    UnmatchedItems,
    read_unmatched_items,
)
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import filter_not_null

MAX_TIME_APART = timedelta(hours=24)
# If either side of a block has at most this many rows, pairwise comparison is cheaper than joining on signatures.
MAX_DIRECT_COMPARISONS = 256

_BLOCKING_KEYS = ["client_id", "amount", "period"]


def _assign_blocks(df: DataFrame, period_length: int, reach: int) -> DataFrame:
    """Drop incomplete rows and explode the rest into each `period` within `reach` microseconds of their timestamp."""
    periods = expr(
        f"explode(sequence((at - {reach}) div {period_length}, (at + {reach}) div {period_length}))"
    )
    return (
        filter_not_null(df, *ITEM_COLUMNS)
        .withColumn("at", to_ticks("time"))
        .withColumn("period", periods)
    )


def _find_candidate_pairs(
    leftovers: UnmatchedItems, max_time_apart: timedelta, direct_comparisons: int
) -> DataFrame:
    tolerance_us = max_time_apart // MICROSECOND
    half_period = max(tolerance_us, 1)
    transfers = _assign_blocks(leftovers.transfers, 2 * half_period, reach=tolerance_us)
    credits = _assign_blocks(leftovers.credits, 2 * half_period, reach=0)
    large_blocks = (
        union_by_name(transfers.withColumn("is_transfer", lit(True)), credits)
        .groupBy(*_BLOCKING_KEYS)
        .agg(
            expr(
                f"least(count(is_transfer), count_if(is_transfer IS NULL)) > {direct_comparisons} AS is_crowded"
            )
        )
        .where("is_crowded")
    )

    def with_signatures(df: DataFrame, signatures: Column, alias: str) -> DataFrame:
        # Half a period fits within the time tolerance, so a reference's min and max timestamps in it are sufficient.
        time_ranges = df.groupBy(
            *_BLOCKING_KEYS, "reference", expr(f"at div {half_period} AS half")
        ).agg(expr(f"struct(reference, min(at) AS first, max(at) AS last) AS {alias}"))
        signature = explode(
            when(col("is_crowded"), signatures).otherwise(expr("array(0L)"))
        )
        return skew_join(time_ranges, large_blocks, _BLOCKING_KEYS, "left").select(
            *_BLOCKING_KEYS, signature.alias("signature"), alias
        )

    return (
        with_signatures(transfers, signatures_of_original("reference"), "t")
        .join(
            with_signatures(credits, signatures_of_mistyped("reference"), "c"),
            [*_BLOCKING_KEYS, "signature"],
        )
        .where(
            f"t.first - c.last <= {tolerance_us} AND c.first - t.last <= {tolerance_us}"
        )
        .selectExpr(
            "t.reference AS transfer_unique_no",
            "c.reference AS rrn_num",
            f"levenshtein(t.reference, c.reference, {MAX_EDITS}) AS distance",
        )
        .where("distance >= 0")
        .distinct()
    )


def _has_unique_best_match() -> Column:
    is_unique_by_distance = array(
        *(
            count_if(col("distance") == distance) == 1
            for distance in range(MAX_EDITS + 1)
        )
    )
    return is_unique_by_distance[F.min("distance")]


def best_fuzzy(
    leftovers: UnmatchedItems, max_time_apart: timedelta = MAX_TIME_APART
) -> DataFrame:
    """Return the pairs that `match_fuzzy` flags as `is_best`: each reference is the other's unique closest match."""
    pairs = _find_candidate_pairs(leftovers, max_time_apart, MAX_DIRECT_COMPARISONS)
    exploded_pairs = pairs.selectExpr(
        "*", "posexplode(array(transfer_unique_no, rrn_num)) AS (book, reference)"
    )
    closest_pair = expr("min(struct(distance, transfer_unique_no, rrn_num)) AS pair")
    best_matches = (
        exploded_pairs.groupBy("book", "reference")
        .agg(closest_pair, _has_unique_best_match().alias("is_sole"))
        .where("is_sole")
    )
    return materialize(
        best_matches.groupBy("pair").count().where("count = 2").select("pair.*")
    )


def match_fuzzy(
    leftovers: UnmatchedItems,
    max_time_apart: timedelta = MAX_TIME_APART,
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return all candidate reference pairs. `is_best` marks those that are the unique closest match on both sides."""
    pairs = materialize(
        _find_candidate_pairs(leftovers, max_time_apart, direct_comparisons)
    )
    unique_min_distance = when(_has_unique_best_match(), F.min("distance"))
    pairs_with_best = pairs
    for reference_col in ("transfer_unique_no", "rrn_num"):
        best_distances = pairs.groupBy(reference_col).agg(
            unique_min_distance.alias(f"best_of_{reference_col}")
        )
        pairs_with_best = skew_join(pairs_with_best, best_distances, [reference_col])
    is_best = "distance <=> best_of_transfer_unique_no AND distance <=> best_of_rrn_num AS is_best"
    return pairs_with_best.selectExpr(*pairs.columns, is_best)


def fuzzy_reference_matches(
    spark: SparkSession, data_dir: str, max_time_apart: timedelta = MAX_TIME_APART
) -> DataFrame:
    """Propose matches between unmatched transfers and bank credits whose references were mistyped."""
    return match_fuzzy(read_unmatched_items(spark, data_dir), max_time_apart)


# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single-byte characters.
FUZZY_REFERENCE_MATCHES_SQL = f"""
WITH {UNMATCHED_ITEMS_SQL},
near AS (
    SELECT DISTINCT transfer_unique_no, rrn_num,
        array_to_string(list_sort(list_distinct(string_split(transfer_unique_no || rrn_num, ''))), '') AS used,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS narrow
    FROM open_transfers JOIN open_credits ON client_id = aggent_id AND transfer_amt = amount
    WHERE abs(epoch_us(transfer_timestamp) - epoch_us(transaction_date)) <= {MAX_TIME_APART // MICROSECOND}),
pairs AS (
    SELECT transfer_unique_no, rrn_num,
        levenshtein(translate(transfer_unique_no, used, narrow), translate(rrn_num, used, narrow))::INT AS distance
    FROM near WHERE distance <= {MAX_EDITS})
SELECT *, 1 = (SELECT count(*) FROM pairs o WHERE o.distance <= p.distance
               AND (o.transfer_unique_no = p.transfer_unique_no OR o.rrn_num = p.rrn_num)) AS is_best
FROM pairs p"""
