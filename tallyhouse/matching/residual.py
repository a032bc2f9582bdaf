"""Many-to-many matching of items that no other rule matched: sets of transfers and credits with equal totals.

Some subset of a few dozen amounts sums to almost any total, so equal totals alone do not imply a match. The items in
a group must also be related. Three match types are applied in this order, and no item is matched twice:

* 'REQUEST': all unmatched transfers of one request against one credit, even with unrelated items between them.
* 'SPLIT_CREDIT': the same, but against all unmatched credits that share a reference.
* 'STRETCH': all of a retailer's unmatched items within a time interval.

Each type is searched exhaustively, regardless of retailer volume. Groups are only proposed matches: `rivals` counts
the competing candidates, and `span_seconds` and the sizes of the two sets help to rank them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, floor, lit, struct

from tallyhouse.functions.money import total, sum_where
from tallyhouse.functions.times import MICROSECOND, to_ticks
from tallyhouse.matching.bulk import find_bulk_matched_credits
from tallyhouse.matching.leftovers import (
    ITEM_COLUMNS,
    UnmatchedItems,
    read_unmatched_items,
)
from tallyhouse.matching.waterfall import find_fallback_matches
from tallyhouse.operators.joins import (
    ROWS_PER_TASK,
    repeat_rows,
    skew_join,
    union_by_name,
)
from tallyhouse.operators.pairing import pair_by_time
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import (
    RANGE_SLICE_COLUMN,
    with_running_sums,
    with_previous,
    with_range_slices,
)
from tallyhouse.sources.feeds import filter_not_null

MAX_SPAN = timedelta(hours=24)
ITEMS_PER_BLOCK = 1_000

_CLIENT_KEYS = ["client_id"]
_ITEM_KEYS = [*_CLIENT_KEYS, "item_no"]
_GROUP_KEYS = [*_CLIENT_KEYS, "group_no"]
_SORT_COLUMNS = ["time", "side", "reference", "amount"]
_IS_TRANSFER = "side = 'GATEWAY'"
# Grouping key for the credits matched against a request, by match type.
_CREDIT_GROUPING_EXPRS = {
    "REQUEST": "string(item_no)",
    "SPLIT_CREDIT": "nullif(reference, '')",
}


def find_residual_items(unmatched: UnmatchedItems) -> DataFrame:
    """Return transfers and distinct credits that no rule matched and that have a retailer, time and positive amount.

    A transfer with multiple notifications is deduplicated to its maximum amount and earliest timestamp.
    """
    credit_columns = ["rrn_num", "client_id", "amount", "transaction_date"]
    matches = materialize(
        find_fallback_matches(unmatched).select(
            "rule", "transfer_unique_no", *credit_columns
        )
    )
    transfers, credits = (
        filter_not_null(df, "client_id", "time").where("amount > 0") for df in unmatched
    )

    transfers = (
        transfers.groupBy("reference")
        .agg(
            F.max(struct("amount", "client_id", "request_id")).alias("greatest"),
            F.min("time").alias("time"),
        )
        .join(
            matches.selectExpr("transfer_unique_no AS reference").distinct(),
            "reference",
            "anti",
        )
        .selectExpr("reference", "greatest.*", "time", "'GATEWAY' AS side")
    )
    matched_references = matches.where("rule IN ('NORMALIZED', 'FUZZY')").selectExpr(
        "rrn_num AS reference"
    )
    matched_credits = find_bulk_matched_credits(unmatched).union(
        matches.where("rule = 'AMOUNT_TIME'").select(*credit_columns)
    )
    credits = (
        skew_join(credits.distinct(), matched_references, ["reference"], "anti")
        .select(*ITEM_COLUMNS)
        .subtract(matched_credits)
    )
    return union_by_name(transfers, credits.withColumn("side", lit("BANK")))


def match_groups_by_total(
    items: DataFrame,
    max_span: timedelta = MAX_SPAN,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return one row per member of a balanced group. Groups are keyed by `client_id` and `group_no`.

    An interval spans at most `max_span`. So does each set in the other match types, where both sets must also start
    within `max_span` of each other. Removing a group makes its neighbours adjacent, so the search repeats until no
    balanced interval remains.
    """
    sliced = with_range_slices(materialize(items), [*_CLIENT_KEYS, *_SORT_COLUMNS])
    items = materialize(
        with_running_sums(
            sliced,
            _CLIENT_KEYS,
            _SORT_COLUMNS,
            col(RANGE_SLICE_COLUMN),
            {"item_no": lit(1)},
        )
    )
    remaining, matches = items, []
    for match_type, credit_grouping_expr in _CREDIT_GROUPING_EXPRS.items():
        matches.append(
            materialize(
                _match_requests_to_credit_sets(
                    remaining, credit_grouping_expr, max_span
                )
            ).withColumn("found_as", lit(match_type))
        )
        remaining = remaining.join(matches[-1], _ITEM_KEYS, "anti")

    # Match the shortest intervals first. Later passes match the outermost, so the search converges at any nesting depth.
    order_by = "last"
    while not (
        intervals := _find_balanced_intervals(
            remaining := _with_running_balances(remaining), max_span
        )
    ).isEmpty():
        members = _get_interval_members(
            _select_non_overlapping_intervals(intervals, order_by, items_per_block),
            remaining,
        )
        matches.append(materialize(members).withColumn("found_as", lit("STRETCH")))
        affected_client_items = skew_join(
            remaining, intervals.select(*_CLIENT_KEYS).distinct(), _CLIENT_KEYS, "semi"
        )
        remaining = affected_client_items.join(matches[-1], _ITEM_KEYS, "anti")
        order_by = "first"
    return _with_group_summary(items.join(union_by_name(*matches), _ITEM_KEYS))


def residual_group_matching(
    spark: SparkSession, data_dir: str, max_span: timedelta = MAX_SPAN
) -> DataFrame:
    """Resolve breaks left by the waterfall by matching sets of a retailer's transfers and credits with equal totals."""
    return match_groups_by_total(
        find_residual_items(read_unmatched_items(spark, data_dir)), max_span
    )


def _match_requests_to_credit_sets(
    items: DataFrame, credit_grouping_expr: str, max_span: timedelta
) -> DataFrame:
    """Match requests one-to-one to credit sets with the same total, closest in time first, and return their items.

    `rivals` counts the other sets with the same retailer and total that start in the request's time bucket or an
    adjacent one. Each bucket is `max_span` long.
    """
    set_keys = [*_CLIENT_KEYS, "side", "set"]
    match_keys = [*_CLIENT_KEYS, "total"]
    items = items.withColumn(
        "set",
        expr(
            f"if({_IS_TRANSFER}, coalesce(request_id, reference), {credit_grouping_expr})"
        ),
    )
    sets = materialize(
        filter_not_null(items, "set")
        .groupBy(*set_keys)
        .agg(
            total("amount").alias("total"),
            F.min("item_no").alias("id"),
            F.min("time").alias("time"),
            F.max("time"),
        )
        .where(col("max(time)") <= col("time") + lit(max_span))
        .select(
            *set_keys,
            "total",
            "id",
            "time",
            to_ticks("time", max(max_span, MICROSECOND)).alias("slot"),
        )
    )
    sides = (
        sets.where(condition).select(*match_keys, "time", "id")
        for condition in (_IS_TRANSFER, f"NOT {_IS_TRANSFER}")
    )
    pairs = pair_by_time(*sides, match_keys, max_span).withColumn(
        "slot", to_ticks("left_time", max(max_span, MICROSECOND))
    )
    candidate_counts = (
        sets.withColumn("slot", expr("explode(sequence(slot - 1, slot + 1))"))
        .groupBy(*match_keys, "slot")
        .count()
    )
    matched_sets = skew_join(pairs, candidate_counts, [*match_keys, "slot"]).selectExpr(
        *_CLIENT_KEYS,
        "left_id AS group_no",
        "count - 2 AS rivals",
        "explode(array(left_id, right_id)) AS id",
    )
    groups = sets.join(matched_sets, [*_CLIENT_KEYS, "id"]).select(
        *set_keys, "group_no", "rivals"
    )
    return skew_join(items, groups, set_keys).select(*_ITEM_KEYS, "group_no", "rivals")


def _with_running_balances(items: DataFrame) -> DataFrame:
    """Add a row number (`position`) and a running `balance` of credits minus transfers, per retailer."""
    items = items.withColumn("signed", expr(f"if({_IS_TRANSFER}, -amount, amount)"))
    sums = {"position": lit(1), "balance": col("signed")}
    return materialize(
        with_running_sums(
            items, _CLIENT_KEYS, ["item_no"], col(RANGE_SLICE_COLUMN), sums
        )
    )


def _find_balanced_intervals(items: DataFrame, max_span: timedelta) -> DataFrame:
    """Return the `first` and `last` position of the shortest zero-sum interval from each item, within `max_span`."""
    before = "(balance - signed AS level, 2 * position AS mark)"
    after = "(balance AS level, 2 * position + 1 AS mark)"
    boundaries = items.selectExpr(
        *_CLIENT_KEYS,
        "struct(position, time, item_no) AS item",
        f"inline(array({before}, {after}))",
    )
    boundaries = with_previous(
        boundaries,
        [*_CLIENT_KEYS, "level"],
        ["mark"],
        expr(f"mark div {ROWS_PER_TASK}"),
        "item",
        "start",
    )
    interval_ends = boundaries.where(
        (col("mark") % 2 == 1) & (col("item.time") <= col("start.time") + lit(max_span))
    )
    return materialize(
        interval_ends.selectExpr(
            *_CLIENT_KEYS,
            "start.position AS first",
            "item.position AS last",
            "start.item_no AS group_no",
        )
    )


def _select_non_overlapping_intervals(
    intervals: DataFrame, order_by: str, items_per_block: int
) -> DataFrame:
    """Greedily select non-overlapping intervals by their `order_by` endpoint, counting skipped overlaps as `rivals`.

    Blocks are processed independently. An interval that may overlap one in an earlier block is deferred to the next pass.
    """
    block_keys = [*_CLIENT_KEYS, "block"]
    intervals = intervals.withColumn(
        "block", expr(f"`{order_by}` div {items_per_block}")
    )
    preceding_window = (
        Window.partitionBy(*_CLIENT_KEYS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_bounds = intervals.groupBy(*block_keys).agg(F.max("last").alias("last"))
    block_bounds = block_bounds.select(
        *block_keys,
        coalesce(F.max("last").over(preceding_window), lit(0)).alias("reach"),
    )
    sorted_candidates_expr = f"sort_array(collect_list(struct(`{order_by}` AS turn, `first`, `last`, group_no))) AS candidates"
    selected_indices_expr = """aggregate(sequence(0, size(candidates) - 1), CAST(array() AS array<int>), (taken, next) ->
        if(candidates[next].first > coalesce(get(candidates, try_element_at(taken, -1)).last, reach),
           array_append(taken, next), taken))"""
    return (
        intervals.groupBy(*block_keys)
        .agg(expr(sorted_candidates_expr))
        .join(block_bounds, block_keys)
        .withColumn("taken", expr(selected_indices_expr))
        .selectExpr("*", "posexplode(taken) AS (turn, at)")
        .withColumn("own", expr("candidates[at]"))
        .withColumn(
            "rivals", expr("coalesce(get(taken, turn + 1), size(candidates)) - at - 1L")
        )
        .selectExpr(
            *_CLIENT_KEYS,
            "own.first",
            "own.last - own.first + 1 AS length",
            "own.group_no",
            "rivals",
        )
    )


def _get_interval_members(intervals: DataFrame, items: DataFrame) -> DataFrame:
    positions = repeat_rows(intervals, "length").withColumn(
        "position", col("first") + col("copy_no") - 1
    )
    return positions.join(items, [*_CLIENT_KEYS, "position"]).select(
        *_ITEM_KEYS, "group_no", "rivals"
    )


def _with_group_summary(members: DataFrame) -> DataFrame:
    is_transfer = expr(_IS_TRANSFER)
    groups = members.groupBy(*_GROUP_KEYS).agg(
        count_if(is_transfer).alias("transfers"),
        count_if(~is_transfer).alias("credits"),
        sum_where(is_transfer, "amount").alias("group_total"),
        floor((F.max(to_ticks("time")) - F.min(to_ticks("time"))) / 1e6).alias(
            "span_seconds"
        ),
    )
    members = members.selectExpr(
        *_GROUP_KEYS,
        "found_as",
        "side",
        "reference",
        "time AS occurred_at",
        "amount",
        "rivals",
    )
    return skew_join(members, groups, _GROUP_KEYS)
