"""One-to-one matching of two sets of events by nearest timestamp.

The result is equivalent to greedily taking the closest unmatched pair first, but candidate pairs are never
enumerated and each task handles a bounded number of timestamps per key. Most keys have at most one event per side
and are resolved by a single aggregation. For the remaining keys:

1. Each key's events are numbered in time order, then aggregated into counts per timestamp.
2. The timeline is split into blocks. The closest unmatched pair is always adjacent, so each block is matched using
   a heap of adjacent pairs. Events whose match could depend on another block are deferred to another pass with
   different block boundaries. A key that fits in one block is resolved in the first pass.
3. The runs of paired row numbers are expanded back into event pairs.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    when,
)

from tallyhouse.functions.times import MICROSECOND, to_ticks
from tallyhouse.operators.joins import (
    ROWS_PER_TASK,
    repeat_rows,
    skew_join,
    union_by_name,
)
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import with_row_numbers

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIDES = ("left", "right")


class EventGroup(NamedTuple):
    """Event counts at one timestamp. Row numbers start at `first`, with left events before right events."""

    at: int
    first: int
    lefts: int
    rights: int


class PairRun(NamedTuple):
    """A run of `pairs` consecutive left events, matched in order to the same number of consecutive right events."""

    left_first: int
    right_first: int
    pairs: int


def pair_by_time(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Pair events with columns (`keys`, `time`, `id`) that have the same keys and are at most `max_gap` apart.

    Events are deduplicated. Pairs are chosen by smallest gap, with ties broken by left time, left id, right time
    and right id (nulls first). Returns `keys`, `left_time`, `left_id`, `right_time` and `right_id`.
    """
    events = union_by_name(
        left.withColumn("side", lit("left")), right.withColumn("side", lit("right"))
    )
    bounds = (
        expr(f"{agg}(struct(time, id)) FILTER (WHERE side = '{side}') AS {side}_{agg}")
        for side in _SIDES
        for agg in ("min", "max")
    )
    key_bounds = materialize(events.groupBy(*keys).agg(*bounds).dropna())
    is_one_to_one = expr("left_min = left_max AND right_min = right_max")
    direct_pairs = key_bounds.where(
        is_one_to_one & (expr("abs(left_min.time - right_min.time)") <= lit(max_gap))
    ).selectExpr(
        *keys,
        *(
            f"{side}_min.{name} AS {side}_{name}"
            for side in _SIDES
            for name in ("time", "id")
        ),
    )
    ambiguous_keys = key_bounds.where(~is_one_to_one).select(*keys)
    if ambiguous_keys.isEmpty():
        return direct_pairs
    events = skew_join(events, ambiguous_keys, keys, "semi").distinct()
    return union_by_name(
        direct_pairs, _pair_ambiguous_events(events, keys, max_gap, rows_per_task)
    )


def _pair_ambiguous_events(
    events: DataFrame, keys: Sequence[str], max_gap: timedelta, rows_per_task: int
) -> DataFrame:
    events = materialize(
        with_row_numbers(events, keys, ["time", "side", "id"], "no", rows_per_task)
    )
    groups = events.groupBy(*keys, to_ticks("time").alias("at")).agg(
        F.min("no").alias("first"),
        *(expr(f"count_if(side = '{side}') AS {side}s") for side in _SIDES),
    )
    pairs = repeat_rows(
        _resolve_pairs(groups, keys, max_gap // MICROSECOND, rows_per_task),
        "pairs",
        rows_per_task,
    )
    for side in _SIDES:
        side_events = events.where(col("side") == side)
        side_events = side_events.selectExpr(
            *keys, *(f"{name} AS {side}_{name}" for name in ("no", "time", "id"))
        )
        pairs = pairs.withColumn(f"{side}_no", expr(f"{side}_first + copy_no - 1"))
        pairs = pairs.join(side_events, [*keys, f"{side}_no"])
    return pairs.select(*keys, "left_time", "left_id", "right_time", "right_id")


def _resolve_pairs(
    groups: DataFrame, keys: Sequence[str], max_gap: int, block_size: int
) -> DataFrame:
    """Return all pair runs. Boundaries shift by half a block per pass so the closest pair eventually shares a block."""
    groups = groups.withColumn("position", col("first"))
    runs = []
    while True:
        block = expr(f"(position + {len(runs) * (block_size // 2)}) div {block_size}")
        block_results = materialize(
            _pair_within_blocks(groups.withColumn("block", block), keys, max_gap)
        )
        runs.append(_explode_tuples(block_results, keys, "outcome[0]", PairRun._fields))
        unresolved = _explode_tuples(
            block_results, keys, "outcome[1]", EventGroup._fields
        )
        if unresolved.isEmpty():
            return union_by_name(*runs)
        groups = with_row_numbers(unresolved, keys, ["at"], "position", block_size)


def _explode_tuples(
    blocks: DataFrame, keys: Sequence[str], array_expr: str, fields: Sequence[str]
) -> DataFrame:
    exploded = blocks.selectExpr(*keys, f"explode({array_expr}) AS tuple")
    return exploded.selectExpr(
        *keys, *(f"tuple[{index}] AS {name}" for index, name in enumerate(fields))
    )


def _pair_within_blocks(
    groups: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Apply `pair_block` to every block of the keys with events on both sides, returning the result as `outcome`."""

    @arrow_udf("array<array<array<bigint>>>")
    def pair_block_udf(blocks: pa.Array, boundary_times: pa.Array) -> pa.Array:
        rows = zip(blocks.to_pylist(), boundary_times.to_pylist(), strict=True)
        return pa.array(
            [pair_block(*row, max_gap) for row in rows],
            pa.list_(pa.list_(pa.list_(pa.int64()))),
        )

    times = [when(col(f"{side}s") > 0, col("at")) for side in _SIDES]
    block_bounds = groups.groupBy(*keys, "block").agg(
        array(*map(F.min, times)).alias("firsts"),
        array(*map(F.max, times)).alias("lasts"),
    )
    preceding_window, following_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("block"), desc("block"))
    )
    prev_times = (F.max(col("lasts")[side]).over(preceding_window) for side in (0, 1))
    next_times = (F.min(col("firsts")[side]).over(following_window) for side in (0, 1))
    block_bounds = block_bounds.withColumn(
        "outside", array(*prev_times, *next_times)
    ).where(
        " AND ".join(
            f"coalesce(firsts[{side}], outside[{side}], outside[{side + 2}]) IS NOT NULL"
            for side in (0, 1)
        )
    )

    sorted_groups = sort_array(collect_list(array(*EventGroup._fields))).alias(
        "instants"
    )
    blocks = (
        groups.join(block_bounds, [*keys, "block"])
        .groupBy(*keys, "block", "outside")
        .agg(sorted_groups)
    )
    return blocks.select(*keys, pair_block_udf("instants", "outside").alias("outcome"))


def pair_block(
    groups: Sequence[EventGroup], boundary_times: Sequence[int | None], max_gap: int
) -> tuple[list[PairRun], list[EventGroup]]:
    """Greedily pair one block's sorted event groups. Return the confirmed pair runs and the unresolved groups.

    `boundary_times` holds the timestamps of the last left and right events before the block, then the first left
    and right events after it. If the next candidate pair involves such an external event, that event may already be
    matched. The local group is then marked unresolved and is also treated as external from that point on.
    """
    runs, unresolved = [], []
    unmatched, next_row_number, is_left = {}, {}, {}
    for ts, first_row_number, left_count, right_count in groups:
        if left_count and right_count:
            runs.append(
                PairRun(
                    first_row_number,
                    first_row_number + left_count,
                    min(left_count, right_count),
                )
            )
        if left_count != right_count:
            unmatched[ts], is_left[ts] = (
                abs(left_count - right_count),
                left_count > right_count,
            )
            next_row_number[ts] = first_row_number + (
                right_count if is_left[ts] else 2 * left_count
            )

    next_ts = dict(pairwise([-inf, *unmatched, inf]))
    prev_ts = {later_ts: earlier_ts for earlier_ts, later_ts in next_ts.items()}
    nearest_external = dict(
        zip(
            [(-inf, True), (-inf, False), (inf, True), (inf, False)],
            boundary_times,
            strict=True,
        )
    )
    candidate_heap: list[tuple] = []

    def push_candidate(earlier_ts: float, later_ts: float) -> None:
        ts, other_ts = (
            (later_ts, earlier_ts) if earlier_ts == -inf else (earlier_ts, later_ts)
        )
        if ts in unmatched and is_left[ts] != is_left.get(other_ts):
            match_ts = (
                other_ts
                if other_ts in unmatched
                else nearest_external[other_ts, not is_left[ts]]
            )
            if match_ts is not None and abs(ts - match_ts) <= max_gap:
                left_ts, right_ts = (ts, match_ts) if is_left[ts] else (match_ts, ts)
                heapq.heappush(
                    candidate_heap,
                    (abs(ts - match_ts), left_ts, right_ts, ts, other_ts),
                )

    def remove_group(ts: int) -> None:
        del unmatched[ts]
        next_ts[prev_ts[ts]], prev_ts[next_ts[ts]] = next_ts[ts], prev_ts[ts]
        push_candidate(prev_ts[ts], next_ts[ts])

    for neighbours in next_ts.items():
        push_candidate(*neighbours)
    while candidate_heap:
        _, left_ts, right_ts, ts, other_ts = heapq.heappop(candidate_heap)
        if ts in unmatched and other_ts in unmatched:
            pair_count = min(unmatched[left_ts], unmatched[right_ts])
            runs.append(
                PairRun(next_row_number[left_ts], next_row_number[right_ts], pair_count)
            )
            for paired_ts in (left_ts, right_ts):
                next_row_number[paired_ts] += pair_count
                unmatched[paired_ts] -= pair_count
                if not unmatched[paired_ts]:
                    remove_group(paired_ts)
        elif ts in unmatched and other_ts in (-inf, inf):
            nearest_external[other_ts, is_left[ts]] = ts
            left_count = unmatched[ts] if is_left[ts] else 0
            unresolved.append(
                EventGroup(
                    ts, next_row_number[ts], left_count, unmatched[ts] - left_count
                )
            )
            remove_group(ts)
    return runs, unresolved
