"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    find_hot_keys,
    repeat_rows,
    skew_join,
    with_group_aggregates,
)
from tallyhouse.operators.outer_join import JoinSide, full_outer_join, plan_salt_grids
from tallyhouse.operators.pairing import EventGroup, pair_by_time, pair_block
from tallyhouse.operators.percentiles import exact_percentiles
from tallyhouse.operators.running import (
    asof_join,
    with_row_numbers,
    with_running_sums,
    with_next,
    with_previous,
)
from tallyhouse.session import session_settings
from tests import brute_force
from tests.support import (
    NOON,
    multiset,
    get_final_plan,
    make_df,
    max_partition_fraction,
    to_row_multiset,
)

MINUTE = timedelta(minutes=1)


def make_key_window(*extra_keys):
    return Window.partitionBy("key", *extra_keys).orderBy("id")


@pytest.fixture
def skewed(spark):
    """Return 3000 rows, over half with a single hot key and 10% with a null key. Some values are null."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 3 > 0 THEN 'hot' ELSE string(id % 200) END AS key",
        "nullif(hash(id) % 7, 0) AS value",
    )


def test_detects_hot_keys_from_sample(skewed):
    hot_keys = find_hot_keys(
        skewed.selectExpr("key", "string(id) AS id"), rows_per_task=200
    )
    assert {
        name: to_row_multiset(values_df) for name, values_df in hot_keys.items()
    } == {"key": multiset(("hot",), (None,))}


def test_salts_any_number_of_hot_keys(spark):
    df = spark.range(1500 * 20).selectExpr(
        "0 AS recon_date", "string(id % 1500) AS key", "id"
    )
    hot_keys_df = find_hot_keys(df.select("key"), rows_per_task=5)["key"]
    grids_df = plan_salt_grids(
        JoinSide(df, "key"), JoinSide(df.limit(0), "key"), hot_keys_df, rows_per_task=5
    )
    assert to_row_multiset(grids_df, "left_parts", "right_parts") == {(5, 1): 1500}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_aqe_splits_skewed_join_to_own_aggregate(spark, skewed, large_data_plans, how):
    totals_df = skewed.groupBy("key").count().where("count <> 5")
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with session_settings(spark, thresholds):
        assert "skew=true" in get_final_plan(skew_join(skewed, totals_df, ["key"], how))
        assert to_row_multiset(
            skew_join(skewed, totals_df, ["key"], how)
        ) == to_row_multiset(skewed.join(totals_df, "key", how))


@pytest.mark.parametrize(
    "hot_keys", [[], [None], ["hot", "3", "absent", "right only", None]]
)
def test_salted_full_outer_join_matches_unsalted_join(spark, skewed, hot_keys):
    hot_keys = (
        spark.createDataFrame(list(zip(hot_keys)), "value string") if hot_keys else None
    )
    left_df = skewed.where("id < 190").selectExpr(
        "id % 4 AS recon_date", "key AS a", "value AS x"
    )
    right_df = skewed.where("id < 95").selectExpr(
        "id % 5 AS recon_date", "if(id < 9, 'right only', key) AS b", "id AS y"
    )
    unsalted_df = left_df.join(
        right_df.withColumnRenamed("recon_date", "other"),
        expr("recon_date = other AND a = b"),
        "full",
    )
    sides = JoinSide(left_df, "a"), JoinSide(right_df, "b")
    salted_df = full_outer_join(
        *sides, plan_salt_grids(*sides, hot_keys, rows_per_task=2)
    )
    assert to_row_multiset(salted_df) == to_row_multiset(
        unsalted_df.selectExpr("coalesce(recon_date, other)", "a", "x", "b", "y")
    )


@pytest.mark.parametrize(
    "rows_per_task, max_share", [(200, 0.5), (1000, 0.5), (100_000, 1)]
)
def test_group_aggregates_match_window_without_shuffling_hot_rows(
    skewed, large_data_plans, rows_per_task, max_share
):
    result_df = with_group_aggregates(
        skewed, "key", {"total": F.sum("value")}, rows_per_task
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        skewed.select("*", F.sum("value").over(Window.partitionBy("key")))
    )
    assert max_partition_fraction(result_df) < max_share


def test_large_repeat_count_is_distributed_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, "name copies", [("a", 1), ("b", 1001)]),
        "copies",
        rows_per_task=10,
    )
    assert to_row_multiset(repeated_df) == multiset(
        ("a", 1), *(("b", i) for i in range(1, 1002))
    )
    assert max_partition_fraction(repeated_df) <= 0.25


def test_running_sums_match_window_and_distribute_hot_key(skewed, large_data_plans):
    df = skewed.withColumn("period", expr("id div 700"))
    value = col("value")
    result_df = with_running_sums(
        df,
        ["key"],
        ["id"],
        expr("id div 50"),
        {"all": value, "own": value},
        {"own": "period"},
    )
    period_window = make_key_window("period")
    assert to_row_multiset(result_df) == to_row_multiset(
        df.select(
            "*", F.sum(value).over(make_key_window()), F.sum(value).over(period_window)
        )
    )
    assert max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize("slice_length", [1, 3, 50])
@pytest.mark.parametrize("operator, plain", [(with_previous, lag), (with_next, lead)])
def test_previous_and_next_match_lag_and_lead(skewed, operator, plain, slice_length):
    result_df = operator(
        skewed, ["key"], ["id"], expr(f"id div {slice_length}"), "value", "neighbour"
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        skewed.select("*", plain("value").over(make_key_window()))
    )


@pytest.mark.parametrize("rows_per_task, max_share", [(100, 0.5), (100_000, 1)])
def test_row_numbers_match_window(skewed, large_data_plans, rows_per_task, max_share):
    numbered_df = with_row_numbers(skewed, ["key"], ["id"], "number", rows_per_task)
    assert to_row_multiset(numbered_df) == to_row_multiset(
        skewed.select("*", row_number().over(make_key_window()))
    )
    assert max_partition_fraction(numbered_df) < max_share


def test_asof_join_returns_latest_value_at_or_before_each_row(spark):
    rng = random.Random(0)
    times = [NOON + i * 20 * MINUTE for i in range(60)]
    history = [
        (key, time, rng.randrange(10**6))
        for key in "ab"
        for time in sorted(rng.sample(times, 8))
    ]
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice(times)) for _ in range(400)
    ]
    joined_df = asof_join(
        make_df(spark, "key time", rows),
        make_df(spark, "key time fact", history),
        ["key"],
        "time",
        "fact",
    )

    def get_latest_value(key, time):
        return next(
            (
                value
                for row_key, valid_from, value in reversed(history)
                if row_key == key and valid_from <= time
            ),
            None,
        )

    assert to_row_multiset(joined_df) == multiset(
        *((*row, get_latest_value(*row)) for row in rows)
    )


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(int(rng.gauss(0, 3) ** 5) for _ in range(size))
        for size in (1, 2, 7, 100, 3000)
    }
    histogram = [
        (size, *value_count)
        for size, values in groups.items()
        for value_count in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_df(spark, "key value weight", histogram),
        ["key"],
        "value",
        "weight",
        percentiles,
    )
    assert to_row_multiset(result_df) == multiset(
        *(
            (n, n, *(values[math.ceil(p * n / 100) - 1] for p in percentiles.values()))
            for n, values in groups.items()
        )
    )


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    edges += [("hub", f"leaf{i}") for i in range(300)] + [("loop", "loop")]
    edges += [
        (f"node{rng.randrange(120)}", f"node{rng.randrange(120)}") for _ in range(60)
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a b", edges), edges_per_task
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.find_connected_components(edges))
    )


def assert_pairs_greedily(spark, left_events, right_events, max_gap, rows_per_task):
    dfs = (
        make_df(spark, "key time id", events) for events in (left_events, right_events)
    )
    pairs_df = pair_by_time(*dfs, ["key"], max_gap, rows_per_task)
    expected = brute_force.match_pairs_greedily(left_events, right_events, max_gap)
    assert expected and to_row_multiset(pairs_df) == multiset(
        *((*left, *right[1:]) for left, right in expected)
    )


@pytest.mark.parametrize(
    "minutes, rows_per_task", [(3, 5), (400, 1000), (400, 60), (3000, 1000), (3000, 60)]
)
def test_pairing_matches_brute_force_greedy_pairing(spark, minutes, rows_per_task):
    rng = random.Random(minutes)
    left_events, right_events = (
        [
            (rng.choice("aab"), NOON + rng.randrange(minutes) * MINUTE, rng.choice(ids))
            for _ in range(600)
        ]
        for ids in (list(map(str, range(90))), [None, *map(str, range(40))])
    )
    assert_pairs_greedily(spark, left_events, right_events, 3 * MINUTE, rows_per_task)


@pytest.mark.parametrize("rows_per_task", [1000, 40])
def test_pairing_resolves_dependency_chain_across_blocks(spark, rows_per_task):
    """Gaps between events shrink over time, so each pair can be resolved only after the next one."""
    times = [
        NOON + timedelta(seconds=sum(range(200, 200 - step, -1))) for step in range(71)
    ]
    left_events, right_events = (
        [("key", time, "id") for time in times[side::2]] for side in (0, 1)
    )
    assert_pairs_greedily(
        spark, left_events, right_events, timedelta(seconds=200), rows_per_task
    )


def test_pairing_handles_blocks_with_events_from_one_side_only(spark):
    events = [("key", NOON + timedelta(microseconds=i), "id") for i in range(35)]
    assert_pairs_greedily(spark, events[:19], events[19:], MINUTE, rows_per_task=20)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(-8, 24),
        st.sampled_from([(1, 0), (0, 1), (2, 0), (0, 3), (1, 2), (3, 1), (1, 1)]),
    )
)
def test_pairs_resolved_within_block_match_global_pairing(counts):
    max_gap, block = 5, range(16)
    event_groups = [EventGroup(ts, 10 * ts, *counts[ts]) for ts in sorted(counts)]

    def expand_events(groups):
        left_events = [
            (0, ts, first_id + i)
            for ts, first_id, size, _ in groups
            for i in range(size)
        ]
        return left_events, [
            (0, ts, first_id + offset + i)
            for ts, first_id, offset, size in groups
            for i in range(size)
        ]

    sides = expand_events(event_groups)
    prev_times = [
        max((ts for _, ts, _ in side if ts < block.start), default=None)
        for side in sides
    ]
    next_times = [
        min((ts for _, ts, _ in side if ts >= block.stop), default=None)
        for side in sides
    ]
    runs, unresolved_groups = pair_block(
        [group for group in event_groups if group.at in block],
        prev_times + next_times,
        max_gap,
    )

    resolved_pairs = {
        (left + i, right + i)
        for left, right, num_pairs in runs
        for i in range(num_pairs)
    }
    resolved_events = {
        event for event in chain(*sides) if event[1] in block
    }.difference(*expand_events(unresolved_groups))
    global_pairs = brute_force.match_pairs_greedily(*sides, max_gap)
    assert resolved_pairs == {
        (left[2], right[2])
        for left, right in global_pairs
        if left in resolved_events or right in resolved_events
    }
