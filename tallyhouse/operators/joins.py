"""Skew-resistant equi-joins that distribute hot keys and null keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, expr

from tallyhouse.operators.reuse import materialize
from tallyhouse.session import get_target_parallelism

# Target maximum number of rows per key in one task. A key with more rows is a hot key.
ROWS_PER_TASK = 50_000
NULL_SALT_COLUMN = "_scatter"
_SAMPLED_ROWS_PER_TASK = 100


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning several datasets and grouping by their common key replaces a full outer join of their aggregates
    with a single shuffle, and hot keys benefit from map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions adaptive query execution (AQE) can split.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle. An input that was just
    aggregated by the join key does not, so the common pattern of joining rows to their own aggregates stays skewed.
    Adding a salt column to the join key forces a separate shuffle on both sides. The salt also distributes rows
    with null keys, which never match but would all hash to one partition. An input whose measured size is below
    Spark's broadcast threshold is still broadcast.

    Spark detects skew by compressed size, and duplicate rows compress to almost nothing, so aggregate them first.
    """
    left, right = (
        side.withColumn(NULL_SALT_COLUMN, null_key_salt(on, side.columns))
        for side in (left, right)
    )
    return left.join(right, [*on, NULL_SALT_COLUMN], how).drop(NULL_SALT_COLUMN)


def null_key_salt(keys: Sequence[str], columns: Sequence[str]) -> Column:
    """Return a salt to add to the join key: a hash of `columns` if any of `keys` is null, otherwise 0."""
    has_null = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return expr(f"CASE WHEN {has_null} THEN {deterministic_salt(columns)} ELSE 0 END")


def deterministic_salt(columns: Sequence[str]) -> str:
    """Return a SQL salt expression based only on row values, so task retries send each row to the same partition."""
    return "hash({})".format(", ".join(f"`{name}`" for name in columns))


def find_hot_keys(
    *key_dfs: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> dict[str, DataFrame]:
    """Map each skewed column's name to its `value`s, including null, estimated to exceed `rows_per_task` rows.

    Columns with the same name are counted together, and all columns must have the same type. Counts are sampled in
    one pass over each DataFrame. The estimate affects only how work is distributed, never query results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sampled = union_by_name(
        *(
            df.sample(fraction, seed=0).unpivot([], df.columns, "name", "value")
            for df in key_dfs
        )
    )
    hot_keys = (
        sampled.groupBy("name", "value")
        .count()
        .where(f"count > {fraction * rows_per_task}")
    )
    if hot_keys.isEmpty():
        return {}
    hot_keys = materialize(hot_keys)
    names = (row.name for row in hot_keys.select("name").distinct().collect())
    return {name: hot_keys.where(col("name") == name).select("value") for name in names}


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over all rows with the same `key`, including null.

    Non-skewed keys use a window, which needs one shuffle instead of a join's two. Rows with hot keys are joined to
    their aggregates instead, and are not shuffled if the hot key count is small enough to broadcast.
    """
    window_columns = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    hot_values = find_hot_keys(df.select(key), rows_per_task=rows_per_task)
    if not hot_values:
        return df.withColumns(window_columns)

    # Wrap the key in an array to make the join null-safe.
    df, hot_keys = df.withColumn("_key", array(key)), hot_values[key].select(
        array("value").alias("_key")
    )
    can_broadcast = hot_keys.count() <= ROWS_PER_TASK

    def join_on_key(right: DataFrame, how: str) -> DataFrame:
        return skew_join(
            df, broadcast(right) if can_broadcast else right, ["_key"], how
        )

    skewed_df = join_on_key(hot_keys, "semi")
    non_skewed_df = join_on_key(hot_keys, "anti")
    hot_aggregates = skewed_df.groupBy("_key").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return union_by_name(
        non_skewed_df.withColumns(window_columns), join_on_key(hot_aggregates, "inner")
    ).drop("_key")


def repeat_rows(
    df: DataFrame, count_column: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Explode the positive `count_column` into rows with a 1-based `copy_no`, splitting large counts across tasks."""
    chunks = df.withColumn(
        "_done", expr(f"explode(sequence(0, {count_column} - 1, {rows_per_task}))")
    )
    chunks = chunks.repartition(
        get_target_parallelism(df.sparkSession), *chunks.columns
    )
    copy_no = expr(
        f"explode(sequence(_done + 1, least({count_column}, _done + {rows_per_task})))"
    )
    return chunks.withColumn("copy_no", copy_no).drop(count_column, "_done")
