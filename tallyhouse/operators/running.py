"""Skew-resistant running sums, row numbers, lag/lead and as-of joins.

A standard window sorts all rows for a key in one task. These operators split each key's ordered rows into slices,
so a task processes either one slice, or one or two rows per slice of a key.

`slice_by` must be non-decreasing when sorted by `order`. It can be an hour bucket, a range of line numbers, or, if
the data has no naturally bounded slices, the column added by `with_range_slices`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.times import HOUR, to_ticks
from tallyhouse.operators.joins import ROWS_PER_TASK, find_hot_keys, union_by_name
from tallyhouse.operators.reuse import materialize

RANGE_SLICE_COLUMN = "range_slice"


def with_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `range_slice` by range partitioning on `order`, giving balanced slices even when values are clustered."""
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            RANGE_SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    sums: Mapping[str, Column],
    restart_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-key running sum column for each entry in `sums`, up to and including the current row.

    Each slice starts with an offset row holding the total of the preceding slices. A sum listed in `restart_by`
    resets for each value of the given column, which must be constant within a slice.
    """
    restarts = {name: [column] for name, column in (restart_by or {}).items()}
    rows = rows.withColumns({**sums, "_slice": slice_by, "_is_data": lit(True)})
    restart_columns = sorted(set().union(*restarts.values()))
    slice_totals = rows.groupBy(*keys, *restart_columns, "_slice").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offsets = slice_totals.withColumns(
        {
            name: F.sum(name).over(
                _preceding_slices_window(*keys, *restarts.get(name, ()))
            )
            for name in sums
        }
    ).dropna("all", subset=list(sums))

    running_window = _running_slice_window(keys, order)
    summed = union_by_name(rows, offsets).withColumns(
        {name: F.sum(name).over(running_window) for name in sums}
    )
    return summed.where("_is_data").drop("_slice", "_is_data")


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add 1-based row numbers per key, sorted by `order`. Rows are sliced only if sampling detects a hot key."""
    if not find_hot_keys(
        rows.select(xxhash64(*keys).alias("key")), rows_per_task=rows_per_task
    ):
        return rows.withColumn(
            name,
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
        )
    sliced = with_range_slices(rows, [*keys, *order])
    return with_running_sums(
        sliced, keys, order, col(RANGE_SLICE_COLUMN), {name: lit(1)}
    ).drop(RANGE_SLICE_COLUMN)


def asof_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add the latest `value` from `lookup_df` for each row's key at or before its `time`, or null if none exists.

    `lookup_df` must have at most one row per key and time, and no null values. The inputs are unioned and
    forward-filled to avoid a range join. Each hour with rows is seeded with the last value from earlier hours.
    """
    timeline = union_by_name(
        rows.withColumn("_asks", lit(True)),
        lookup_df.select(*keys, time, value, lit(False).alias("_asks")),
    ).withColumns({"_slice": to_ticks(time, HOUR), "_is_data": lit(True)})
    hourly_values = timeline.groupBy(*keys, "_slice").agg(
        max_by(value, when(~col("_asks"), col(time))).alias(value),
        F.max("_asks").alias("_is_asked"),
    )
    prev_value = last(value, ignorenulls=True).over(_preceding_slices_window(*keys))
    seed_rows = hourly_values.withColumn(value, prev_value).where(
        f"_is_asked AND `{value}` IS NOT NULL"
    )

    latest_value = last(value, ignorenulls=True).over(
        _running_slice_window(keys, [time, "_asks"])
    )
    return (
        union_by_name(timeline, seed_rows)
        .withColumn(value, latest_value)
        .where("_asks")
        .select(*rows.columns, value)
    )


def _preceding_slices_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a running window within a slice. The offset or seed row has a null `_is_data`, so it sorts first."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_is_data", *order)
    return slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the previous row's `value` per key (lag), or null for the first row."""
    return _with_neighbour(
        rows.withColumn("_slice", slice_by), keys, order, value, name, lag, lead
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the next row's `value` per key (lead), or null for the last row."""
    return _with_neighbour(
        rows.withColumn("_slice", slice_by), keys, order, value, name, lead, lag
    )


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    offset_fn: Callable[..., Column],
    reverse_offset_fn: Callable[..., Column],
) -> DataFrame:
    """Apply lag or lead within each slice, then across slices using only each slice's first and last rows."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    rows = rows.withColumns(
        {
            name: offset_fn(value).over(slice_window),
            "_has_neighbour": offset_fn(lit(True), 1, False).over(slice_window),
            "_is_neighbour": reverse_offset_fn(lit(True), 1, False).over(slice_window),
        }
    )
    is_interior = col("_has_neighbour") & col("_is_neighbour")
    cross_slice_value = offset_fn(value).over(Window.partitionBy(*keys).orderBy(*order))
    boundary_rows = rows.where(~is_interior).withColumn(
        name, when(col("_has_neighbour"), rows[name]).otherwise(cross_slice_value)
    )
    return union_by_name(rows.where(is_interior), boundary_rows).drop(
        "_slice", "_has_neighbour", "_is_neighbour"
    )
