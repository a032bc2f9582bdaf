"""A skew-resistant full outer join within each day.

Adaptive query execution cannot split a full outer join, so this join is salted. Null keys, which never match, are
distributed across partitions. Each hot key gets a two-dimensional salt grid: each side is salted along its own
dimension and replicated along the other, so every left-right pair is joined in exactly one cell.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tallyhouse.operators.joins import (
    ROWS_PER_TASK,
    NULL_SALT_COLUMN,
    null_key_salt,
    deterministic_salt,
    skew_join,
    union_by_name,
)
from tallyhouse.operators.reuse import materialize

DAY = "recon_date"
_JOIN_KEY = "_key"


class JoinSide(NamedTuple):
    """One join input. If `amount` is set, that column is summed before the join, grouped by all other columns."""

    rows: DataFrame
    key: str
    amount: str | None = None

    @property
    def grain(self) -> list[str]:
        return [name for name in self.rows.columns if name != self.amount]

    def groups(self) -> DataFrame:
        return (
            self.rows.groupBy(*self.grain).agg(F.sum(self.amount).alias(self.amount))
            if self.amount
            else self.rows
        )


def plan_salt_grids(
    left: JoinSide,
    right: JoinSide,
    hot_keys: DataFrame | None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame | None:
    """Return the salt bucket counts (`left_parts`, `right_parts`) per day and hot key, or None if no key is hot.

    The result is materialized so Spark can choose between a broadcast and a shuffle based on its measured size.
    """
    if hot_keys is None:
        return None
    sides = {"left": left, "right": right}
    groups = union_by_name(
        *(
            side.rows.select(DAY, side.key, xxhash64(*side.grain)).toDF(
                DAY, _JOIN_KEY, name
            )
            for name, side in sides.items()
        )
    )
    bucket_counts = (
        expr(f"int(1 + count(`{name}`) div {rows_per_task}) AS {name}_parts")
        for name in sides
    )
    hot_groups = skew_join(
        groups, hot_keys.toDF(_JOIN_KEY), [_JOIN_KEY], "semi"
    ).distinct()
    return materialize(hot_groups.groupBy(DAY, _JOIN_KEY).agg(*bucket_counts))


def full_outer_join(
    left: JoinSide, right: JoinSide, grids: DataFrame | None = None
) -> DataFrame:
    """Full outer join both sides' groups on their keys and `recon_date`, the only column they may share."""
    on = [DAY, _JOIN_KEY, NULL_SALT_COLUMN]
    if grids is None:
        return (
            _repartition_and_aggregate(left)
            .join(_repartition_and_aggregate(right), on, "full")
            .drop(_JOIN_KEY, NULL_SALT_COLUMN)
        )

    salt_columns = ["_left_part", "_right_part"]
    joined = _salt_and_replicate(left, grids, "left", "right").join(
        _salt_and_replicate(right, grids, "right", "left"), [*on, *salt_columns], "full"
    )
    # Only rows with matches are replicated, so an unmatched replica just landed in an empty salt bucket and is dropped.
    is_unmatched_replica = "(_left_copied <=> true AND _right_copied IS NULL) OR (_right_copied <=> true AND _left_copied IS NULL)"
    return joined.where(f"NOT ({is_unmatched_replica})").drop(
        _JOIN_KEY, NULL_SALT_COLUMN, *salt_columns, "_left_copied", "_right_copied"
    )


def _repartition_and_aggregate(side: JoinSide) -> DataFrame:
    """Shuffle once for both the aggregation and the join, since map-side aggregation saves little without hot keys."""
    df = side.rows.withColumn(
        NULL_SALT_COLUMN, null_key_salt([side.key], side.grain)
    ).repartition(DAY, side.key, NULL_SALT_COLUMN)
    return side._replace(rows=df).groups().withColumn(_JOIN_KEY, col(side.key))


def _salt_and_replicate(
    side: JoinSide, grids: DataFrame, side_name: str, other_name: str
) -> DataFrame:
    """Pre-aggregate a side, assign each group a salt bucket and replicate it across the other side's buckets."""
    groups = side.groups().withColumn(_JOIN_KEY, col(side.key))
    salted = skew_join(groups, grids, [DAY, _JOIN_KEY], "left").selectExpr(
        *(f"`{name}`" for name in groups.columns),
        f"pmod({deterministic_salt(side.grain)}, coalesce({side_name}_parts, 1)) AS _{side_name}_part",
        f"explode(sequence(0, coalesce({other_name}_parts, 1) - 1)) AS _{other_name}_part",
        f"coalesce({other_name}_parts, 1) > 1 AS _{side_name}_copied",
    )
    return salted.withColumn(NULL_SALT_COLUMN, null_key_salt([side.key], side.grain))
