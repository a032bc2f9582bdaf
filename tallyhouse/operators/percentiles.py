"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

_BINS_PER_DOUBLING = 64


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return nearest-rank percentiles per key, at ascending rank ceil(p * n / 100), with n as `population`.

    `histogram` has one row per key and non-null value, with its frequency in `weight`. Spark's `percentile`
    collects an entire group in one buffer. This function instead counts values in logarithmic bins, at most a few
    thousand per key, and sorts only the bins that contain a requested rank.
    """
    bin_expr = f"int(signum({value}) * floor(log2(1 + abs(double({value}))) * {_BINS_PER_DOUBLING}))"
    histogram = histogram.selectExpr(*keys, value, weight, f"{bin_expr} AS _bin")

    key_window = Window.partitionBy(*keys)
    bins = histogram.groupBy(*keys, "_bin").agg(F.sum(weight).alias("_size"))
    bins = bins.withColumns(
        {
            "_before": F.sum("_size").over(key_window.orderBy("_bin")) - col("_size"),
            "population": F.sum("_size").over(key_window),
        }
    )
    target_bins = (
        bins.withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_position", expr("(_percent * population + 99) div 100 - _before"))
        .where("_position BETWEEN 1 AND _size")
    )

    bin_window = Window.partitionBy(*keys, "_percent").orderBy(value)
    candidates = histogram.join(target_bins, [*keys, "_bin"]).withColumn(
        "_through", F.sum(weight).over(bin_window)
    )
    return (
        candidates.where(f"_through >= _position AND _through - {weight} < _position")
        .groupBy(*keys, "population")
        .agg(
            *(
                expr(f"max({value}) FILTER (WHERE _percent = {p}) AS {name}")
                for name, p in percentiles.items()
            )
        )
    )
