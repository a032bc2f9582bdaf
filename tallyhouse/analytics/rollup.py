"""Gateway volumes with subtotals by month, day, transfer type and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, posexplode, struct

from tallyhouse.functions.money import sum_where
from tallyhouse.functions.times import day_of, month_of
from tallyhouse.sources.feeds import filter_not_null, read_gateway

DIMENSIONS = ("transfer_month", "transfer_day", "transfer_type", "status")
# Rollup level names: LEVELS[n] groups by the first n dimensions.
LEVELS = ("ALL", "MONTH", "DAY", "TYPE", "STATUS")


def build_collection_rollup(gateway: DataFrame) -> DataFrame:
    """Aggregate notification counts, amounts and exact distinct transfer and client counts at every rollup level.

    A rollup with two distinct counts would expand every row 15x before the shuffle. Instead, each transfer id and
    client id is pre-aggregated to the finest grain, and its rows are sorted by the dimensions. The first dimension
    that differs from the previous row determines the levels at which the row is the id's first occurrence, so the
    distinct counts become plain sums. An id's window partition never has more rows than the report itself.
    """
    notifications = filter_not_null(gateway, "transfer_timestamp").withColumn(
        "transfer_day", day_of("transfer_timestamp")
    )
    totals_by_id = (
        notifications.selectExpr(
            "*",
            "stack(2, true, transfer_unique_no, false, client_id) AS (is_transfer, id)",
        )
        .groupBy("is_transfer", "id", *DIMENSIONS[1:])
        .agg(count("*").alias("notifications"), F.sum("transfer_amt").alias("amount"))
        .withColumn("transfer_month", month_of("transfer_day"))
    )
    previous_dimensions = lag(struct(*DIMENSIONS)).over(
        Window.partitionBy("is_transfer", "id").orderBy(*DIMENSIONS)
    )
    when_clauses = " ".join(
        f"WHEN NOT {name} <=> previous.{name} THEN {depth}"
        for depth, name in enumerate(DIMENSIONS, 1)
    )
    first_changed_depth = expr(
        f"CASE WHEN previous IS NULL THEN 0 {when_clauses} END AS new_from"
    )
    partial_totals = (
        totals_by_id.withColumn("previous", previous_dimensions)
        .groupBy(*DIMENSIONS, "is_transfer", first_changed_depth)
        .agg(
            count("id").alias("ids"),
            *(F.sum(name).alias(name) for name in ("notifications", "amount")),
        )
    )

    exploded_levels = partial_totals.select(
        "*", posexplode(lit(list(LEVELS))).alias("depth", "level")
    )
    group_keys = (
        expr(f"if(depth >= {depth}, {name}, NULL) AS {name}")
        for depth, name in enumerate(DIMENSIONS, 1)
    )
    return exploded_levels.groupBy("level", *group_keys).agg(
        expr("sum(if(is_transfer, notifications, 0)) AS notifications"),
        sum_where(col("is_transfer"), "amount").alias("amount"),
        expr("sum(if(is_transfer AND new_from <= depth, ids, 0)) AS transfer_count"),
        expr("sum(if(NOT is_transfer AND new_from <= depth, ids, 0)) AS client_count"),
    )


def collection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gateway volumes by month, day, transfer type and status, with subtotals at each level."""
    return build_collection_rollup(read_gateway(spark, data_dir))


COLLECTION_ROLLUP_SQL = """
SELECT CASE grouping(transfer_month, transfer_day, transfer_type, status)
           WHEN 0 THEN 'STATUS' WHEN 1 THEN 'TYPE' WHEN 3 THEN 'DAY' WHEN 7 THEN 'MONTH' ELSE 'ALL' END AS level,
    transfer_month, transfer_day, transfer_type, status, count(*) AS notifications,
    coalesce(sum(transfer_amt), 0) AS amount, count(DISTINCT transfer_unique_no) AS transfer_count,
    count(DISTINCT client_id) AS client_count
FROM (SELECT *, transfer_timestamp::DATE AS transfer_day, date_trunc('month', transfer_day)::DATE AS transfer_month
      FROM ec_notify_request WHERE transfer_timestamp IS NOT NULL)
GROUP BY ROLLUP (transfer_month, transfer_day, transfer_type, status) HAVING count(*) > 0"""
