"""Forecast hourly credited notifications as a baseline for detecting unusually low or high traffic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, lit, try_divide, when

from tallyhouse.config import PERIOD_START, TRAINING_CUTOFF, TRANSFER_TYPES
from tallyhouse.functions.times import HOUR, hour_of, moment
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import credited, read_gateway

HORIZON = timedelta(days=7)
# Smoothing prior: above this many notifications, a type's own hourly seasonality outweighs the pooled seasonality.
_PRIOR_NOTIFICATIONS = 200


def count_hourly_notifications(gateway: DataFrame, start: date, end: date) -> DataFrame:
    """Return the `actual` count of credited notifications per type for every hour from `start` to `end` (exclusive)."""
    timestamp = col("transfer_timestamp")
    is_in_scope = (
        col("transfer_type").isin(*TRANSFER_TYPES)
        & (timestamp >= moment(start))
        & (timestamp < moment(end))
    )
    notifications = (
        credited(gateway)
        .where(is_in_scope)
        .select("transfer_type", hour_of("transfer_timestamp"), lit(1))
    )
    hours = gateway.sparkSession.range(0, (end - start) // HOUR, numPartitions=1)
    calendar = hours.select(
        explode(lit(list(TRANSFER_TYPES))), moment(start) + hours.id * lit(HOUR), lit(0)
    )
    combined = union_by_name(
        *(
            df.toDF("transfer_type", "hour_start", "actual")
            for df in (notifications, calendar)
        )
    )
    return combined.groupBy("transfer_type", "hour_start").agg(
        F.sum("actual").alias("actual")
    )


def forecast_hours(counts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each hour from `cutoff` onwards as type mean x weekday factor x hour factor, fitted on earlier hours.

    Seasonal factors are pooled across types to reduce variance for low-volume types. Each type's deviation from the
    pooled hourly pattern is weighted by its volume. The window functions process only four rows per calendar hour.
    """
    is_training = col("hour_start") < moment(cutoff)
    training_actual = when(is_training, col("actual"))
    hour = F.hour("hour_start")
    weekday = F.weekday(col("hour_start").cast("date"))

    def training_mean(*partition_by: Column | str) -> Column:
        return avg(training_actual).over(Window.partitionBy(*partition_by))

    def seasonal_factor(partition_by: Column) -> Column:
        return coalesce(
            try_divide(training_mean(partition_by), training_mean()), lit(1.0)
        )

    baseline = counts.withColumn(
        "shared",
        coalesce(training_mean("transfer_type"), lit(0.0))
        * seasonal_factor(hour)
        * seasonal_factor(weekday),
    )
    observed, expected = (
        F.sum(when(is_training, col(name)).otherwise(0)).over(
            Window.partitionBy("transfer_type", hour)
        )
        + _PRIOR_NOTIFICATIONS
        for name in ("actual", "shared")
    )
    return (
        baseline.withColumn("forecast", col("shared") * observed / expected)
        .where(~is_training)
        .drop("shared")
    )


def collection_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    cutoff: date = TRAINING_CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Forecast hourly credited notifications per transfer type from `cutoff` onwards, alongside the actual counts."""
    return forecast_hours(
        count_hourly_notifications(
            read_gateway(spark, data_dir), first_day, cutoff + horizon
        ),
        cutoff,
    )
