"""Predict at notification time whether a transfer will settle on a later day and therefore appear as a break.

Settlement depends on cut-off times and banking days, which differ by transfer type. A shallow decision tree on type,
hour and weekday captures these thresholds. It is trained on the late-settlement rate of each feature combination,
weighted by transfer count, so training cost does not grow with data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    trim,
    upper,
    when,
)

from tallyhouse.config import TRAINING_CUTOFF, TRANSFER_TYPES
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    filter_not_null,
    read_bank,
    read_gateway,
)

_TRANSFER_KEY = "transfer_unique_no"
_TREE_DEPTH = 5
_MIN_LEAF_FRACTION = 0.005
_DEFAULT_PROBABILITY = 0.5


def build_settlement_outcomes(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Return each credited transfer that has a timestamp, with `type_no`, `hour`, `weekday` and `settled_late`."""
    type_no = coalesce(
        array_position(lit(list(TRANSFER_TYPES)), upper(trim("transfer_type"))), lit(0)
    )
    notifications = filter_not_null(credited(gateway), "transfer_timestamp")
    combined = union_by_name(
        notifications.select(
            _TRANSFER_KEY, "transfer_timestamp", type_no.alias("type_no")
        ),
        bank_credits(bank).selectExpr(f"rrn_num AS {_TRANSFER_KEY}", "value_date"),
    )
    return (
        filter_not_null(combined, _TRANSFER_KEY)
        .groupBy(_TRANSFER_KEY)
        .agg(
            F.min("transfer_timestamp").alias("time"),
            F.max("type_no").alias("type_no"),
            F.min("value_date").alias("settled_on"),
        )
        .where("time IS NOT NULL")
        .selectExpr(
            _TRANSFER_KEY,
            "date(time) AS transfer_day",
            "settled_on > date(time) AS settled_late",
            "type_no",
            "hour(time) AS hour",
            "weekday(date(time)) AS weekday",
        )
    )


def _build_features(training_counts: DataFrame) -> Column | None:
    """Build a vector of type, hour and weekday. Type is target-encoded by training late rate to group similar types."""
    type_counts = (
        training_counts.groupBy("type_no")
        .agg(F.sum("late").alias("late"), F.sum("weight").alias("weight"))
        .collect()
    )
    if not type_counts:
        return None
    type_late_rate = coalesce(
        *(
            when(col("type_no") == row.type_no, row.late / row.weight)
            for row in type_counts
        ),
        lit(
            sum(row.late for row in type_counts)
            / sum(row.weight for row in type_counts)
        ),
    )
    return array_to_vector(array(type_late_rate, "hour", "weekday")).alias("features")


def predict_late(outcomes: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on the known outcomes before `cutoff` and predict `late_probability` for every transfer on or after it."""
    outcomes = materialize(outcomes)
    is_training = col("transfer_day") < cutoff
    training_counts = materialize(
        filter_not_null(outcomes.where(is_training), "settled_late")
        .groupBy("type_no", "hour", "weekday")
        .agg(count_if("settled_late").alias("late"), count("*").alias("weight"))
    )
    scored = outcomes.where(~is_training)
    features = _build_features(training_counts)
    if features is None:
        scored = scored.withColumn("prediction", lit(_DEFAULT_PROBABILITY))
    else:
        tree = DecisionTreeRegressor(
            weightCol="weight",
            maxDepth=_TREE_DEPTH,
            minWeightFractionPerNode=_MIN_LEAF_FRACTION,
            seed=0,
        )
        model = tree.fit(
            training_counts.select(features, expr("late / weight AS label"), "weight")
        )
        scored = model.transform(scored.select("*", features))
    return scored.selectExpr(
        _TRANSFER_KEY,
        "transfer_day",
        "settled_late",
        "least(prediction, 1D) AS late_probability",
    )


def late_settlement_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict from the gateway's notification alone whether a transfer will settle on a later day."""
    return predict_late(
        build_settlement_outcomes(
            read_gateway(spark, data_dir), read_bank(spark, data_dir)
        ),
        cutoff,
    )
