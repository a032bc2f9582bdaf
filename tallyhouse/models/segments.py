"""Segment retailers by top-up behaviour using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from tallyhouse.operators.reuse import materialize, run_concurrently
from tallyhouse.sources.feeds import credited, read_gateway

FEATURES = ("log_count", "mean_log_amount", "upi_share")
NUM_SEGMENTS = 4
_NUM_INITS = 4
_MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.005
# A smaller standard deviation is floating-point noise caused by summation order.
_MIN_STDDEV = 1e-12


def build_retailer_features(gateway: DataFrame) -> DataFrame:
    """Compute each retailer's log top-up count, mean log amount and share of UPI top-ups."""
    return (
        credited(gateway)
        .where("client_id IS NOT NULL AND transfer_amt > 0")
        .groupBy("client_id")
        .agg(
            expr("ln(count(*)) AS log_count"),
            expr("avg(ln(transfer_amt)) AS mean_log_amount"),
            expr("count_if(transfer_type = 'UPI') / count(*) AS upi_share"),
        )
    )


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    return (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)


def segment_retailers(features: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a `segment` column from the lowest-cost of several k-means fits on the standardised features.

    Segments are numbered in ascending order of top-up frequency. There are fewer than `segments` only if
    there are fewer distinct feature vectors.
    """
    features = materialize(features)
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    scaled_features = array(*(_standardise(name, *stats[name]) for name in FEATURES))
    segments = features.select(scaled_features).distinct().limit(segments).count()
    if segments < 2:
        return features.withColumn("segment", lit(0))

    training_df = features.withColumn("features", array_to_vector(scaled_features))
    k_means = partial(
        KMeans, k=segments, initSteps=segments, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    estimators = [k_means(seed=seed) for seed in range(_NUM_INITS)]
    models = run_concurrently(
        features.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(training_df).select(
        *features.columns, ranks[col("prediction")].alias("segment")
    )


def retailer_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment retailers by top-up frequency, amount and transfer type."""
    return segment_retailers(
        build_retailer_features(read_gateway(spark, data_dir)), segments
    )
