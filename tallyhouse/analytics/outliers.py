"""Detection of unusually large transfers per retailer, using the median and median absolute deviation (MAD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.percentiles import exact_percentiles
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import credited, select_distinct_non_null, read_gateway

MIN_TRANSFERS = 8
MAX_DEVIATIONS = 10
_CLIENT_KEY = ["client_id"]
_TRANSFER_COLUMNS = ("client_id", "transfer_unique_no", "transfer_amt")


def flag_outliers(
    gateway: DataFrame,
    max_deviations: int = MAX_DEVIATIONS,
    min_transfers: int = MIN_TRANSFERS,
) -> DataFrame:
    """Return the distinct transfers more than `max_deviations` MADs above their retailer's median amount.

    The median and MAD are both exact, and are computed from per-retailer value counts rather than individual transfers.
    """
    transfers = select_distinct_non_null(credited(gateway), *_TRANSFER_COLUMNS)
    amount_counts = transfers.groupBy(*_CLIENT_KEY, "transfer_amt").count()
    medians = exact_percentiles(
        amount_counts, _CLIENT_KEY, "transfer_amt", "count", {"median_amount": 50}
    )
    medians = medians.where(col("population") >= min_transfers).withColumnRenamed(
        "population", "client_transfers"
    )
    centred_amounts = skew_join(amount_counts, medians, _CLIENT_KEY).selectExpr(
        "*", "transfer_amt - median_amount AS excess"
    )
    centred_amounts = materialize(centred_amounts)

    deviation_counts = centred_amounts.groupBy(
        *_CLIENT_KEY, F.abs("excess").alias("distance")
    ).agg(F.sum("count").alias("count"))
    median_deviations = exact_percentiles(
        deviation_counts, _CLIENT_KEY, "distance", "count", {"median_deviation": 50}
    )
    outliers = skew_join(
        centred_amounts.where("excess > 0"),
        median_deviations.where("median_deviation > 0"),
        _CLIENT_KEY,
    )
    outliers = outliers.where(col("excess") > col("median_deviation") * max_deviations)

    return skew_join(transfers, outliers, [*_CLIENT_KEY, "transfer_amt"]).selectExpr(
        *_TRANSFER_COLUMNS,
        "client_transfers",
        "median_amount",
        f"cast(median_deviation AS {TOTAL_TYPE}) AS median_deviation",
        "double(excess) / double(median_deviation) AS score",
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, max_deviations: int = MAX_DEVIATIONS
) -> DataFrame:
    """Flag transfers that are far larger than their retailer's median amount."""
    return flag_outliers(read_gateway(spark, data_dir), max_deviations)


AMOUNT_OUTLIERS_SQL = f"""
WITH transfers AS (
    SELECT DISTINCT client_id, transfer_unique_no, transfer_amt FROM ec_notify_request
    WHERE status = 'CREDITED' AND transfer_unique_no IS NOT NULL AND transfer_amt IS NOT NULL),
medians AS (
    SELECT client_id, count(*) AS client_transfers, list_sort(list(transfer_amt))[(count(*) + 1) // 2] AS median_amount
    FROM transfers GROUP BY 1 HAVING count(*) >= {MIN_TRANSFERS}),
centred AS (
    SELECT *, transfer_amt::DECIMAL(38,2) - median_amount AS excess FROM transfers JOIN medians USING (client_id)),
deviations AS (
    SELECT client_id, list_sort(list(abs(excess)))[(count(*) + 1) // 2] AS median_deviation FROM centred GROUP BY 1)
SELECT * EXCLUDE (excess), excess::DOUBLE / median_deviation::DOUBLE AS score
FROM centred JOIN deviations USING (client_id)
WHERE median_deviation > 0 AND excess > {MAX_DEVIATIONS} * median_deviation"""
