"""Reproducible monetary-unit sampling, in which every currency unit has the same selection probability."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.money import TOTAL_TYPE, sum_or_null
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.running import (
    RANGE_SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
)
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    select_distinct_non_null,
    read_bank,
    read_gateway,
)

FIRST_SELECTION_POINT = Decimal("500000.00")
SAMPLING_INTERVAL = Decimal("1000000.00")
_SORT_COLUMNS = ("transfer_timestamp", "transfer_unique_no", "transfer_amt")


def draw_monetary_unit_sample(
    gateway: DataFrame,
    bank: DataFrame,
    first_point: Decimal = FIRST_SELECTION_POINT,
    interval: Decimal = SAMPLING_INTERVAL,
) -> DataFrame:
    """Return the transfers at which the cumulative amount, in timestamp order, reaches or crosses a selection point.

    The running sum is global, but is computed in parallel over range slices.
    """
    population = with_range_slices(
        select_distinct_non_null(
            credited(gateway).where("transfer_amt > 0"), *_SORT_COLUMNS
        ),
        _SORT_COLUMNS,
    )
    running_totals = with_running_sums(
        population,
        [],
        _SORT_COLUMNS,
        col(RANGE_SLICE_COLUMN),
        {"reached": col("transfer_amt")},
    )

    def build_point_count_sql(amount_sql: str) -> str:
        return f"if({amount_sql} < {first_point:f}, 0, 1 + ({amount_sql} - {first_point:f}) div {interval:f})"

    sample = running_totals.selectExpr(
        *_SORT_COLUMNS,
        f"cast(reached AS {TOTAL_TYPE}) AS cumulative_amount",
        f"{build_point_count_sql('reached')} - {build_point_count_sql('reached - transfer_amt')} AS hits",
    ).where("hits > 0")
    bank_totals = bank_credits(bank).groupBy(col("rrn_num").alias("transfer_unique_no"))
    bank_totals = bank_totals.agg(sum_or_null("amount").alias("bank_amount"))
    return skew_join(sample, bank_totals, ["transfer_unique_no"], "left").select(
        *sample.columns, "bank_amount"
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    first_point: Decimal = FIRST_SELECTION_POINT,
    interval: Decimal = SAMPLING_INTERVAL,
) -> DataFrame:
    """Draw a reproducible monetary-unit sample of credited transfers, each with its matching bank amount, if any."""
    return draw_monetary_unit_sample(
        read_gateway(spark, data_dir), read_bank(spark, data_dir), first_point, interval
    )


AUDIT_SAMPLE_SQL = f"""
WITH population AS (
    SELECT *,
        sum(transfer_amt) OVER (ORDER BY transfer_timestamp, transfer_unique_no, transfer_amt) AS cumulative_amount
    FROM (SELECT DISTINCT transfer_timestamp, transfer_unique_no, transfer_amt FROM ec_notify_request
          WHERE status = 'CREDITED' AND transfer_amt > 0
              AND transfer_timestamp IS NOT NULL AND transfer_unique_no IS NOT NULL)),
counted AS (
    SELECT *, ((cumulative_amount + {SAMPLING_INTERVAL - FIRST_SELECTION_POINT}) * 100)::HUGEINT // {int(SAMPLING_INTERVAL * 100)}
        AS points
    FROM population)
SELECT * EXCLUDE (points), (points - lag(points, 1, 0) OVER (ORDER BY cumulative_amount))::BIGINT AS hits,
    (SELECT sum(amount) FROM ra_bank_statement WHERE drcr_flag = 'C' AND rrn_num = transfer_unique_no) AS bank_amount
FROM counted QUALIFY hits > 0"""
