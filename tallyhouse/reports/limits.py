"""The limit report: the largest and the smallest credited transfer of each type.

Ties on amount are broken by the lowest transfer number, nulls first. Both transfers are found with `min` over a
struct, which is partially aggregated before the shuffle and avoids cross-joining the many ties at a type's limit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tallyhouse.config import (
    BUSINESS_DATE,
    CREDITED,
    DEFAULT_SETTINGS,
    TRANSFER_TYPES,
    ReportSettings,
)
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import repeat_rows, skew_join
from tallyhouse.operators.reuse import materialize
from tallyhouse.reports.books import CREDITED_NOTIFICATIONS_SQL, get_dated_credits
from tallyhouse.sources.feeds import filter_not_null, read_gateway
from tallyhouse.sources.tables import publish

LIMIT_TABLE = "limit_format"
REPORT_LABEL = "Ecollect Detail Report"
_GROUP_KEYS = ("recon_date", "transfer_type")


def filter_valid_credits(credits: DataFrame) -> DataFrame:
    """Keep the dated credits with a non-null transfer type and amount."""
    return filter_not_null(credits, "transfer_type", "transfer_amt")


def _min_max_aggregates(*extra_columns: str) -> list[Column]:
    struct_fields = ", ".join(("transfer_unique_no", "transfer_amt", *extra_columns))
    return [
        expr(f"min(struct(-transfer_amt AS position, {struct_fields})) AS largest"),
        expr(f"min(struct(transfer_amt AS position, {struct_fields})) AS smallest"),
    ]


def compute_amount_ranges(credits: DataFrame) -> DataFrame:
    """Return the maximum and minimum amount per day and transfer type."""
    bounds = F.max("transfer_amt").alias("max_amount"), F.min("transfer_amt").alias(
        "min_amount"
    )
    return filter_valid_credits(credits).groupBy(*_GROUP_KEYS).agg(*bounds)


def _filter_min_max_candidates(credits: DataFrame) -> DataFrame:
    """Return valid credits, excluding those strictly between the minimum and maximum for their day and type.

    A second scan is far cheaper than shuffling every transfer. Ranges are computed for the four known types only, so
    the broadcast has at most four rows per calendar day. Other types are rare and pass through unfiltered.
    """
    ranges = compute_amount_ranges(
        credits.where(col("transfer_type").isin(*TRANSFER_TYPES))
    )
    credits_with_ranges = filter_valid_credits(credits).join(
        broadcast(ranges), list(_GROUP_KEYS), "left"
    )
    return credits_with_ranges.where(
        "(transfer_amt IN (min_amount, max_amount)) IS NOT FALSE"
    )


def find_min_max_pairs(credits: DataFrame) -> DataFrame:
    """Find the largest and smallest transfer per day and type. `copies` is the product of their notification counts."""
    transfers = (
        _filter_min_max_candidates(credits)
        .groupBy(*_GROUP_KEYS, "transfer_amt", "transfer_unique_no")
        .count()
    )
    return (
        transfers.groupBy(*_GROUP_KEYS)
        .agg(*_min_max_aggregates("count"))
        .selectExpr(
            "recon_date",
            "largest.transfer_unique_no AS max_unique_identification_no",
            "smallest.transfer_unique_no AS min_unique_identification_no",
            "largest.transfer_amt AS max_amount",
            "smallest.transfer_amt AS min_amount",
            "transfer_type AS maximum_transfer_type",
            "largest.count * smallest.count AS copies",
        )
    )


def build_limit_report(
    credits: DataFrame, bank_label: str = DEFAULT_SETTINGS.bank_label
) -> DataFrame:
    """Build the report for every day in `credits`. Each row appears once per notification pair of its two transfers."""
    labels = {
        "report": REPORT_LABEL,
        "aggregator": bank_label,
        "payment_status": CREDITED,
    }
    pairs = repeat_rows(find_min_max_pairs(credits), "copies").drop("copy_no")
    return pairs.withColumns({name: lit(value) for name, value in labels.items()})


def compute_month_to_date_limits(credits: DataFrame) -> DataFrame:
    """Compute the daily and month-to-date minimum and maximum. Each window partition has at most 31 daily rows."""
    daily_stats = (
        filter_valid_credits(credits)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("count"),
            F.sum("transfer_amt").alias("amount"),
            *_min_max_aggregates(),
        )
    )
    mtd_window = Window.partitionBy("transfer_type", month_of("recon_date")).orderBy(
        "recon_date"
    )
    largest = F.min("largest").over(mtd_window)
    smallest = F.min("smallest").over(mtd_window)
    return daily_stats.select(
        *_GROUP_KEYS,
        col("largest.transfer_amt").alias("day_max"),
        col("smallest.transfer_amt").alias("day_min"),
        F.sum("count").over(mtd_window).alias("mtd_count"),
        F.sum("amount").over(mtd_window).cast(TOTAL_TYPE).alias("mtd_amount"),
        largest["transfer_amt"].alias("mtd_max"),
        smallest["transfer_amt"].alias("mtd_min"),
        largest["transfer_unique_no"].alias("mtd_max_transfer"),
        smallest["transfer_unique_no"].alias("mtd_min_transfer"),
    )


def find_notifications_at_bound(credits: DataFrame, bound_column: str) -> DataFrame:
    """Find all notifications at the `max_amount` or `min_amount` per day and type, including ties and duplicates."""
    join_keys = [*_GROUP_KEYS, "transfer_amt"]
    bounds = materialize(
        compute_amount_ranges(credits)
        .select(*_GROUP_KEYS, bound_column)
        .toDF(*join_keys)
    )
    return skew_join(
        credits.select(*join_keys, "transfer_unique_no"), bounds, join_keys, "semi"
    )


def limit_format(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report one day's largest and smallest credited transfer per type, overwrite the limit table and return it."""
    credits = get_dated_credits(read_gateway(spark, data_dir)).where(
        col("recon_date") == business_date
    )
    report = build_limit_report(credits, settings.bank_label).drop("recon_date")
    return publish(report, output_dir, LIMIT_TABLE, str(business_date))


def limit_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and month-to-date largest and smallest credited transfer for each transfer type."""
    return compute_month_to_date_limits(
        get_dated_credits(read_gateway(spark, data_dir))
    )


def type_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum credited amount per day and transfer type."""
    return compute_amount_ranges(get_dated_credits(read_gateway(spark, data_dir)))


def type_arg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all notifications that tie for the largest amount of their day and type."""
    return find_notifications_at_bound(
        get_dated_credits(read_gateway(spark, data_dir)), "max_amount"
    )


def type_arg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all notifications that tie for the smallest amount of their day and type."""
    return find_notifications_at_bound(
        get_dated_credits(read_gateway(spark, data_dir)), "min_amount"
    )


def type_pair_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day and type with the top-ranked pair of largest and smallest transfers and its `copies`."""
    return find_min_max_pairs(get_dated_credits(read_gateway(spark, data_dir)))


VALID_CREDITS_SQL = f"""
typed AS (SELECT * FROM ({CREDITED_NOTIFICATIONS_SQL}) WHERE transfer_type IS NOT NULL AND transfer_amt IS NOT NULL)"""

_TIES_SQL = f"""{VALID_CREDITS_SQL},
at_max AS (
    SELECT recon_date, transfer_type, transfer_amt, transfer_unique_no FROM typed
    QUALIFY transfer_amt = max(transfer_amt) OVER (PARTITION BY recon_date, transfer_type)),
at_min AS (
    SELECT recon_date, transfer_type, transfer_amt, transfer_unique_no FROM typed
    QUALIFY transfer_amt = min(transfer_amt) OVER (PARTITION BY recon_date, transfer_type)),
first_pairs AS (
    SELECT recon_date, a.transfer_unique_no AS max_unique_identification_no,
        b.transfer_unique_no AS min_unique_identification_no, a.transfer_amt AS max_amount,
        b.transfer_amt AS min_amount, transfer_type AS maximum_transfer_type
    FROM at_max a JOIN at_min b USING (recon_date, transfer_type)
    QUALIFY 1 = rank() OVER (
        PARTITION BY recon_date, transfer_type
        ORDER BY a.transfer_unique_no NULLS FIRST, b.transfer_unique_no NULLS FIRST))"""

TYPE_MIN_MAX_SQL = f"""
WITH {VALID_CREDITS_SQL}
SELECT recon_date, transfer_type, max(transfer_amt) AS max_amount, min(transfer_amt) AS min_amount
FROM typed GROUP BY ALL"""

TYPE_ARG_MAX_SQL = f"WITH {_TIES_SQL} SELECT * FROM at_max"
TYPE_ARG_MIN_SQL = f"WITH {_TIES_SQL} SELECT * FROM at_min"
TYPE_PAIR_RANK_SQL = (
    f"WITH {_TIES_SQL} SELECT *, count(*) AS copies FROM first_pairs GROUP BY ALL"
)

LIMIT_BY_DAY_SQL = f"""
WITH {_TIES_SQL}
SELECT *, '{REPORT_LABEL}' AS report, '{DEFAULT_SETTINGS.bank_label}' AS aggregator, '{CREDITED}' AS payment_status
FROM first_pairs"""

LIMIT_FORMAT_SQL = f"SELECT * EXCLUDE (recon_date) FROM ({LIMIT_BY_DAY_SQL}) WHERE recon_date = '{BUSINESS_DATE}'"

LIMIT_MONTH_TO_DATE_SQL = f"""
WITH {VALID_CREDITS_SQL},
days AS (
    SELECT recon_date, transfer_type, max(transfer_amt) AS day_max, min(transfer_amt) AS day_min
    FROM typed GROUP BY ALL)
SELECT d.*, count(*) AS mtd_count, sum(transfer_amt) AS mtd_amount,
    max(transfer_amt) AS mtd_max, min(transfer_amt) AS mtd_min,
    first(transfer_unique_no ORDER BY transfer_amt DESC, transfer_unique_no NULLS FIRST) AS mtd_max_transfer,
    first(transfer_unique_no ORDER BY transfer_amt, transfer_unique_no NULLS FIRST) AS mtd_min_transfer
FROM days d JOIN typed t
    ON t.transfer_type = d.transfer_type AND t.recon_date BETWEEN date_trunc('month', d.recon_date) AND d.recon_date
GROUP BY ALL"""
