"""Each day's highest and lowest transfers, and transfers that breach the amount limits for their type."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from tallyhouse.functions.money import AMOUNT, TOTAL_TYPE
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reuse import materialize
from tallyhouse.reports.books import get_dated_credits
from tallyhouse.reports.limits import VALID_CREDITS_SQL, filter_valid_credits
from tallyhouse.sources.feeds import credited, filter_not_null, read_gateway

TOP_AMOUNTS = 3


class AmountLimit(NamedTuple):
    """The minimum and maximum amount allowed for a transfer type. None means unbounded."""

    least: Decimal | None
    greatest: Decimal | None


TYPE_LIMITS = {
    "UPI": AmountLimit(Decimal("1.00"), Decimal("100000.00")),
    "IMPS": AmountLimit(Decimal("1.00"), Decimal("500000.00")),
    "NEFT": AmountLimit(Decimal("1.00"), None),
    "RTGS": AmountLimit(Decimal("200000.00"), None),
}


def rank_extremes(gateway: DataFrame, top_amounts: int = TOP_AMOUNTS) -> DataFrame:
    """Return all distinct transfers with one of the `top_amounts` highest or lowest amounts per day and type.

    Only distinct amounts are ranked, and Spark keeps the top N per task before the window shuffle. Transfers are
    then joined to this small set of amounts, so tied rows never pass through a window, however many there are.
    """
    join_keys = ["recon_date", "transfer_type", "transfer_amt"]
    credits = filter_not_null(
        filter_valid_credits(get_dated_credits(gateway)), "transfer_unique_no"
    ).select(*join_keys, "transfer_unique_no")
    rank_window = Window.partitionBy("recon_date", "transfer_type", "extreme").orderBy(
        "position"
    )
    extreme_amounts = materialize(
        credits.select(*join_keys)
        .distinct()
        .selectExpr(
            "*",
            "stack(2, 'HIGHEST', -transfer_amt, 'LOWEST', transfer_amt) AS (extreme, position)",
        )
        .withColumn("amount_rank", row_number().over(rank_window))
        .where(col("amount_rank") <= top_amounts)
        .drop("position")
    )
    transfers = skew_join(credits, extreme_amounts, join_keys).distinct()
    tie_counts = transfers.groupBy(*extreme_amounts.columns).agg(
        count("transfer_unique_no").alias("tied_transfers")
    )
    return skew_join(transfers, tie_counts, extreme_amounts.columns).select(
        "recon_date",
        "transfer_type",
        "extreme",
        "transfer_unique_no",
        "transfer_amt",
        "amount_rank",
        "tied_transfers",
    )


def find_limit_breaches(
    gateway: DataFrame, limits: Mapping[str, AmountLimit] = TYPE_LIMITS
) -> DataFrame:
    """Return each distinct credited (transfer, type, amount) outside its type's limits. Limits are inclusive."""

    def build_limit_column(field_name: str) -> Column:
        bounds = (
            when(
                col("transfer_type") == transfer_type,
                lit(getattr(limits[transfer_type], field_name)),
            )
            for transfer_type in limits
        )
        return coalesce(*(bound.cast(AMOUNT) for bound in bounds))

    amount = col("transfer_amt")
    min_amount = build_limit_column("least")
    max_amount = build_limit_column("greatest")
    breached_limit = when(amount < min_amount, min_amount).when(
        amount > max_amount, max_amount
    )
    return (
        filter_not_null(
            credited(gateway).withColumn("limit_amount", breached_limit),
            "transfer_unique_no",
            "limit_amount",
        )
        .groupBy("transfer_unique_no", "transfer_type", "transfer_amt", "limit_amount")
        .agg(
            count("*").alias("notifications"),
            F.min("transfer_timestamp").alias("first_seen"),
        )
        .selectExpr(
            "transfer_unique_no",
            "transfer_type",
            "transfer_amt",
            "if(transfer_amt > limit_amount, 'ABOVE', 'BELOW') AS breach",
            "limit_amount",
            f"cast(abs(transfer_amt - limit_amount) AS {TOTAL_TYPE}) AS excess",
            "notifications",
            "first_seen",
        )
    )


def extreme_transfers(
    spark: SparkSession, data_dir: str, top_amounts: int = TOP_AMOUNTS
) -> DataFrame:
    """List the transfers with the highest and lowest amounts per day and type, including all ties."""
    return rank_extremes(read_gateway(spark, data_dir), top_amounts)


def limit_breaches(
    spark: SparkSession, data_dir: str, limits: Mapping[str, AmountLimit] = TYPE_LIMITS
) -> DataFrame:
    """List credited transfers whose amount lies outside the limits of their transfer type."""
    return find_limit_breaches(read_gateway(spark, data_dir), limits)


EXTREME_TRANSFERS_SQL = f"""
WITH {VALID_CREDITS_SQL},
transfers AS (
    SELECT *, unnest(['HIGHEST', 'LOWEST']) AS extreme
    FROM (SELECT DISTINCT recon_date, transfer_type, transfer_unique_no, transfer_amt FROM typed
          WHERE transfer_unique_no IS NOT NULL))
SELECT recon_date, transfer_type, extreme, transfer_unique_no, transfer_amt,
    dense_rank() OVER (PARTITION BY recon_date, transfer_type, extreme
                       ORDER BY if(extreme = 'HIGHEST', -transfer_amt, transfer_amt))::INT AS amount_rank,
    count(*) OVER (PARTITION BY recon_date, transfer_type, extreme, transfer_amt) AS tied_transfers
FROM transfers QUALIFY amount_rank <= {TOP_AMOUNTS}"""

LIMIT_BREACHES_SQL = """
WITH limits(transfer_type, breach, bound) AS (
    VALUES ('UPI', 'BELOW', 1), ('UPI', 'ABOVE', 100000), ('IMPS', 'BELOW', 1), ('IMPS', 'ABOVE', 500000),
        ('NEFT', 'BELOW', 1), ('RTGS', 'BELOW', 200000))
SELECT transfer_unique_no, transfer_type, transfer_amt, breach, bound::DECIMAL(18,2) AS limit_amount,
    (transfer_amt::DECIMAL(38,2) - bound) * if(breach = 'ABOVE', 1, -1) AS excess,
    count(*) AS notifications, min(transfer_timestamp) AS first_seen
FROM ec_notify_request JOIN limits USING (transfer_type)
WHERE status = 'CREDITED' AND transfer_unique_no IS NOT NULL AND excess > 0 GROUP BY ALL"""
