"""Amount breaks: transfers that match by reference between the gateway and the bank but differ in amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.functions.money import sum_or_null
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import bank_credits, credited, read_bank, read_gateway

MAX_ROUNDING = Decimal("1.00")
MAX_FEE = Decimal("50.00")
_TRANSFER_KEY = "transfer_unique_no"


def classify_amount_breaks(
    gateway: DataFrame,
    bank: DataFrame,
    max_rounding: Decimal = MAX_ROUNDING,
    max_fee: Decimal = MAX_FEE,
) -> DataFrame:
    """Return one row per transfer whose bank credits do not sum to its maximum credited gateway amount.

    The first matching rule sets `kind`. 'REPEATED_POSTING': there are multiple credits, each for the full amount.
    'ROUNDING': the absolute difference is at most `max_rounding`. 'BANK_FEE': the bank is short by at most
    `max_fee`. The rest are 'SHORT' or 'OVER', and need manual review.
    """
    credits = union_by_name(
        credited(gateway).select(_TRANSFER_KEY, "transfer_timestamp", "transfer_amt"),
        bank_credits(bank).selectExpr(f"rrn_num AS {_TRANSFER_KEY}", "amount"),
    )
    transfers = (
        credits.where(is_non_empty(_TRANSFER_KEY))
        .groupBy(_TRANSFER_KEY)
        .agg(
            expr("date(min(transfer_timestamp)) AS transfer_day"),
            F.max("transfer_amt").alias("gateway_amount"),
            sum_or_null("amount").alias("bank_amount"),
            count("amount").alias("postings"),
            expr(
                "min(amount) = max(transfer_amt) AND max(amount) = max(transfer_amt) AS each_in_full"
            ),
        )
        .withColumn("difference", col("bank_amount") - col("gateway_amount"))
    )
    difference = col("difference")
    break_type = (
        when(col("each_in_full"), "REPEATED_POSTING")
        .when(F.abs(difference) <= max_rounding, "ROUNDING")
        .when(difference > 0, "OVER")
        .when(difference >= -max_fee, "BANK_FEE")
        .otherwise("SHORT")
    )
    return (
        transfers.where(difference != 0)
        .withColumn("kind", break_type)
        .drop("each_in_full")
    )


def amount_breaks(
    spark: SparkSession,
    data_dir: str,
    max_rounding: Decimal = MAX_ROUNDING,
    max_fee: Decimal = MAX_FEE,
) -> DataFrame:
    """Classify amount mismatches between gateway and bank as fees, rounding, duplicate postings or errors."""
    return classify_amount_breaks(
        read_gateway(spark, data_dir), read_bank(spark, data_dir), max_rounding, max_fee
    )


AMOUNT_BREAKS_SQL = f"""
WITH transfers AS (
    SELECT transfer_unique_no, min(transfer_timestamp)::DATE AS transfer_day, max(transfer_amt) AS gateway_amount
    FROM ec_notify_request WHERE status = 'CREDITED' AND transfer_unique_no <> '' GROUP BY 1)
SELECT transfers.*, sum(amount) AS bank_amount, count(amount) AS postings, sum(amount) - gateway_amount AS difference,
    CASE WHEN bool_and(amount = gateway_amount) THEN 'REPEATED_POSTING'
         WHEN difference < -{MAX_FEE} THEN 'SHORT' WHEN difference < -{MAX_ROUNDING} THEN 'BANK_FEE'
         WHEN difference <= {MAX_ROUNDING} THEN 'ROUNDING' ELSE 'OVER' END AS kind
FROM transfers JOIN ra_bank_statement ON rrn_num = transfer_unique_no AND drcr_flag = 'C'
GROUP BY transfer_unique_no, transfer_day, gateway_amount HAVING sum(amount) <> gateway_amount"""
