"""Match timing breaks, where the reference matches but the bank settled on a later day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from tallyhouse.functions.money import total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import get_dated_credits, get_dated_postings
from tallyhouse.sources.feeds import bank_credits, read_bank, read_gateway

MAX_DAYS_LATE = 3


def match_across_days(
    gateway: DataFrame, bank: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> DataFrame:
    """Match each gateway-only (reference, day) to that reference's next bank-only day within `max_days_late`.

    Each reference's window partition contains at most one row per day.
    """
    columns = "transfer_unique_no", "day", "amount", "is_bank"
    all_credits = union_by_name(
        get_dated_credits(gateway)
        .selectExpr("transfer_unique_no", "recon_date", "transfer_amt", "false")
        .toDF(*columns),
        bank_credits(get_dated_postings(bank))
        .selectExpr("rrn_num", "recon_date", "amount", "true")
        .toDF(*columns),
    )
    unmatched_totals = (
        all_credits.where(is_non_empty("transfer_unique_no"))
        .groupBy("transfer_unique_no", "day")
        .agg(
            total("amount").alias("amount"),
            F.max("is_bank").alias("is_bank"),
            F.min("is_bank").alias("only_bank"),
        )
        .where("is_bank = only_bank")
    )
    descending_window = Window.partitionBy("transfer_unique_no").orderBy(desc("day"))
    next_credit = F.min(when(col("is_bank"), struct("day", "amount"))).over(
        descending_window
    )
    return (
        unmatched_totals.withColumn("credit", next_credit)
        .selectExpr(
            "transfer_unique_no",
            "day AS transfer_day",
            "credit.day AS value_date",
            "datediff(credit.day, day) AS days_late",
            "amount AS gateway_amount",
            "credit.amount AS bank_amount",
            "credit.amount - amount AS difference",
        )
        .where(col("days_late").between(1, max_days_late))
    )


def cross_day_matches(
    spark: SparkSession, data_dir: str, max_days_late: int = MAX_DAYS_LATE
) -> DataFrame:
    """Clear timing breaks by matching transfers with the bank credit that settled a few days later."""
    return match_across_days(
        read_gateway(spark, data_dir), read_bank(spark, data_dir), max_days_late
    )


CROSS_DAY_MATCHES_SQL = f"""
WITH gateway AS (
    SELECT transfer_unique_no AS reference, transfer_timestamp::DATE AS day, coalesce(sum(transfer_amt), 0) AS amount
    FROM ec_notify_request WHERE status = 'CREDITED' AND reference <> '' GROUP BY ALL),
bank AS (
    SELECT rrn_num AS reference, value_date AS day, coalesce(sum(amount), 0) AS amount
    FROM ra_bank_statement WHERE drcr_flag = 'C' GROUP BY ALL)
SELECT reference AS transfer_unique_no, g.day AS transfer_day, b.day AS value_date, (b.day - g.day)::INT AS days_late,
    g.amount AS gateway_amount, b.amount AS bank_amount, b.amount - g.amount AS difference
FROM (FROM gateway ANTI JOIN bank USING (reference, day)) g
JOIN (FROM bank ANTI JOIN gateway USING (reference, day)) b USING (reference)
WHERE days_late BETWEEN 1 AND {MAX_DAYS_LATE}
QUALIFY 1 = row_number() OVER (PARTITION BY reference, g.day ORDER BY b.day)"""
