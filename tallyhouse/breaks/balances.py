"""Running balances between gateway and bank per reference, and ageing of open breaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.config import PERIOD_END, PERIOD_START
from tallyhouse.functions.money import TOTAL_TYPE, signed_bank_amount, total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import get_dated_credits
from tallyhouse.sources.feeds import filter_not_null, read_bank, read_gateway


def get_balance_movements(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Union signed bank postings and negated gateway credits as (`reference`, `day`, `amount`, `loaded_at`)."""
    bank_postings = bank.select(
        "rrn_num", "value_date", signed_bank_amount(), "loaded_at"
    )
    gateway_credits = get_dated_credits(gateway).selectExpr(
        "transfer_unique_no", "recon_date", "-transfer_amt", "loaded_at"
    )
    movements = union_by_name(
        *(
            df.toDF("reference", "day", "amount", "loaded_at")
            for df in (bank_postings, gateway_credits)
        )
    )
    return filter_not_null(movements, "day", "amount").where(is_non_empty("reference"))


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Return one row per reference and day on which its balance changed.

    Each row has the closing `balance`, the current break's start date (`opened_on`) and the `next_change` date.
    Same-day settlements are filtered out before the window, so each partition has at most one row per day.
    """
    daily_changes = (
        movements.groupBy("reference", "day")
        .agg(F.sum("amount").alias("amount"))
        .where("amount <> 0")
    )
    reference_window = Window.partitionBy("reference").orderBy("day")
    balances = daily_changes.withColumns(
        {
            "balance": F.sum("amount").over(reference_window).cast(TOTAL_TYPE),
            "next_change": lead("day").over(reference_window),
        }
    )
    opening_day = when(col("balance") == col("amount"), col("day"))
    return balances.withColumn("opened_on", F.max(opening_day).over(reference_window))


def age_breaks(balances: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count and sum the open balances at the end of each day, by direction and ageing bucket.

    Balances are pre-aggregated by date range, so only the aggregates are exploded into daily rows.
    """
    date_ranges = (
        balances.where("balance <> 0")
        .groupBy(
            "opened_on",
            greatest("day", lit(first_day)).alias("since"),
            least(date_sub("next_change", 1), lit(last_day)).alias("until"),
            expr("if(balance > 0, 'BANK_OVER', 'BANK_SHORT') AS direction"),
        )
        .agg(
            count("*").alias("open_count"), F.sum(F.abs("balance")).alias("open_amount")
        )
        .where("since <= until")
    )
    age = datediff("as_of", "opened_on")
    bucket = (
        when(age == 0, "0").when(age <= 3, "1-3").when(age <= 7, "4-7").otherwise("8+")
    )
    return (
        date_ranges.withColumn("as_of", explode(sequence("since", "until")))
        .groupBy("as_of", "direction", bucket.alias("bucket"))
        .agg(
            F.sum("open_count").alias("open_count"),
            total("open_amount").alias("open_amount"),
        )
    )


def open_break_ageing(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Report end-of-day ageing of open breaks between gateway and bank."""
    movements = get_balance_movements(
        read_gateway(spark, data_dir), read_bank(spark, data_dir)
    )
    return age_breaks(compute_daily_balances(movements), first_day, last_day)


BALANCES_SQL = """
moves AS (
    SELECT rrn_num AS reference, value_date AS day,
        CASE drcr_flag WHEN 'C' THEN amount WHEN 'D' THEN -amount END AS amount
    FROM ra_bank_statement
    UNION ALL
    SELECT transfer_unique_no, transfer_timestamp::DATE, -transfer_amt FROM ec_notify_request
    WHERE status = 'CREDITED'),
balances AS (
    SELECT reference, day, sum(amount) AS amount, sum(sum(amount)) OVER (PARTITION BY reference ORDER BY day) AS balance
    FROM moves WHERE reference <> '' AND day IS NOT NULL AND amount IS NOT NULL GROUP BY reference, day)"""

OPEN_BREAK_AGEING_SQL = f"""
WITH {BALANCES_SQL},
calendar AS (
    SELECT unnest(generate_series(DATE '{PERIOD_START}', DATE '{PERIOD_END}', INTERVAL 1 DAY))::DATE AS as_of),
standing AS (
    SELECT as_of, reference, sum(amount) AS balance, as_of - max(day) FILTER (balance = amount AND amount <> 0) AS age
    FROM calendar JOIN balances ON day <= as_of GROUP BY as_of, reference)
SELECT as_of, if(balance > 0, 'BANK_OVER', 'BANK_SHORT') AS direction,
    CASE WHEN age = 0 THEN '0' WHEN age < 4 THEN '1-3' WHEN age < 8 THEN '4-7' ELSE '8+' END AS bucket,
    count(*) AS open_count, sum(abs(balance)) AS open_amount
FROM standing WHERE balance <> 0 GROUP BY ALL"""
