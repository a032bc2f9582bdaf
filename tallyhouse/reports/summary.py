"""The statement summary: a day's debit totals, each paired with that day's credit total."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.config import (
    BUSINESS_DATE,
    CREDIT,
    DEBIT,
    DEFAULT_SETTINGS,
    ReportSettings,
)
from tallyhouse.functions.money import sum_or_null
from tallyhouse.reports.books import DATED_LOGS_SQL, get_dated_logs
from tallyhouse.sources.feeds import bank_credits, read_statement_lines
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.sources.tables import publish

SUMMARY_TABLE = "statement_summary"


def sum_debits_and_credits(log: DataFrame, debits_per_day: bool = False) -> DataFrame:
    """Sum credits per day, and debits per transaction timestamp (`debited_at`) unless `debits_per_day` is set."""
    drcr_flag = col("drcr_flag")
    debited_at = when(
        (drcr_flag == DEBIT) & lit(not debits_per_day), col("transaction_date")
    )
    return (
        log.where(drcr_flag.isin(CREDIT, DEBIT))
        .groupBy("recon_date", "txns_id", "drcr_flag", debited_at.alias("debited_at"))
        .agg(sum_or_null("amount").alias("amount"))
    )


def build_statement_summary(log: DataFrame, debits_per_day: bool = False) -> DataFrame:
    """Build the summary for every day in the dated log of one virtual account.

    Each debit total gets a row that repeats the credit total. A day without debits has one row for its credits.
    The date and the narrative come from the credit total, so they are null on a day without credits.

    Statement timestamps have one-second precision, so each daily window partition has at most 86,401 rows.
    """
    day_window = Window.partitionBy("recon_date")
    is_debit = col("drcr_flag") == DEBIT
    totals = sum_debits_and_credits(log, debits_per_day).withColumns(
        {
            "credit": F.max(
                when(~is_debit, struct("recon_date", "txns_id", "amount"))
            ).over(day_window),
            "has_debits": F.max(is_debit).over(day_window),
        }
    )
    return totals.where(is_debit | ~col("has_debits")).select(
        "recon_date",
        col("credit.recon_date").alias("transaction_date"),
        col("credit.txns_id").alias("narrative"),
        when(is_debit, col("amount")).alias("debit_amount"),
        col("credit.amount").alias("credit_amount"),
    )


def statement_summary(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarise one day's statement log, overwrite the summary table and return it."""
    log = get_dated_logs(
        read_lines(spark, data_dir, statement_dir, business_date), settings
    )
    report = build_statement_summary(log, settings.debits_per_day).drop("recon_date")
    return publish(report, output_dir, SUMMARY_TABLE, str(business_date))


def debit_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debit totals for each day's summary, with the timestamps that the summary omits."""
    debits = get_dated_logs(read_statement_lines(spark, data_dir)).where(
        col("drcr_flag") == DEBIT
    )
    return sum_debits_and_credits(debits).selectExpr(
        "recon_date", "debited_at", "amount AS debit_amount"
    )


def credit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit total for each day's summary."""
    credits = bank_credits(get_dated_logs(read_statement_lines(spark, data_dir)))
    return sum_debits_and_credits(credits).selectExpr(
        "recon_date", "txns_id AS narrative", "amount AS credit_amount"
    )


_TOTALS_SQL = f"""{DATED_LOGS_SQL},
debit_totals AS (
    SELECT recon_date, transaction_date AS debited_at, sum(amount) AS debit_amount
    FROM logs WHERE drcr_flag = 'D' GROUP BY ALL),
credit_totals AS (
    SELECT recon_date, txns_id AS narrative, sum(amount) AS credit_amount
    FROM logs WHERE drcr_flag = 'C' GROUP BY ALL)"""

DEBIT_BY_TIMESTAMP_SQL = f"WITH {_TOTALS_SQL} SELECT * FROM debit_totals"
CREDIT_BY_DAY_SQL = f"WITH {_TOTALS_SQL} SELECT * FROM credit_totals"

SUMMARY_BY_DAY_SQL = f"""
WITH {_TOTALS_SQL}
SELECT recon_date, c.recon_date AS transaction_date, narrative, debit_amount, credit_amount
FROM debit_totals FULL JOIN credit_totals c USING (recon_date)"""

STATEMENT_SUMMARY_SQL = f"""
SELECT * EXCLUDE (recon_date) FROM ({SUMMARY_BY_DAY_SQL}) WHERE recon_date = '{BUSINESS_DATE}'"""
