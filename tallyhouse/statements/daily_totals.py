"""Aggregate statement debits and credits by day and virtual account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.config import CREDIT, DEBIT
from tallyhouse.functions.money import signed_bank_amount, total, sum_where
from tallyhouse.functions.times import day_of
from tallyhouse.sources.feeds import filter_not_null
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.statements.records import RECORDS_SQL, good_records


def compute_daily_account_totals(records: DataFrame) -> DataFrame:
    """Aggregate by transaction date and virtual account. `late_records` counts records from a later day's file."""
    transaction_day = day_of("transaction_date")
    is_credit = col("drcr_flag") == CREDIT
    is_debit = col("drcr_flag") == DEBIT
    return (
        filter_not_null(records, "transaction_date")
        .where(is_credit | is_debit)
        .groupBy(transaction_day.alias("transaction_day"), "txns_id")
        .agg(
            count_if(is_credit).alias("credit_count"),
            count_if(is_debit).alias("debit_count"),
            sum_where(is_credit, "amount").alias("credit_amount"),
            sum_where(is_debit, "amount").alias("debit_amount"),
            total(signed_bank_amount()).alias("net_amount"),
            count_if(col("file_day") > transaction_day).alias("late_records"),
        )
    )


def statement_daily_totals(
    spark: SparkSession, data_dir: str, statement_dir: str | None = None
) -> DataFrame:
    """Compute daily debit and credit totals for every virtual account, not just the wallet account."""
    return compute_daily_account_totals(
        good_records(read_lines(spark, data_dir, statement_dir))
    )


STATEMENT_DAILY_TOTALS_SQL = f"""
WITH {RECORDS_SQL}
SELECT transaction_date::DATE AS transaction_day, txns_id,
    count(*) FILTER (drcr_flag = 'C') AS credit_count, count(*) FILTER (drcr_flag = 'D') AS debit_count,
    coalesce(sum(amount) FILTER (drcr_flag = 'C'), 0) AS credit_amount,
    coalesce(sum(amount) FILTER (drcr_flag = 'D'), 0) AS debit_amount,
    credit_amount - debit_amount AS net_amount,
    count(*) FILTER (file_day > transaction_date::DATE) AS late_records
FROM good_records WHERE transaction_date IS NOT NULL AND drcr_flag IN ('C', 'D') GROUP BY 1, 2"""
