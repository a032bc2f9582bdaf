"""Detect returned bank credits. The daily reconciliation sums the credit and debit instead of netting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from tallyhouse.config import CREDIT, DEBIT
from tallyhouse.functions.money import signed_bank_amount, total, sum_where
from tallyhouse.functions.text import is_non_empty
from tallyhouse.sources.feeds import read_bank, read_gateway


def find_returns(bank: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return one row per reference that has both a credit and a debit, with its latest gateway status."""
    is_credit = col("drcr_flag") == CREDIT
    is_debit = col("drcr_flag") == DEBIT
    reference_totals = (
        bank.where(is_non_empty("rrn_num"))
        .groupBy("rrn_num")
        .agg(
            sum_where(is_credit, "amount").alias("credited_amount"),
            sum_where(is_debit, "amount").alias("debited_amount"),
            total(signed_bank_amount()).alias("net_amount"),
            F.min(when(is_credit, col("value_date"))).alias("first_credit_date"),
            F.max(when(is_debit, col("value_date"))).alias("last_debit_date"),
            (bool_or(is_credit) & bool_or(is_debit)).alias("is_returned"),
        )
    )
    latest_statuses = gateway.groupBy(col("transfer_unique_no").alias("rrn_num")).agg(
        F.max(struct("loaded_at", "status"))["status"].alias("gateway_status")
    )
    return (
        reference_totals.where("is_returned")
        .drop("is_returned")
        .join(latest_statuses, "rrn_num", "left")
    )


def bank_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bank credits that were debited back, with the latest gateway status of each."""
    return find_returns(read_bank(spark, data_dir), read_gateway(spark, data_dir))


BANK_RETURNS_SQL = """
SELECT rrn_num, c.amount AS credited_amount, d.amount AS debited_amount, c.amount - d.amount AS net_amount,
    c.day AS first_credit_date, d.day AS last_debit_date,
    (SELECT first(status ORDER BY loaded_at DESC, status DESC NULLS LAST) FROM ec_notify_request
     WHERE transfer_unique_no = rrn_num) AS gateway_status
FROM (SELECT rrn_num, coalesce(sum(amount), 0) AS amount, min(value_date) AS day FROM ra_bank_statement
      WHERE drcr_flag = 'C' GROUP BY 1) c
JOIN (SELECT rrn_num, coalesce(sum(amount), 0) AS amount, max(value_date) AS day FROM ra_bank_statement
      WHERE drcr_flag = 'D' GROUP BY 1) d USING (rrn_num)
WHERE rrn_num <> ''"""
