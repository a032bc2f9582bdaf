"""Break down the tracker's daily difference between gateway and bank totals by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.config import WALLET_ACCOUNT
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    filter_not_null,
    read_gateway,
    read_statement_lines,
)
from tallyhouse.statements.ingest import filter_by_virtual_account
from tallyhouse.statements.records import RECORDS_SQL, good_records


def bridge_differences(records: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return the reference count and the bank amount minus the gateway amount, per day and cause.

    `records` are the valid statement records of one virtual account. Credits that the tracker excludes, such as
    records in another day's file, are kept with a null date so that timing differences can still be identified.
    Each reference's window partition has one row per day.
    """
    credits = union_by_name(
        bank_credits(records).selectExpr(
            "nullif(rrn_num, '') AS reference",
            "if(date(transaction_date) = file_day, file_day, NULL) AS recon_date",
            "amount",
            "true AS from_bank",
        ),
        credited(gateway).selectExpr(
            "nullif(transfer_unique_no, '') AS reference",
            "date(transfer_timestamp) AS recon_date",
            "-transfer_amt AS amount",
            "false AS from_bank",
        ),
    )
    daily_differences = credits.groupBy("reference", "recon_date").agg(
        total("amount").alias("difference"),
        expr("bool_or(from_bank) AS at_bank"),
        expr("bool_or(NOT from_bank) AS at_gateway"),
    )
    reference_window = Window.partitionBy("reference")
    cause = (
        when(col("reference").isNull(), "NO_REFERENCE")
        .when(
            expr("at_bank AND at_gateway"),
            expr("if(difference = 0, 'MATCHED', 'AMOUNT_DIFFERS')"),
        )
        .when(
            F.max("at_bank").over(reference_window)
            & F.max("at_gateway").over(reference_window),
            "TIMING",
        )
        .otherwise(expr("if(at_bank, 'BANK_ONLY', 'GATEWAY_ONLY')"))
    )
    return (
        filter_not_null(daily_differences.withColumn("cause", cause), "recon_date")
        .groupBy("recon_date", "cause")
        .agg(count("*").alias("group_count"), total("difference").alias("difference"))
    )


def tracker_difference_bridge(
    spark: SparkSession, data_dir: str, virtual_account: str = WALLET_ACCOUNT
) -> DataFrame:
    """Break down each day's tracker difference between bank credits and gateway credits by cause."""
    records = filter_by_virtual_account(
        good_records(read_statement_lines(spark, data_dir)), virtual_account
    )
    return bridge_differences(records, read_gateway(spark, data_dir))


TRACKER_DIFFERENCE_BRIDGE_SQL = f"""
WITH {RECORDS_SQL},
bank AS (
    SELECT coalesce(rrn_num, '') AS reference, if(transaction_date::DATE = file_day, file_day, NULL) AS recon_date,
        coalesce(sum(amount), 0) AS amount
    FROM good_records WHERE drcr_flag = 'C' AND txns_id = '{WALLET_ACCOUNT}' GROUP BY ALL),
gateway AS (
    SELECT coalesce(transfer_unique_no, '') AS reference, transfer_timestamp::DATE AS recon_date,
        coalesce(sum(transfer_amt), 0) AS amount
    FROM ec_notify_request WHERE status = 'CREDITED' GROUP BY ALL),
causes AS (
    SELECT recon_date, coalesce(bank.amount, 0) - coalesce(gateway.amount, 0) AS difference,
        CASE WHEN reference = '' THEN 'NO_REFERENCE'
             WHEN bank.amount = gateway.amount THEN 'MATCHED' WHEN bank.amount <> gateway.amount THEN 'AMOUNT_DIFFERS'
             WHEN reference NOT IN (SELECT reference FROM gateway) THEN 'BANK_ONLY'
             WHEN reference NOT IN (SELECT reference FROM bank) THEN 'GATEWAY_ONLY' ELSE 'TIMING' END AS cause
    FROM bank FULL JOIN gateway USING (reference, recon_date) WHERE recon_date IS NOT NULL)
SELECT recon_date, cause, count(*) AS group_count, sum(difference) AS difference FROM causes GROUP BY ALL"""
