"""Reconcile ledger, gateway and bank per request across all dates, without double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyhouse.config import CREDITED, RECHARGE, RECHARGE_REVERSAL
from tallyhouse.functions.money import (
    signed_bank_amount,
    signed_ledger_amount,
    total,
    sum_where,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import (
    credited,
    filter_entries_by_comment,
    filter_not_null,
    read_bank,
    read_gateway,
    read_ledger,
)


def get_signed_recharges(ledger: DataFrame) -> DataFrame:
    """Return recharges and their reversals as (`request_id`, `ledger_amount`), with reversals negated."""
    entries = filter_not_null(
        filter_entries_by_comment(ledger, RECHARGE, RECHARGE_REVERSAL),
        "unique_identification_no",
    )
    return entries.select("unique_identification_no", signed_ledger_amount()).toDF(
        "request_id", "ledger_amount"
    )


def reconcile_requests(
    ledger: DataFrame, gateway: DataFrame, bank: DataFrame
) -> DataFrame:
    """Return one row per request, with a `status` identifying the source that differs from the other two.

    Transfers are deduplicated by taking the maximum credited amount and the minimum request ID of each.
    """
    gateway_credits = filter_not_null(credited(gateway), "request_id").select(
        "transfer_unique_no", "request_id", "transfer_amt"
    )
    bank_postings = bank.select("rrn_num", signed_bank_amount()).toDF(
        "transfer_unique_no", "bank_amount"
    )
    transfers = (
        filter_not_null(
            union_by_name(gateway_credits, bank_postings), "transfer_unique_no"
        )
        .groupBy("transfer_unique_no")
        .agg(
            F.min("request_id").alias("request_id"),
            F.max("transfer_amt").alias("gateway_amount"),
            F.sum("bank_amount").alias("bank_amount"),
        )
    )
    requests = (
        union_by_name(
            filter_not_null(transfers, "request_id"), get_signed_recharges(ledger)
        )
        .groupBy("request_id")
        .agg(
            count("transfer_unique_no").alias("transfers"),
            *(
                total(name).alias(name)
                for name in ("ledger_amount", "gateway_amount", "bank_amount")
            ),
        )
    )
    return requests.selectExpr(
        "*",
        """CASE WHEN ledger_amount = gateway_amount AND gateway_amount = bank_amount THEN 'BALANCED'
                WHEN gateway_amount = bank_amount THEN 'LEDGER_BREAK'
                WHEN ledger_amount = bank_amount THEN 'GATEWAY_BREAK'
                WHEN ledger_amount = gateway_amount THEN 'BANK_BREAK' ELSE 'ALL_DIFFER' END AS status""",
    )


def find_unfunded_recharges(ledger: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return requests whose net recharges exceed the total of transfers with a latest gateway status of credited."""
    latest_notifications = (
        filter_not_null(gateway, "request_id", "transfer_unique_no")
        .groupBy("request_id", "transfer_unique_no")
        .agg(F.max(struct("loaded_at", "status", "transfer_amt")).alias("last"))
        .select("request_id", "transfer_unique_no", "last.status", "last.transfer_amt")
    )
    is_credited = col("status") == CREDITED
    reason = (
        when(count("transfer_unique_no") == 0, "NO_NOTIFICATION")
        .when(count_if(is_credited) == 0, "NOT_CREDITED")
        .otherwise("OVER_CREDITED")
    )
    requests = (
        union_by_name(
            latest_notifications,
            get_signed_recharges(ledger).withColumn("in_ledger", lit(True)),
        )
        .groupBy("request_id")
        .agg(
            total("ledger_amount").alias("recharged_amount"),
            sum_where(is_credited, "transfer_amt").alias("funded_amount"),
            reason.alias("reason"),
            F.max("in_ledger").alias("in_ledger"),
        )
    )
    return requests.where("in_ledger AND recharged_amount > funded_amount").selectExpr(
        "request_id",
        "recharged_amount",
        "funded_amount",
        "recharged_amount - funded_amount AS exposure",
        "reason",
    )


def recon_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger, gateway and bank per request, without repeating amounts across a request's transfers."""
    return reconcile_requests(
        read_ledger(spark, data_dir),
        read_gateway(spark, data_dir),
        read_bank(spark, data_dir),
    )


def unfunded_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate wallet credits, and credits for transfers that failed or were returned."""
    return find_unfunded_recharges(
        read_ledger(spark, data_dir), read_gateway(spark, data_dir)
    )


_RECHARGED_SQL = f"""
recharged AS (
    SELECT unique_identification_no AS request_id,
        coalesce(sum(if(comments = '{RECHARGE}', amount_transferred, -amount_transferred)), 0) AS amount
    FROM cme_wallet WHERE comments IN ('{RECHARGE}', '{RECHARGE_REVERSAL}') AND request_id IS NOT NULL GROUP BY 1)"""

RECON_BY_REQUEST_SQL = f"""
WITH {_RECHARGED_SQL},
transfers AS (
    SELECT transfer_unique_no, min(request_id) AS request_id, max(transfer_amt) AS amount FROM ec_notify_request
    WHERE status = 'CREDITED' AND request_id IS NOT NULL AND transfer_unique_no IS NOT NULL GROUP BY 1),
posted AS (
    SELECT rrn_num, sum(CASE drcr_flag WHEN 'C' THEN amount WHEN 'D' THEN -amount END) AS net
    FROM ra_bank_statement GROUP BY 1),
paid AS (
    SELECT request_id, count(*) AS n, sum(amount) AS amount, sum(net) AS net
    FROM transfers LEFT JOIN posted ON rrn_num = transfer_unique_no GROUP BY 1)
SELECT request_id, coalesce(n, 0) AS transfers, coalesce(recharged.amount, 0) AS ledger_amount,
    coalesce(paid.amount, 0) AS gateway_amount, coalesce(net, 0) AS bank_amount,
    CASE WHEN ledger_amount = gateway_amount THEN if(bank_amount = ledger_amount, 'BALANCED', 'BANK_BREAK')
         WHEN ledger_amount = bank_amount THEN 'GATEWAY_BREAK'
         WHEN gateway_amount = bank_amount THEN 'LEDGER_BREAK' ELSE 'ALL_DIFFER' END AS status
FROM paid FULL JOIN recharged USING (request_id)"""

UNFUNDED_RECHARGES_SQL = f"""
WITH {_RECHARGED_SQL},
last_words AS (
    SELECT * FROM ec_notify_request WHERE transfer_unique_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id, transfer_unique_no
        ORDER BY loaded_at DESC, status DESC NULLS LAST, transfer_amt DESC NULLS LAST)),
funded AS (
    SELECT request_id, count(*) FILTER (status = 'CREDITED') AS n,
        sum(transfer_amt) FILTER (status = 'CREDITED') AS amount
    FROM last_words GROUP BY 1)
SELECT request_id, recharged.amount AS recharged_amount, coalesce(funded.amount, 0) AS funded_amount,
    recharged_amount - funded_amount AS exposure,
    CASE WHEN n IS NULL THEN 'NO_NOTIFICATION' WHEN n = 0 THEN 'NOT_CREDITED' ELSE 'OVER_CREDITED' END AS reason
FROM recharged LEFT JOIN funded USING (request_id) WHERE exposure > 0"""
