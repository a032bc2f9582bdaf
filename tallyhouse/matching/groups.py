"""Many-to-many reconciliation: requests that share a transfer are grouped into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.config import RECHARGE
from tallyhouse.functions.money import total
from tallyhouse.operators.components import (
    find_components_by_shared_key,
    with_component,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    filter_entries_by_comment,
    filter_not_null,
    read_bank,
    read_gateway,
    read_ledger,
)

_AMOUNT_COLUMNS = ("gateway_amount", "ledger_amount", "bank_amount")


def reconcile_groups(
    gateway: DataFrame, ledger: DataFrame, bank: DataFrame
) -> DataFrame:
    """Return one row per connected component of requests and transfers, keyed by its minimum request ID."""
    links = filter_not_null(credited(gateway), "request_id", "transfer_unique_no")
    links = links.select("request_id", "transfer_unique_no", "transfer_amt")
    credits = bank_credits(bank).selectExpr("rrn_num AS transfer_unique_no", "amount")
    # A transfer can be assigned to any one of its requests, since they all belong to the same component.
    transfers = (
        union_by_name(links, credits)
        .groupBy("transfer_unique_no")
        .agg(
            F.min("request_id").alias("request_id"),
            F.max("transfer_amt").alias("gateway_amount"),
            F.sum("amount").alias("bank_amount"),
        )
    )
    recharges = filter_entries_by_comment(ledger, RECHARGE).selectExpr(
        "unique_identification_no AS request_id", "amount_transferred AS ledger_amount"
    )
    requests = (
        filter_not_null(
            union_by_name(
                transfers,
                recharges,
                links.selectExpr("request_id", "true AS is_linked"),
            ),
            "request_id",
        )
        .groupBy("request_id")
        .agg(
            count("transfer_unique_no").alias("transfers"),
            *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
            F.max("is_linked").alias("is_linked"),
        )
        .where("is_linked")
    )
    return (
        with_component(
            requests,
            "request_id",
            find_components_by_shared_key(links, "request_id", "transfer_unique_no"),
        )
        .groupBy("component")
        .agg(
            F.min("request_id").alias("group_id"),
            count("*").alias("requests"),
            F.sum("transfers").alias("transfers"),
            *(total(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .drop("component")
        .selectExpr(
            "*",
            "gateway_amount = ledger_amount AND gateway_amount = bank_amount AS is_balanced",
        )
    )


def match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile many-to-many relationships by grouping transitively linked requests and transfers."""
    return reconcile_groups(
        read_gateway(spark, data_dir),
        read_ledger(spark, data_dir),
        read_bank(spark, data_dir),
    )


MATCH_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT request_id, transfer_unique_no, transfer_amt FROM ec_notify_request
    WHERE status = 'CREDITED' AND request_id IS NOT NULL AND transfer_unique_no IS NOT NULL),
reached(origin, request_id) AS (
    SELECT request_id, request_id FROM links
    UNION
    SELECT origin, b.request_id FROM reached JOIN links a USING (request_id) JOIN links b USING (transfer_unique_no)),
members AS (SELECT request_id, min(origin) AS group_id FROM reached GROUP BY 1),
of_requests AS (
    SELECT group_id, count(*) AS requests,
        sum((SELECT sum(amount_transferred) FROM cme_wallet
             WHERE comments = '{RECHARGE}' AND unique_identification_no = request_id)) AS ledger
    FROM members GROUP BY 1),
of_transfers AS (
    SELECT group_id, count(*) AS transfers, sum(greatest_amount) AS gateway,
        sum((SELECT sum(amount) FROM ra_bank_statement WHERE drcr_flag = 'C' AND rrn_num = transfer_unique_no)) AS bank
    FROM (SELECT group_id, transfer_unique_no, max(transfer_amt) AS greatest_amount
          FROM links JOIN members USING (request_id) GROUP BY ALL)
    GROUP BY 1)
SELECT group_id, requests, transfers, coalesce(gateway, 0) AS gateway_amount, coalesce(ledger, 0) AS ledger_amount,
    coalesce(bank, 0) AS bank_amount, gateway_amount = ledger_amount AND ledger_amount = bank_amount AS is_balanced
FROM of_requests JOIN of_transfers USING (group_id)"""
