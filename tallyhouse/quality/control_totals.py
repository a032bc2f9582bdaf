"""Validate reconciliation totals against the source feeds.

The report drops entries for unmapped wallets, and join fan-out repeats a group's amount for each matching row.
These checks measure both effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.config import RECONCILED_COMMENTS
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.reports.books import Books, filter_reconcilable_entries
from tallyhouse.reports.three_way import RECON_SQL, reconcile
from tallyhouse.sources.feeds import read_clients, read_ledger


def check_control_totals(books: Books, report: DataFrame) -> DataFrame:
    """Return source row counts and totals alongside the reconciliation `report` totals, per day and source."""
    known_wallets = books.clients.selectExpr(
        "ret_wallet_id AS retailer_wallet_id", "true AS is_known"
    ).distinct()
    wallet_totals = filter_reconcilable_entries(books.entries).groupBy(
        "recon_date", "retailer_wallet_id"
    )
    wallet_totals = wallet_totals.agg(
        count("*").alias("count"), F.sum("amount_transferred").alias("source")
    )
    source_amounts = union_by_name(
        skew_join(
            wallet_totals, known_wallets, ["retailer_wallet_id"], "left"
        ).selectExpr(
            "recon_date",
            "'LEDGER' AS side",
            "count",
            "source",
            "if(is_known, NULL, source) AS dropped",
        ),
        books.credits.selectExpr(
            "recon_date", "'GATEWAY' AS side", "1 AS count", "transfer_amt AS source"
        ),
        books.postings.selectExpr(
            "recon_date", "'BANK' AS side", "1 AS count", "amount AS source"
        ),
    )
    reported_amounts = report.selectExpr(
        "recon_date",
        "stack(3, 'LEDGER', ftr_amount, 'GATEWAY', ecollect_detail_amt, 'BANK', bank_amount) AS (side, reported)",
    )
    return (
        union_by_name(source_amounts, reported_amounts)
        .groupBy("recon_date", "side")
        .agg(
            F.sum("count").alias("source_rows"),
            *(
                total(name).alias(f"{name}_total")
                for name in ("source", "reported", "dropped")
            ),
        )
        .where("source_rows > 0")
        .selectExpr(
            "*", "reported_total - source_total + dropped_total AS repeated_total"
        )
    )


def find_mapping_faults(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Return wallets with reconcilable entries that do not map to exactly one client row, with the misstated amount."""
    wallet_totals = (
        filter_reconcilable_entries(ledger)
        .groupBy("retailer_wallet_id")
        .agg(count("*").alias("entries"), total("amount_transferred").alias("amount"))
    )
    mapping_counts = clients.groupBy(
        col("ret_wallet_id").alias("retailer_wallet_id")
    ).agg(
        count("*").alias("mapping_rows"),
        count_distinct("retailer_id").alias("retailers"),
    )
    return (
        wallet_totals.join(mapping_counts, "retailer_wallet_id", "left")
        .fillna(0, ["mapping_rows", "retailers"])
        .where("mapping_rows <> 1")
        .selectExpr(
            "retailer_wallet_id",
            "if(mapping_rows = 0, 'UNKNOWN', if(retailers > 1, 'SEVERAL_OWNERS', 'REPEATED')) AS fault",
            "mapping_rows",
            "retailers",
            "entries",
            "amount",
            f"cast(amount * (mapping_rows - 1) AS {TOTAL_TYPE}) AS misstated_amount",
        )
    )


def recon_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's reconciliation with its source totals, and report dropped or duplicated amounts."""
    books = Books.read(spark, data_dir)
    return check_control_totals(books, reconcile(books))


def wallet_mapping_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wallets whose amounts the reconciliation drops or inflates because of missing or duplicate owner mappings."""
    return find_mapping_faults(
        read_ledger(spark, data_dir), read_clients(spark, data_dir)
    )


RECON_CONTROL_TOTALS_SQL = f"""
WITH {RECON_SQL},
sources AS (
    SELECT recon_date, 'LEDGER' AS side, amount_transferred AS amount,
        NOT EXISTS (FROM client_details WHERE ret_wallet_id = retailer_wallet_id) AS is_dropped FROM entries
    UNION ALL SELECT recon_date, 'GATEWAY', transfer_amt, false FROM credits
    UNION ALL SELECT recon_date, 'BANK', amount, false FROM postings),
reported AS (
    SELECT recon_date, sum(ftr_amount) AS l, sum(ecollect_detail_amt) AS g, sum(bank_amount) AS b FROM recon GROUP BY 1)
SELECT recon_date, side, count(*) AS source_rows, coalesce(sum(amount), 0) AS source_total,
    coalesce(any_value(CASE side WHEN 'LEDGER' THEN l WHEN 'GATEWAY' THEN g ELSE b END), 0) AS reported_total,
    coalesce(sum(amount) FILTER (is_dropped), 0) AS dropped_total,
    reported_total - source_total + dropped_total AS repeated_total
FROM sources LEFT JOIN reported USING (recon_date) GROUP BY recon_date, side"""

WALLET_MAPPING_FAULTS_SQL = f"""
WITH wallets AS (
    SELECT retailer_wallet_id,
        (SELECT count(*) FROM client_details WHERE ret_wallet_id = retailer_wallet_id) AS mapping_rows,
        (SELECT count(DISTINCT retailer_id) FROM client_details WHERE ret_wallet_id = retailer_wallet_id) AS retailers,
        count(*) AS entries, coalesce(sum(amount_transferred), 0) AS amount
    FROM cme_wallet WHERE comments IN {RECONCILED_COMMENTS} GROUP BY 1)
SELECT retailer_wallet_id,
    CASE WHEN retailers >= 2 THEN 'SEVERAL_OWNERS' WHEN mapping_rows > 0 THEN 'REPEATED' ELSE 'UNKNOWN' END AS fault,
    mapping_rows, retailers, entries, amount, amount * (mapping_rows - 1) AS misstated_amount
FROM wallets WHERE mapping_rows <> 1"""
