"""Daily retailer positions and wallet running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.config import CREDIT, DEBIT, KNOWN_COMMENTS, LOAN, RECHARGE
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    signed_bank_amount,
    signed_ledger_amount,
    total,
)
from tallyhouse.functions.times import HOUR, day_of, month_of, to_ticks
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import asof_join, with_running_sums
from tallyhouse.registers.wallet_owners import ASSIGNMENTS_SQL, deduplicate_assignments
from tallyhouse.reports.books import BOOKS_SQL, Books
from tallyhouse.sources.feeds import (
    filter_entries_by_comment,
    filter_not_null,
    read_ledger,
)

_WALLET_KEY = ["retailer_wallet_id"]


def compute_daily_positions(books: Books) -> DataFrame:
    """Aggregate ledger, gateway and bank amounts per day and retailer.

    Each recharge is counted once, for the wallet's owner as of the recharge time. Recharges to wallets with no
    owner, and rows with no retailer, are grouped under a null `retailer_id`.
    """
    recharges = filter_entries_by_comment(books.entries, RECHARGE).groupBy(
        *_WALLET_KEY, "transfer_date"
    )
    recharges = recharges.agg(F.sum("amount_transferred").alias("ledger_amount"))
    owners = deduplicate_assignments(books.clients).toDF(
        *_WALLET_KEY, "transfer_date", "retailer_id"
    )
    recharges_with_owner = asof_join(
        recharges, owners, _WALLET_KEY, "transfer_date", "retailer_id"
    )
    postings = books.postings.where(col("drcr_flag").isin(CREDIT, DEBIT)).withColumn(
        "net", signed_bank_amount()
    )
    amounts = union_by_name(
        recharges_with_owner.select(
            day_of("transfer_date").alias("recon_date"), "retailer_id", "ledger_amount"
        ),
        books.credits.selectExpr(
            "recon_date", "client_id AS retailer_id", "transfer_amt AS gateway_amount"
        ),
        postings.selectExpr(
            "recon_date", "aggent_id AS retailer_id", "net AS bank_amount"
        ),
    )
    return (
        amounts.groupBy("recon_date", "retailer_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("ledger_amount", "gateway_amount", "bank_amount")
            )
        )
        .selectExpr(
            "*",
            "ledger_amount - gateway_amount AS diff_ledger_gateway",
            "bank_amount - gateway_amount AS diff_bank_gateway",
        )
    )


def compute_running_totals(ledger: DataFrame) -> DataFrame:
    """Net recharges, loans and reversals per wallet and timestamp, with running and month-to-date totals."""
    entries = filter_not_null(
        filter_entries_by_comment(ledger, *KNOWN_COMMENTS),
        *_WALLET_KEY,
        "transfer_date",
        "amount_transferred",
    )
    entries = entries.withColumn("month", month_of(day_of("transfer_date")))
    net_by_timestamp = entries.groupBy(*_WALLET_KEY, "month", "transfer_date").agg(
        count("*").alias("entries"), F.sum(signed_ledger_amount()).alias("net_amount")
    )
    running_totals = with_running_sums(
        net_by_timestamp,
        keys=_WALLET_KEY,
        order=["transfer_date"],
        slice_by=to_ticks("transfer_date", HOUR),
        sums={"running_total": col("net_amount"), "month_to_date": col("net_amount")},
        restart_by={"month_to_date": "month"},
    )
    amount_columns = (
        col(name).cast(TOTAL_TYPE)
        for name in ("net_amount", "running_total", "month_to_date")
    )
    return running_totals.select(
        *_WALLET_KEY, "transfer_date", "entries", *amount_columns
    )


def retailer_daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each retailer's daily ledger, gateway and bank totals side by side."""
    return compute_daily_positions(Books.read(spark, data_dir))


def wallet_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's running total of recharges and loans, net of reversals, at every entry timestamp."""
    return compute_running_totals(read_ledger(spark, data_dir))


RETAILER_DAILY_POSITION_SQL = f"""
WITH {BOOKS_SQL},
amounts AS (
    SELECT recon_date, retailer_id, amount_transferred AS l, NULL AS g, NULL AS b
    FROM entries ASOF LEFT JOIN ({ASSIGNMENTS_SQL})
        ON retailer_wallet_id = ret_wallet_id AND transfer_date >= updated_at
    WHERE comments = '{RECHARGE}'
    UNION ALL SELECT recon_date, client_id, NULL, transfer_amt, NULL FROM credits
    UNION ALL SELECT recon_date, aggent_id, NULL, NULL, if(drcr_flag = 'C', amount, -amount) FROM postings
    WHERE drcr_flag IN ('C', 'D'))
SELECT recon_date, retailer_id, coalesce(sum(l), 0) AS ledger_amount, coalesce(sum(g), 0) AS gateway_amount,
    coalesce(sum(b), 0) AS bank_amount, ledger_amount - gateway_amount AS diff_ledger_gateway,
    bank_amount - gateway_amount AS diff_bank_gateway
FROM amounts GROUP BY recon_date, retailer_id"""

WALLET_RUNNING_TOTAL_SQL = f"""
WITH instants AS (
    SELECT retailer_wallet_id, transfer_date, count(*) AS entries,
        sum(if(comments IN ('{RECHARGE}', '{LOAN}'), amount_transferred, -amount_transferred)) AS net_amount
    FROM cme_wallet
    WHERE comments IN {KNOWN_COMMENTS}
        AND retailer_wallet_id IS NOT NULL AND transfer_date IS NOT NULL AND amount_transferred IS NOT NULL
    GROUP BY ALL)
SELECT *, sum(net_amount) OVER (PARTITION BY retailer_wallet_id ORDER BY transfer_date) AS running_total,
    sum(net_amount) OVER (PARTITION BY retailer_wallet_id, date_trunc('month', transfer_date) ORDER BY transfer_date)
        AS month_to_date
FROM instants"""
