"""Three-way reconciliation of the wallet ledger, collection gateway and bank.

Each source is aggregated to its own grain. The ledger is full outer joined to the gateway on the request ID, and the
result to the bank on the transfer reference. Unmatched groups and balanced rows are retained. Each row carries the
full group totals, so the ledger amount of a request paid in three transfers appears three times.

In column names, `ftr` refers to the ledger and `ecollect` to the gateway.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.config import BUSINESS_DATE
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import ROWS_PER_TASK, find_hot_keys, skew_join
from tallyhouse.operators.outer_join import JoinSide, full_outer_join, plan_salt_grids
from tallyhouse.operators.reuse import materialize
from tallyhouse.reports.books import (
    BOOKS_SQL,
    Books,
    get_dated_credits,
    get_dated_entries,
    get_dated_postings,
    filter_reconcilable_entries,
)
from tallyhouse.sources.feeds import read_bank, read_clients, read_gateway, read_ledger
from tallyhouse.sources.tables import publish

RECON_TABLE = "recon_three_way"

LEDGER_REQUEST = "ftr_unique_identification_no"
LEDGER_AMOUNT = "ftr_amount"
GATEWAY_REQUEST = "ecollect_request_id"
GATEWAY_REFERENCE = "ecollect_transfer_unique_no"
GATEWAY_AMOUNT = "ecollect_detail_amt"
BANK_REFERENCE = "bank_rrn_num"
BANK_AMOUNT = "bank_amount"

TEXT_COLUMNS = (
    GATEWAY_REQUEST,
    LEDGER_REQUEST,
    BANK_REFERENCE,
    GATEWAY_REFERENCE,
    "transfer_type",
    "client_id",
    "payment_status",
)
SIDE_AMOUNT_COLUMNS = (GATEWAY_AMOUNT, LEDGER_AMOUNT, BANK_AMOUNT)
AMOUNT_COLUMNS = (*SIDE_AMOUNT_COLUMNS, "diff_ecollect_vs_ftr", "diff_ecollect_vs_bank")
RECON_COLUMNS = ("recon_date", *TEXT_COLUMNS, *AMOUNT_COLUMNS)
IS_BALANCED = "diff_ecollect_vs_ftr = 0 AND diff_ecollect_vs_bank = 0"
_ENTRY_KEYS = ("recon_date", "unique_identification_no", "retailer_wallet_id")

HotKeys = dict[str, DataFrame]


def with_retailers(
    entries: DataFrame, clients: DataFrame, combine: bool = True
) -> DataFrame:
    """Join reconcilable entries to each retailer listed for their wallet, with the client row count as `listings`.

    Entries for unlisted wallets are dropped. Duplicate client rows are counted before the join to avoid fan-out.
    If `combine` is set, entries are also pre-aggregated by day, request and wallet.
    """
    entries = filter_reconcilable_entries(entries).selectExpr(
        *_ENTRY_KEYS, "coalesce(amount_transferred, 0) AS amount"
    )
    if combine:
        entries = entries.groupBy(*_ENTRY_KEYS).agg(F.sum("amount").alias("amount"))
    wallet_id = col("ret_wallet_id").alias("retailer_wallet_id")
    wallet_retailers = clients.groupBy(wallet_id, "retailer_id").agg(
        count("*").alias("listings")
    )
    return skew_join(entries, wallet_retailers, ["retailer_wallet_id"])


def build_ledger_side(
    entries: DataFrame, clients: DataFrame, combine: bool = True
) -> JoinSide:
    """Build the ledger join side by day, request and retailer. An entry counts once per client row of its wallet."""
    df = with_retailers(entries, clients, combine).selectExpr(
        "recon_date",
        f"unique_identification_no AS {LEDGER_REQUEST}",
        "retailer_id AS client_id",
        f"amount * listings AS {LEDGER_AMOUNT}",
    )
    return JoinSide(df, LEDGER_REQUEST, LEDGER_AMOUNT)


def build_gateway_side(credits: DataFrame, join_key: str = GATEWAY_REQUEST) -> JoinSide:
    """Build the gateway join side by day, request, transfer, client and type."""
    df = credits.selectExpr(
        "recon_date",
        f"request_id AS {GATEWAY_REQUEST}",
        f"transfer_unique_no AS {GATEWAY_REFERENCE}",
        "client_id AS ecollect_client_id",
        "status AS payment_status",
        "transfer_type",
        f"coalesce(transfer_amt, 0) AS {GATEWAY_AMOUNT}",
    )
    return JoinSide(df, join_key, GATEWAY_AMOUNT)


def build_bank_side(postings: DataFrame) -> JoinSide:
    """Build the bank join side by day, reference and agent. Debits are added to credits, not netted against them."""
    df = postings.selectExpr(
        "recon_date",
        f"rrn_num AS {BANK_REFERENCE}",
        "aggent_id",
        f"coalesce(amount, 0) AS {BANK_AMOUNT}",
    )
    return JoinSide(df, BANK_REFERENCE, BANK_AMOUNT)


def _cast_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: col(name).cast(TOTAL_TYPE)
            for name in SIDE_AMOUNT_COLUMNS
            if name in df.columns
        }
    )


def _select_ledger_request_keys(books: Books) -> DataFrame:
    return filter_reconcilable_entries(books.entries).selectExpr(
        "unique_identification_no AS request"
    )


def _build_request_sides(
    books: Books, hot_requests: DataFrame | None
) -> tuple[JoinSide, JoinSide]:
    """Build the ledger and gateway sides. Pre-aggregation only pays off if a hot request suggests many duplicates."""
    return build_ledger_side(
        books.entries, books.clients, combine=hot_requests is not None
    ), build_gateway_side(books.credits)


def _select_reference_keys(side: JoinSide) -> DataFrame:
    return side.rows.select(col(side.key).alias("reference"))


def find_recon_hot_keys(books: Books, rows_per_task: int = ROWS_PER_TASK) -> HotKeys:
    """Find the hot `request` and `reference` join keys. The result can be reused for any subset of `books`."""
    gateway_keys = books.credits.selectExpr(
        "request_id AS request", "transfer_unique_no AS reference"
    )
    bank_keys = _select_reference_keys(build_bank_side(books.postings))
    return find_hot_keys(
        _select_ledger_request_keys(books),
        gateway_keys,
        bank_keys,
        rows_per_task=rows_per_task,
    )


def _join_books(
    books: Books, rows_per_task: int, hot_keys: HotKeys | None
) -> DataFrame:
    transfers = build_gateway_side(books.credits, GATEWAY_REFERENCE)
    bank = build_bank_side(books.postings)
    if hot_keys is None:
        hot_keys = find_recon_hot_keys(books, rows_per_task)

    ledger, gateway = _build_request_sides(books, hot_keys.get("request"))
    request_grids = plan_salt_grids(
        ledger, gateway, hot_keys.get("request"), rows_per_task
    )
    ledger_gateway = JoinSide(
        full_outer_join(ledger, gateway, request_grids), GATEWAY_REFERENCE
    )
    if (
        request_grids is not None
        and not request_grids.where("left_parts > 1").isEmpty()
    ):
        # The join fans a transfer out to every retailer on its request, which can make its reference a hot key.
        transfers = ledger_gateway = JoinSide(
            materialize(ledger_gateway.rows), GATEWAY_REFERENCE
        )
        hot_keys = find_hot_keys(
            _select_reference_keys(transfers),
            _select_reference_keys(bank),
            rows_per_task=rows_per_task,
        )
    return full_outer_join(
        ledger_gateway,
        bank,
        plan_salt_grids(transfers, bank, hot_keys.get("reference"), rows_per_task),
    )


def pair_books(
    books: Books, rows_per_task: int = ROWS_PER_TASK, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return reconciliation rows for every day in `books`, with `has_ledger`, `has_gateway` and `has_bank` flags."""
    joined = _join_books(books, rows_per_task, hot_keys).selectExpr(
        "recon_date",
        *TEXT_COLUMNS,
        *(
            f"cast(coalesce({amount_col}, 0) AS {TOTAL_TYPE}) AS {amount_col}"
            for amount_col in SIDE_AMOUNT_COLUMNS
        ),
        f"{LEDGER_AMOUNT} IS NOT NULL AS has_ledger",
        f"{GATEWAY_AMOUNT} IS NOT NULL AS has_gateway",
        f"{BANK_AMOUNT} IS NOT NULL AS has_bank",
    )
    return joined.selectExpr(
        "*",
        f"{LEDGER_AMOUNT} - {GATEWAY_AMOUNT} AS diff_ecollect_vs_ftr",
        f"{BANK_AMOUNT} - {GATEWAY_AMOUNT} AS diff_ecollect_vs_bank",
    )


def reconcile(
    books: Books, rows_per_task: int = ROWS_PER_TASK, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the reconciliation report for every day in `books`. Precomputed `hot_keys` save a scan of each source."""
    return pair_books(books, rows_per_task, hot_keys).select(*RECON_COLUMNS)


def recon_three_way(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile one day's ledger, gateway and bank, replace the reconciliation table and return it."""
    report = reconcile(Books.read(spark, data_dir).on(business_date)).drop("recon_date")
    return publish(report, output_dir, RECON_TABLE, str(business_date))


def ledger_client_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily amounts per request and wallet, with each matching retailer and its client row count."""
    return with_retailers(
        get_dated_entries(read_ledger(spark, data_dir)), read_clients(spark, data_dir)
    )


def ledger_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated ledger side of the reconciliation for all days."""
    return _cast_amounts(
        build_ledger_side(
            get_dated_entries(read_ledger(spark, data_dir)),
            read_clients(spark, data_dir),
        ).groups()
    )


def gateway_by_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated gateway side of the reconciliation for all days."""
    return _cast_amounts(
        build_gateway_side(get_dated_credits(read_gateway(spark, data_dir))).groups()
    )


def bank_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated bank side of the reconciliation for all days."""
    return _cast_amounts(
        build_bank_side(get_dated_postings(read_bank(spark, data_dir))).groups()
    )


def recon_ledger_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join ledger and gateway for all days. Can run before bank data arrives. Unmatched sides are null."""
    books = Books.read(spark, data_dir)
    hot_keys = find_hot_keys(
        _select_ledger_request_keys(books),
        books.credits.selectExpr("request_id AS request"),
    )
    sides = _build_request_sides(books, hot_keys.get("request"))
    return _cast_amounts(
        full_outer_join(*sides, plan_salt_grids(*sides, hot_keys.get("request")))
    )


# DuckDB CTEs over `entries`, `credits` and `postings`.
PAIRING_SQL = """
ledger_groups AS (
    SELECT recon_date, unique_identification_no AS ftr_unique_identification_no, retailer_id AS client_id,
        coalesce(sum(amount_transferred), 0) AS ftr_amount
    FROM entries JOIN client_details ON retailer_wallet_id = ret_wallet_id GROUP BY ALL),
gateway_groups AS (
    SELECT recon_date, request_id AS ecollect_request_id, transfer_unique_no AS ecollect_transfer_unique_no,
        client_id AS ecollect_client_id, status AS payment_status, transfer_type,
        coalesce(sum(transfer_amt), 0) AS ecollect_detail_amt
    FROM credits GROUP BY ALL),
bank_groups AS (
    SELECT recon_date, rrn_num AS bank_rrn_num, aggent_id, coalesce(sum(amount), 0) AS bank_amount
    FROM postings GROUP BY ALL),
on_request AS (
    SELECT coalesce(l.recon_date, g.recon_date) AS recon_date, l.* EXCLUDE (recon_date), g.* EXCLUDE (recon_date)
    FROM ledger_groups l FULL JOIN gateway_groups g
        ON l.recon_date = g.recon_date AND ftr_unique_identification_no = ecollect_request_id),
on_reference AS (
    SELECT coalesce(r.recon_date, b.recon_date) AS recon_date, ecollect_request_id, ftr_unique_identification_no,
        bank_rrn_num, ecollect_transfer_unique_no, transfer_type, client_id, payment_status,
        coalesce(r.ecollect_detail_amt, 0) AS ecollect_detail_amt, coalesce(r.ftr_amount, 0) AS ftr_amount,
        coalesce(b.bank_amount, 0) AS bank_amount,
        concat_ws('_', if(r.ftr_amount IS NULL, NULL, 'LEDGER'), if(r.ecollect_detail_amt IS NULL, NULL, 'GATEWAY'),
                  if(b.bank_amount IS NULL, NULL, 'BANK')) AS sides
    FROM on_request r FULL JOIN bank_groups b
        ON r.recon_date = b.recon_date AND ecollect_transfer_unique_no = bank_rrn_num),
paired AS (
    SELECT *, ftr_amount - ecollect_detail_amt AS diff_ecollect_vs_ftr,
        bank_amount - ecollect_detail_amt AS diff_ecollect_vs_bank
    FROM on_reference),
recon AS (SELECT * EXCLUDE (sides) FROM paired)"""

RECON_SQL = f"{BOOKS_SQL}, {PAIRING_SQL}"
RECON_BY_DAY_SQL = f"WITH {RECON_SQL} SELECT * FROM recon"
RECON_THREE_WAY_SQL = f"SELECT * EXCLUDE (recon_date) FROM ({RECON_BY_DAY_SQL}) WHERE recon_date = '{BUSINESS_DATE}'"
LEDGER_BY_REQUEST_SQL = f"WITH {RECON_SQL} SELECT * FROM ledger_groups"
GATEWAY_BY_TRANSFER_SQL = f"WITH {RECON_SQL} SELECT * FROM gateway_groups"
BANK_BY_REFERENCE_SQL = f"WITH {RECON_SQL} SELECT * FROM bank_groups"
RECON_LEDGER_GATEWAY_SQL = f"WITH {RECON_SQL} SELECT * FROM on_request"

LEDGER_CLIENT_JOIN_SQL = f"""
WITH {BOOKS_SQL},
amounts AS (
    SELECT retailer_wallet_id, recon_date, unique_identification_no, coalesce(sum(amount_transferred), 0) AS amount
    FROM entries GROUP BY ALL)
SELECT amounts.*, retailer_id, count(*) AS listings
FROM amounts JOIN client_details ON retailer_wallet_id = ret_wallet_id GROUP BY ALL"""
