"""Detect bank receipts for pending or failed gateway transfers that were never applied to a wallet.

The daily reconciliation reports these as bank-only rows, mixed in with unrelated bank activity. This output is used
to pay retailers, so it is conservative: statuses and ledger comments are matched regardless of case and spacing, and
any recharges in excess of a request's credited transfers are treated as already applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, struct, upper, when

from tallyhouse.config import CREDIT, CREDITED, RECHARGE, RECHARGE_REVERSAL
from tallyhouse.functions.money import TOTAL_TYPE, signed_bank_amount, total
from tallyhouse.functions.text import is_non_empty, strip_non_alphanumeric
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import (
    RANGE_SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
)
from tallyhouse.sources.feeds import read_bank, read_gateway, read_ledger

OPEN_STATUSES = ("PENDING", "FAILED")
_TRANSFER_KEY = "transfer_unique_no"
_REQUEST_KEY = ["request_id"]


def find_unapplied_receipts(
    gateway: DataFrame, bank: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per transfer with a latest status of pending or failed and a positive `unapplied_amount`.

    `unapplied_amount` is `held_amount` (bank credits minus debits) minus the transfer's share of the request's excess
    recharges, which are allocated in transfer number order. `held_since` is the date of the first credit. Transfers
    without a request ID cannot be checked against the ledger and are excluded.
    """
    transfers = materialize(_get_latest_notifications(gateway))
    first_credit_date = F.min(when(col("drcr_flag") == CREDIT, col("value_date")))
    bank_balances = bank.groupBy(col("rrn_num").alias(_TRANSFER_KEY)).agg(
        total(signed_bank_amount()).alias("held_amount"),
        first_credit_date.alias("held_since"),
    )
    open_transfers = transfers.where(
        col("gateway_status").isin(*OPEN_STATUSES) & is_non_empty("request_id")
    )
    open_transfers = open_transfers.drop("transfer_amt").join(
        bank_balances.where("held_amount > 0"), _TRANSFER_KEY
    )

    receipts = materialize(
        skew_join(
            open_transfers,
            _compute_excess_recharges(transfers, ledger),
            _REQUEST_KEY,
            "left",
        )
    )
    receipts = with_range_slices(receipts, [*_REQUEST_KEY, _TRANSFER_KEY])
    receipts = with_running_sums(
        receipts,
        _REQUEST_KEY,
        [_TRANSFER_KEY],
        col(RANGE_SLICE_COLUMN),
        {"held_so_far": col("held_amount")},
    )
    unapplied_sql = f"cast(least(held_amount, held_so_far - coalesce(unexplained, 0)) AS {TOTAL_TYPE}) AS unapplied_amount"
    return receipts.selectExpr(*open_transfers.columns, unapplied_sql).where(
        "unapplied_amount > 0"
    )


def unapplied_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank receipts for pending or failed transfers that were never applied to a wallet."""
    return find_unapplied_receipts(
        *(read(spark, data_dir) for read in (read_gateway, read_bank, read_ledger))
    )


def _normalize_text(text: Column | str) -> Column:
    return upper(strip_non_alphanumeric(text))


def _get_latest_notifications(gateway: DataFrame) -> DataFrame:
    """Return each transfer's latest notification with a non-empty status, preferring credited on `loaded_at` ties."""
    status = _normalize_text("status").alias("gateway_status")
    notification = struct(
        "loaded_at",
        status == CREDITED,
        status,
        "request_id",
        "client_id",
        "transfer_amt",
    )
    latest = (
        gateway.where(is_non_empty(_TRANSFER_KEY) & is_non_empty("status"))
        .groupBy(_TRANSFER_KEY)
        .agg(F.max(notification).alias("last"))
    )
    return latest.select(
        _TRANSFER_KEY,
        "last.request_id",
        "last.client_id",
        "last.gateway_status",
        "last.transfer_amt",
    )


def _compute_excess_recharges(transfers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the amount by which each request's recharges, net of reversals, exceed its credited transfers."""
    sign_by_comment = create_map(
        _normalize_text(lit(RECHARGE)),
        lit(1),
        _normalize_text(lit(RECHARGE_REVERSAL)),
        lit(-1),
    )
    recharges = ledger.select(
        "unique_identification_no",
        sign_by_comment[_normalize_text("comments")] * col("amount_transferred"),
    )
    gateway_credits = transfers.where(col("gateway_status") == CREDITED).selectExpr(
        *_REQUEST_KEY, "-transfer_amt"
    )
    amounts = union_by_name(
        *(df.toDF(*_REQUEST_KEY, "amount") for df in (recharges, gateway_credits))
    ).dropna()
    return (
        amounts.groupBy(*_REQUEST_KEY)
        .agg(total("amount").alias("unexplained"))
        .where("unexplained > 0")
    )


UNAPPLIED_RECEIPTS_SQL = f"""
WITH last_words AS (
    SELECT *, upper(regexp_replace(status, '[^A-Za-z0-9]', '', 'g')) AS gateway_status FROM ec_notify_request
    WHERE transfer_unique_no <> '' AND status <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transfer_unique_no
        ORDER BY loaded_at DESC, gateway_status = 'CREDITED' DESC, gateway_status DESC, request_id DESC NULLS LAST,
            client_id DESC NULLS LAST, transfer_amt DESC NULLS LAST)),
recharges AS (
    SELECT unique_identification_no AS request_id, sum(
        CASE upper(regexp_replace(comments, '[^A-Za-z0-9]', '', 'g'))
        WHEN 'WALLETRECHARGEBYECOLLECTION' THEN amount_transferred
        WHEN 'WALLETRECHARGEBYECOLLECTIONREVERSAL' THEN -amount_transferred END) AS recharged
    FROM cme_wallet GROUP BY 1),
credits AS (
    SELECT request_id, sum(transfer_amt) AS credited FROM last_words WHERE gateway_status = 'CREDITED' GROUP BY 1),
waiting AS (
    SELECT transfer_unique_no, request_id, client_id, gateway_status,
        sum(CASE drcr_flag WHEN 'C' THEN amount WHEN 'D' THEN -amount END) AS held_amount,
        min(value_date) FILTER (drcr_flag = 'C') AS held_since
    FROM last_words JOIN ra_bank_statement ON rrn_num = transfer_unique_no
    WHERE gateway_status IN {OPEN_STATUSES} AND request_id <> '' GROUP BY ALL HAVING held_amount > 0)
SELECT waiting.*, least(held_amount, sum(held_amount) OVER (PARTITION BY request_id ORDER BY transfer_unique_no)
    - greatest(coalesce(recharged, 0) - coalesce(credited, 0), 0)) AS unapplied_amount
FROM waiting LEFT JOIN recharges USING (request_id) LEFT JOIN credits USING (request_id)
QUALIFY unapplied_amount > 0"""
