"""Match each ledger reversal to its original entry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tallyhouse.config import (
    KNOWN_COMMENTS,
    LOAN,
    LOAN_REVERSAL,
    RECHARGE,
    RECHARGE_REVERSAL,
)
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import asof_join
from tallyhouse.sources.feeds import (
    filter_entries_by_comment,
    filter_not_null,
    read_ledger,
)

LOOKBACK = timedelta(hours=168)
_WALLET_KEYS = ["kind", "retailer_wallet_id"]
_LOOKUP_KEYS = [*_WALLET_KEYS, "matched_by", "clue"]


def pair_reversals(ledger: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Match each distinct reversal to the latest original of the same kind and wallet dated at or before it.

    A match on identifier takes priority, with a fallback to an equal amount within `lookback`. Both rules share one
    as-of join, keyed on identifier or amount, which avoids a many-to-many self-join on high-volume wallets.
    """
    comments = col("comments")
    entries = filter_not_null(
        filter_entries_by_comment(ledger, *KNOWN_COMMENTS),
        "retailer_wallet_id",
        "amount_transferred",
        "transfer_date",
    )
    entries = entries.drop("loaded_at").distinct()
    keyed_entries = entries.select(
        when(comments.isin(LOAN, LOAN_REVERSAL), "LOAN")
        .otherwise("RECHARGE")
        .alias("kind"),
        "retailer_wallet_id",
        expr(
            "stack(2, 'ID', unique_identification_no, 'AMOUNT', string(amount_transferred)) AS (matched_by, clue)"
        ),
        col("transfer_date").alias("time"),
        expr(
            "struct(transfer_date AS time, amount_transferred AS amount, unique_identification_no AS id) AS entry"
        ),
        comments.isin(RECHARGE_REVERSAL, LOAN_REVERSAL).alias("is_reversal"),
    ).where("clue IS NOT NULL")

    reversals = keyed_entries.where("is_reversal")
    originals = skew_join(
        keyed_entries.where("NOT is_reversal"),
        reversals.select(*_LOOKUP_KEYS).distinct(),
        _LOOKUP_KEYS,
        "semi",
    )
    originals = originals.groupBy(*_LOOKUP_KEYS, "time").agg(
        F.max("entry").alias("original")
    )
    combined = materialize(union_by_name(reversals, originals))
    candidates = asof_join(
        combined.where("is_reversal").drop("original"),
        filter_not_null(combined, "original"),
        _LOOKUP_KEYS,
        "time",
        "original",
    )

    is_id_match = col("matched_by") == "ID"
    is_valid_match = col("original").isNotNull() & (
        is_id_match | (col("original.time") >= col("time") - lit(lookback))
    )
    best_match = F.max(
        when(is_valid_match, struct(is_id_match, "matched_by", "original"))
    ).alias("best")
    return (
        candidates.groupBy(*_WALLET_KEYS, "entry")
        .agg(best_match)
        .selectExpr(
            *_WALLET_KEYS,
            "entry.id AS reversal_id",
            "entry.time AS reversed_at",
            "entry.amount AS reversed_amount",
            "coalesce(best.matched_by, 'NONE') AS matched_by",
            "best.original.id AS original_id",
            "best.original.time AS original_at",
            "best.original.amount AS original_amount",
        )
    )


def reversal_pairing(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Match each recharge reversal and loan reversal in the ledger to its original entry."""
    return pair_reversals(read_ledger(spark, data_dir), lookback)


REVERSAL_PAIRING_SQL = f"""
WITH entries AS (
    SELECT DISTINCT comments, retailer_wallet_id, unique_identification_no AS id, transfer_date AS booked,
        amount_transferred AS amount
    FROM cme_wallet WHERE retailer_wallet_id IS NOT NULL AND amount IS NOT NULL AND booked IS NOT NULL),
reversals AS (
    SELECT * FROM entries
    JOIN (VALUES ('{RECHARGE_REVERSAL}', '{RECHARGE}', 'RECHARGE'), ('{LOAN_REVERSAL}', '{LOAN}', 'LOAN'))
        kinds(comments, undoes, kind) USING (comments))
SELECT kind, r.retailer_wallet_id, r.id AS reversal_id, r.booked AS reversed_at, r.amount AS reversed_amount,
    CASE WHEN o.id = r.id THEN 'ID' WHEN o.amount = r.amount THEN 'AMOUNT' ELSE 'NONE' END AS matched_by,
    o.id AS original_id, o.booked AS original_at, o.amount AS original_amount
FROM reversals r LEFT JOIN entries o
    ON o.comments = undoes AND o.retailer_wallet_id = r.retailer_wallet_id AND o.booked <= r.booked
    AND (o.id = r.id OR (o.amount = r.amount AND o.booked >= r.booked - INTERVAL {LOOKBACK.days} DAY))
QUALIFY 1 = row_number() OVER (
    PARTITION BY kind, r.retailer_wallet_id, r.id, r.booked, r.amount
    ORDER BY matched_by = 'ID' DESC, o.booked DESC, o.amount DESC, o.id DESC NULLS LAST)"""
