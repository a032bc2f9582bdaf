"""Find ledger entries that the reports miss because their comment is a formatting variant of a known comment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    lit,
    lower,
    octet_length,
    try_element_at,
)

from tallyhouse.config import KNOWN_COMMENTS
from tallyhouse.functions.money import total
from tallyhouse.functions.text import strip_non_alphanumeric
from tallyhouse.functions.times import day_of
from tallyhouse.sources.feeds import filter_not_null, read_ledger


def _normalize_text(text: Column | str) -> Column:
    return lower(strip_non_alphanumeric(text))


def find_variants(ledger: DataFrame) -> DataFrame:
    """Return one row per comment that differs from a known comment only in case, spacing or punctuation."""
    comment_lookup = create_map(
        *(
            part
            for text in KNOWN_COMMENTS
            for part in (_normalize_text(lit(text)), lit(text))
        )
    )
    # Normalization never lengthens a string, so a length filter drops most ledger rows before the regex runs.
    min_length = min(sum(map(str.isalnum, text)) for text in KNOWN_COMMENTS)
    candidates = ledger.where(
        (octet_length("comments") >= min_length)
        & ~col("comments").isin(*KNOWN_COMMENTS)
    )
    mapped_candidates = candidates.withColumn(
        "known_comment", try_element_at(comment_lookup, _normalize_text("comments"))
    )
    return (
        filter_not_null(mapped_candidates, "known_comment")
        .groupBy("comments", "known_comment")
        .agg(
            count("*").alias("entries"),
            count_distinct("retailer_wallet_id").alias("wallets"),
            total("amount_transferred").alias("amount"),
            F.min(day_of("transfer_date")).alias("first_day"),
            F.max(day_of("transfer_date")).alias("last_day"),
        )
    )


def comment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ledger entries whose comment differs from a known comment only in case, spacing or punctuation."""
    return find_variants(read_ledger(spark, data_dir))


COMMENT_VARIANTS_SQL = f"""
SELECT comments, known_comment, count(*) AS entries, count(DISTINCT retailer_wallet_id) AS wallets,
    coalesce(sum(amount_transferred), 0) AS amount,
    min(transfer_date)::DATE AS first_day, max(transfer_date)::DATE AS last_day
FROM cme_wallet JOIN (SELECT unnest({list(KNOWN_COMMENTS)}) AS known_comment)
    ON lower(regexp_replace(comments, '[^A-Za-z0-9]', '', 'g')) = regexp_replace(lower(known_comment), '[ -]', '', 'g')
WHERE comments <> known_comment GROUP BY ALL"""
