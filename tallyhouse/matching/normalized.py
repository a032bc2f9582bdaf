"""Match references that differ only in case, spacing, punctuation or leading zeros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ltrim, upper

from tallyhouse.functions.money import sum_or_null
from tallyhouse.functions.text import is_non_empty, strip_non_alphanumeric
from tallyhouse.matching.leftovers import (
    UNMATCHED_ITEMS_SQL,
    UnmatchedItems,
    read_unmatched_items,
)
from tallyhouse.operators.joins import skew_join, union_by_name


def normal_form(reference_col: str) -> Column:
    """Normalize a reference: keep only ASCII letters and digits, convert to upper case and strip leading zeros."""
    return ltrim(upper(strip_non_alphanumeric(reference_col)), lit("0"))


def _with_normalized_references(
    unmatched: UnmatchedItems,
) -> tuple[DataFrame, DataFrame]:
    transfers, credits = (
        df.select(
            normal_form("reference").alias("normal_form"),
            col("reference").alias(name),
            "amount",
        )
        for df, name in zip(unmatched, ("transfer_unique_no", "rrn_num"), strict=True)
    )
    return transfers.where(is_non_empty("normal_form")), credits.where(
        is_non_empty("normal_form")
    )


def _find_shared_normalized_references(
    transfers: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return one row per normalized reference found in both feeds. If `is_unique`, the row describes its only pair."""
    return (
        union_by_name(transfers, credits.withColumnRenamed("amount", "credited"))
        .groupBy("normal_form")
        .agg(
            expr(
                "min(transfer_unique_no) = max(transfer_unique_no) AND min(rrn_num) = max(rrn_num) AS is_unique"
            ),
            *(F.min(name).alias(name) for name in ("transfer_unique_no", "rrn_num")),
            F.max("amount").alias("gateway_amount"),
            sum_or_null("credited").alias("bank_amount"),
        )
        .dropna(subset=["transfer_unique_no", "rrn_num"])
    )


def find_unique_normalized_matches(unmatched: UnmatchedItems) -> DataFrame:
    """Return the `is_unique` pairs of `match_normalized`, using one aggregation instead of generating all pairs."""
    return _find_shared_normalized_references(
        *_with_normalized_references(unmatched)
    ).where("is_unique")


def match_normalized(unmatched: UnmatchedItems) -> DataFrame:
    """Pair unmatched gateway and bank references with the same normalized form. `is_unique` marks one-to-one pairs."""
    transfers, credits = _with_normalized_references(unmatched)
    shared_references = _find_shared_normalized_references(transfers, credits).select(
        "normal_form", "is_unique"
    )
    gateway = transfers.groupBy("normal_form", "transfer_unique_no").agg(
        F.max("amount").alias("gateway_amount")
    )
    bank = credits.groupBy("normal_form", "rrn_num").agg(
        sum_or_null("amount").alias("bank_amount")
    )
    pairs = skew_join(
        skew_join(gateway, shared_references, ["normal_form"]), bank, ["normal_form"]
    )
    return pairs.select(
        "transfer_unique_no",
        "rrn_num",
        "normal_form",
        "gateway_amount",
        "bank_amount",
        "is_unique",
    )


def normalized_reference_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched transfers and bank credits whose references differ only in formatting."""
    return match_normalized(read_unmatched_items(spark, data_dir))


NORMALIZED_REFERENCE_MATCHES_SQL = f"""
WITH {UNMATCHED_ITEMS_SQL}
SELECT transfer_unique_no, rrn_num, normal_form, gateway_amount, bank_amount,
    count(*) OVER (PARTITION BY normal_form) = 1 AS is_unique
FROM (SELECT transfer_unique_no, max(transfer_amt) AS gateway_amount,
          ltrim(upper(regexp_replace(transfer_unique_no, '[^A-Za-z0-9]', '', 'g')), '0') AS normal_form
      FROM open_transfers GROUP BY 1)
JOIN (SELECT rrn_num, sum(amount) AS bank_amount,
          ltrim(upper(regexp_replace(rrn_num, '[^A-Za-z0-9]', '', 'g')), '0') AS normal_form
      FROM open_credits GROUP BY 1) USING (normal_form)
WHERE normal_form <> ''"""
