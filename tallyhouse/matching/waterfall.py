"""Apply all matching rules in priority order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.matching.amount_time import match_by_amount_and_time
from tallyhouse.matching.bulk import find_bulk_matched_transfers
from tallyhouse.matching.fuzzy import best_fuzzy
from tallyhouse.matching.leftovers import (
    UnmatchedItems,
    find_unmatched_items,
    summarise_references,
)
from tallyhouse.matching.normalized import find_unique_normalized_matches
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import materialize, run_concurrently
from tallyhouse.sources.feeds import read_bank, read_gateway
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.tables import publish

WATERFALL_TABLE = "match_waterfall"
# Rules applied when there is no exact reference match, highest confidence first.
FALLBACK_RULES = ("NORMALIZED", "FUZZY", "BULK", "AMOUNT_TIME")
_TRANSFER_KEY = "transfer_unique_no"


def find_fallback_matches(unmatched: UnmatchedItems) -> DataFrame:
    """Return the matches from every fallback rule, with the `rule` name and any rule-specific columns.

    All rules run independently and concurrently on the same unmatched items.
    """
    rules = [
        partial(rule, unmatched) for rule in (best_fuzzy, match_by_amount_and_time)
    ]
    fuzzy, amount_time = run_concurrently(unmatched.transfers.sparkSession, rules)
    bulk = find_bulk_matched_transfers(unmatched).selectExpr(
        f"reference AS {_TRANSFER_KEY}"
    )
    matches = find_unique_normalized_matches(unmatched), fuzzy, bulk, amount_time
    return union_by_name(
        *(
            df.withColumn("rule", lit(rule))
            for rule, df in zip(FALLBACK_RULES, matches, strict=True)
        )
    )


def assign_rules(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Return one row per credited transfer, with its highest-priority matching rule or 'UNMATCHED'."""
    references = materialize(summarise_references(gateway, bank))
    transfers = references.where("at_gateway").withColumnRenamed(
        "reference", _TRANSFER_KEY
    )
    rules = lit(list(FALLBACK_RULES))
    first_rule = rules[F.min(array_position(rules, col("rule"))) - 1].alias("rule")
    fallback_matches = (
        find_fallback_matches(find_unmatched_items(gateway, bank, references))
        .groupBy(_TRANSFER_KEY)
        .agg(first_rule)
    )
    return transfers.join(fallback_matches, _TRANSFER_KEY, "left").selectExpr(
        _TRANSFER_KEY,
        "transfer_day",
        "amount",
        """CASE WHEN array_contains(settled_days, transfer_day) THEN 'SAME_DAY' WHEN at_bank THEN 'OTHER_DAY'
                ELSE coalesce(rule, 'UNMATCHED') END AS rule""",
    )


def match_waterfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all matching rules and publish the highest-priority rule that matches each credited transfer."""
    output_path = resolve_output_dir(spark, output_dir)
    with scratch_scope():
        return publish(
            assign_rules(read_gateway(spark, data_dir), read_bank(spark, data_dir)),
            output_path,
            WATERFALL_TABLE,
        )
