"""The register of reconciliation breaks between gateway and bank, with their open and close dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.breaks.balances import (
    BALANCES_SQL,
    compute_daily_balances,
    get_balance_movements,
)
from tallyhouse.config import BUSINESS_DATE
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.times import day_literal, moment
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import read_bank, read_gateway
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.tables import KeyedTable, Table

_MERGE_KEYS = ["reference", "opened_on"]
_JOURNAL_KEYS = ["reference", "day", "loaded_at"]
_JOURNAL_SCHEMA = (
    f"reference string, day date, loaded_at timestamp_ntz, amount {TOTAL_TYPE}"
)


def find_breaks(movements: DataFrame) -> DataFrame:
    """Return one row per period of consecutive days in which a reference has a nonzero balance."""
    return (
        compute_daily_balances(movements)
        .groupBy(*_MERGE_KEYS)
        .agg(
            expr("max(day) FILTER (WHERE balance = 0) AS closed_on"),
            expr("min_by(balance, day) AS opening_balance"),
            expr("max_by(balance, day) FILTER (WHERE balance <> 0) AS last_balance"),
        )
    )


def merge_movements(movements: DataFrame, folder: str) -> KeyedTable:
    """Merge a batch from `get_balance_movements` into the register in `folder`: insert, update, close and delete breaks.

    A separate journal table tracks merged amounts by reference, day and `loaded_at`. Only references whose batch
    amounts differ from the journal are recomputed. Batches may therefore overlap, be replayed, arrive out of order
    and contain rows of any date, as long as rows with the same `loaded_at` are in the same batch.
    """
    register = KeyedTable(movements.sparkSession, f"{folder}/open_items", _MERGE_KEYS)
    journal = Table(register.spark, f"{register.path}_journal", _JOURNAL_SCHEMA)
    processed = journal.read().where(
        col("loaded_at")
        >= moment(movements.agg(F.min("loaded_at")).first()[0] or date.max)
    )
    combined = union_by_name(
        movements.withColumn("is_sent", lit(True)),
        processed.withColumn("amount", -col("amount")),
    )
    differences = combined.groupBy(*_JOURNAL_KEYS).agg(
        total("amount").alias("amount"), F.max("is_sent").alias("is_sent")
    )
    with scratch_scope():
        changes = materialize(
            differences.where("is_sent AND amount <> 0").drop("is_sent")
        )
        if register.exists() and changes.isEmpty():
            return register
        affected_keys = changes.select("reference").distinct()
        label = str(int(journal.label() or 0) + 1)
        rebuilt = materialize(
            find_breaks(
                union_by_name(
                    skew_join(journal.read(), affected_keys, ["reference"], "semi"),
                    changes,
                )
            )
        )
        # Write the journal last, so a batch that fails between the two writes is reprocessed on retry.
        register.upsert(
            rebuilt,
            label,
            instead_of=register.read(keys=affected_keys) if register.exists() else None,
        )
        journal.append(changes, label)
    return register


def open_items_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUSINESS_DATE,
) -> DataFrame:
    """Carry unmatched gateway and bank amounts forward in a register of breaks, closing each when it clears.

    Days before `cutoff` form the initial load. The rest are merged twice to exercise idempotency.
    """
    folder = resolve_output_dir(spark, output_dir)
    movements = get_balance_movements(
        read_gateway(spark, data_dir), read_bank(spark, data_dir)
    )
    is_before_cutoff = col("day") < day_literal(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        register = merge_movements(movements.where(batch_filter), folder)
    return register.read()


OPEN_ITEMS_SQL = f"""
WITH {BALANCES_SQL},
openings AS (
    SELECT reference, day AS opened_on, balance AS opening_balance,
        (SELECT min(day) FROM balances z WHERE z.reference = b.reference AND z.day > b.day AND z.balance = 0)
            AS closed_on
    FROM balances b WHERE balance <> 0 AND balance = amount)
SELECT o.reference, opened_on, closed_on, opening_balance, arg_max(balance, day) AS last_balance
FROM openings o JOIN balances b ON b.reference = o.reference AND day < coalesce(closed_on, 'infinity'::DATE)
GROUP BY ALL"""
