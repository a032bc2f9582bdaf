"""Wallet ownership history, modelled as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.config import BUSINESS_DATE
from tallyhouse.functions.times import HOUR, moment, to_ticks
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.running import with_next, with_previous
from tallyhouse.sources.feeds import filter_not_null, read_clients
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.tables import Table

_WALLET_KEYS = ["ret_wallet_id"]
MONTH_START = BUSINESS_DATE.replace(day=1)


def deduplicate_assignments(clients: DataFrame) -> DataFrame:
    """Keep one owner per wallet and `updated_at`, choosing the highest `retailer_id`. Incomplete rows are dropped."""
    valid_rows = filter_not_null(clients, *_WALLET_KEYS, "retailer_id", "updated_at")
    return valid_rows.groupBy(*_WALLET_KEYS, "updated_at").agg(
        F.max("retailer_id").alias("retailer_id")
    )


def get_current_owners(clients: DataFrame) -> DataFrame:
    """Return each wallet's latest owner as (`retailer_wallet_id`, `retailer_id`). Null `updated_at` sorts as oldest."""
    latest_owner = F.max(struct("updated_at", "retailer_id"))["retailer_id"].alias(
        "retailer_id"
    )
    wallet_id = col("ret_wallet_id").alias("retailer_wallet_id")
    return (
        filter_not_null(clients, *_WALLET_KEYS, "retailer_id")
        .groupBy(wallet_id)
        .agg(latest_owner)
    )


def build_ownership_periods(clients: DataFrame) -> DataFrame:
    """Collapse a wallet's consecutive assignments to the same retailer into one period. `valid_to` is exclusive."""
    window_args = _WALLET_KEYS, ["valid_from"], to_ticks("valid_from", HOUR)
    assignments = deduplicate_assignments(clients).withColumnRenamed(
        "updated_at", "valid_from"
    )
    changes = (
        with_previous(assignments, *window_args, "retailer_id", "former")
        .where("NOT former <=> retailer_id")
        .drop("former")
    )
    return with_next(changes, *window_args, "valid_from", "valid_to").selectExpr(
        "*", "valid_to IS NULL AS is_current"
    )


def merge_owners(clients: DataFrame, folder: str) -> Table:
    """Rebuild the ownership history in `folder` for the wallets in a batch, leaving other wallets unchanged.

    All assignments are also stored in a separate table so that late-arriving rows can split or merge earlier
    periods, which would not be possible from the periods alone.
    """
    history = Table(clients.sparkSession, f"{folder}/wallet_owners")
    assignments = Table(clients.sparkSession, f"{history.path}_assignments")
    assignments.append_missing(deduplicate_assignments(clients))
    if history.exists():
        affected_keys = clients.select(*_WALLET_KEYS).distinct()
        rebuilt = build_ownership_periods(
            skew_join(assignments.read(), affected_keys, _WALLET_KEYS, "semi")
        )
        history.replace(
            rebuilt.unionByName(
                skew_join(history.read(), affected_keys, _WALLET_KEYS, "anti")
            )
        )
    else:
        history.replace(build_ownership_periods(assignments.read()))
    return history


def wallet_owner_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MONTH_START,
) -> DataFrame:
    """Build an SCD Type 2 history from wallet-to-retailer assignments, with one owner per wallet at any time.

    Rows updated before `cutoff` form the initial load. The rest are merged incrementally.
    """
    clients = read_clients(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    is_before_cutoff = col("updated_at") < moment(cutoff)
    merge_owners(clients.where(is_before_cutoff), folder)
    return merge_owners(clients.where(~is_before_cutoff), folder).read()


ASSIGNMENTS_SQL = """
SELECT ret_wallet_id, updated_at, max(retailer_id) AS retailer_id FROM client_details
WHERE ret_wallet_id IS NOT NULL AND retailer_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL"""

CURRENT_OWNERS_SQL = """
SELECT ret_wallet_id AS retailer_wallet_id, retailer_id FROM client_details WHERE retailer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY ret_wallet_id ORDER BY updated_at DESC NULLS LAST, retailer_id DESC)"""

WALLET_OWNER_HISTORY_SQL = f"""
WITH changes AS (
    SELECT * FROM ({ASSIGNMENTS_SQL})
    QUALIFY retailer_id IS DISTINCT FROM lag(retailer_id) OVER (PARTITION BY ret_wallet_id ORDER BY updated_at))
SELECT ret_wallet_id, updated_at AS valid_from, retailer_id,
    lead(updated_at) OVER (PARTITION BY ret_wallet_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
FROM changes"""
