"""Transfers and bank credits with no exact reference match. These are the input to every fallback matching rule."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    filter_not_null,
    read_bank,
    read_gateway,
)

ITEM_COLUMNS = ("reference", "client_id", "amount", "time")


class UnmatchedItems(NamedTuple):
    """Unmatched gateway and bank rows, including duplicates, with `reference`, `client_id`, `amount` and `time`.

    Transfers also have a `request_id`. `reference` is never null for transfers, but may be null for credits.
    """

    transfers: DataFrame
    credits: DataFrame


def summarise_references(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Aggregate credited notifications and bank credits into one row per `reference`.

    This is the only shuffle of the full feeds that matching needs, and map-side aggregation handles hot keys.
    """
    return (
        _union_transfers_and_credits(gateway, bank)
        .groupBy("reference")
        .agg(
            expr("bool_or(is_transfer) AS at_gateway"),
            expr("bool_or(NOT is_transfer) AS at_bank"),
            expr("date(min(time) FILTER (WHERE is_transfer)) AS transfer_day"),
            expr("max(amount) FILTER (WHERE is_transfer) AS amount"),
            # The set's size is bounded by the number of calendar days in the data.
            collect_set("value_date").alias("settled_days"),
        )
    )


def find_unmatched_items(
    gateway: DataFrame, bank: DataFrame, references: DataFrame | None = None
) -> UnmatchedItems:
    """Find and materialize the credited notifications and bank credits with no matching reference in the other feed.

    Pass an existing result of `summarise_references` as `references` to avoid recomputing it.
    """
    references = (
        summarise_references(gateway, bank) if references is None else references
    )
    unmatched_references = materialize(
        references.where("at_gateway <> at_bank").selectExpr(
            "reference", "true AS is_open"
        )
    )
    items = skew_join(
        _union_transfers_and_credits(gateway, bank).drop("value_date"),
        unmatched_references,
        ["reference"],
        "left",
    )
    unmatched = materialize(items.where("is_open OR reference IS NULL"))
    return UnmatchedItems(
        unmatched.where("is_transfer").select(*ITEM_COLUMNS, "request_id"),
        unmatched.where("NOT is_transfer").select(*ITEM_COLUMNS),
    )


def read_unmatched_items(spark: SparkSession, data_dir: str) -> UnmatchedItems:
    return find_unmatched_items(
        read_gateway(spark, data_dir), read_bank(spark, data_dir)
    )


def _union_transfers_and_credits(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    transfers = filter_not_null(credited(gateway), "transfer_unique_no").selectExpr(
        "transfer_unique_no",
        "client_id",
        "transfer_amt",
        "transfer_timestamp",
        "true",
        "request_id",
    )
    credits = bank_credits(bank).selectExpr(
        "rrn_num", "aggent_id", "amount", "transaction_date", "false", "value_date"
    )
    return union_by_name(
        transfers.toDF(*ITEM_COLUMNS, "is_transfer", "request_id"),
        credits.toDF(*ITEM_COLUMNS, "is_transfer", "value_date"),
    )


UNMATCHED_ITEMS_SQL = """
credited AS (SELECT * FROM ec_notify_request WHERE status = 'CREDITED' AND transfer_unique_no IS NOT NULL),
bank_credits AS (SELECT * FROM ra_bank_statement WHERE drcr_flag = 'C'),
open_transfers AS (SELECT * FROM credited ANTI JOIN bank_credits ON transfer_unique_no = rrn_num),
open_credits AS (SELECT * FROM bank_credits ANTI JOIN credited ON transfer_unique_no = rrn_num)"""
