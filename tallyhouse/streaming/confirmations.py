"""Confirm wallet recharges against gateway credits with a stream-stream join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from tallyhouse.config import RECHARGE
from tallyhouse.functions.times import SECOND, to_ticks
from tallyhouse.operators.joins import skew_join
from tallyhouse.registers.wallet_owners import get_current_owners
from tallyhouse.sources.feeds import (
    credited,
    filter_entries_by_comment,
    filter_not_null,
)
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.jobs import LiveTable, format_duration, start, with_event_time

LATENESS = timedelta(hours=48)
MAX_DELAY = timedelta(minutes=60)

_CREDIT_COLUMNS = (
    "request_id",
    "transfer_unique_no",
    "transfer_amt",
    "transfer_timestamp",
)
_RECHARGE_COLUMNS = (
    "unique_identification_no",
    "retailer_wallet_id",
    "amount_transferred",
    "transfer_date",
)
_NUM_SALT_BUCKETS = 64
# A credit is stored once per time bucket that its delay window overlaps, so wider buckets mean less state.
_DELAYS_PER_SLOT = 4


def _deduplicate_with_salt(
    df: DataFrame, columns: tuple[str, ...], lateness: timedelta
) -> DataFrame:
    """Drop late rows and rows with nulls in `columns`, and keep at most `_NUM_SALT_BUCKETS` copies of each other row.

    Streaming deduplication happens only after the shuffle, so without the salt all copies would go to one task.
    """
    events = with_event_time(
        filter_not_null(df, *columns), columns[-1], lateness
    ).select(*columns, "event_time")
    return (
        events.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
    )


def join_credits_to_recharges(
    gateway: DataFrame,
    ledger: DataFrame,
    max_delay: timedelta = MAX_DELAY,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Join distinct credits to distinct recharges with the same request and amount, booked up to `max_delay` later.

    The event-time range lets Spark evict state behind the watermark on both sides. The time bucket in the join key
    spreads a hot request across tasks, and avoids comparing a row with all of that request's state.
    """
    bucket_width = max(max_delay * _DELAYS_PER_SLOT, SECOND)
    credits = _deduplicate_with_salt(
        credited(gateway), _CREDIT_COLUMNS, lateness
    ).withColumnRenamed("event_time", "credited_at")
    credits = (
        credits.withColumn("latest", col("transfer_timestamp") + lit(max_delay))
        .withColumn(
            "credit_slot",
            explode(
                sequence(
                    to_ticks("transfer_timestamp", bucket_width),
                    to_ticks("latest", bucket_width),
                )
            ),
        )
        .drop("latest")
    )
    recharges = _deduplicate_with_salt(
        filter_entries_by_comment(ledger, RECHARGE), _RECHARGE_COLUMNS, lateness
    )
    recharges = recharges.withColumn(
        "recharge_slot", to_ticks("transfer_date", bucket_width)
    )
    join_condition = expr(
        f"""request_id = unique_identification_no AND transfer_amt = amount_transferred AND credit_slot = recharge_slot
        AND event_time >= credited_at AND event_time <= credited_at + INTERVAL {format_duration(max_delay)}"""
    )
    pairs = credits.join(recharges, join_condition).select(
        *_CREDIT_COLUMNS, "retailer_wallet_id", "transfer_date", "event_time"
    )
    return (
        pairs.dropDuplicates()
        .drop("event_time")
        .withColumnRenamed("transfer_amt", "amount")
    )


def start_confirmations(
    gateway: DataFrame,
    ledger: DataFrame,
    clients: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    max_delay: timedelta = MAX_DELAY,
    lateness: timedelta = LATENESS,
) -> LiveTable:
    """Append each confirmed pair to a table, enriched with the wallet's current owner from the static `clients`."""
    owners = get_current_owners(clients)

    def with_owner(df: DataFrame) -> DataFrame:
        return skew_join(df, owners, ["retailer_wallet_id"], "left").select(
            *df.columns, "retailer_id"
        )

    pairs = join_credits_to_recharges(gateway, ledger, max_delay, lateness)
    table = Table(
        gateway.sparkSession,
        f"{output_dir}/confirmed_recharges",
        with_owner(pairs).schema,
    )
    return start(
        pairs,
        "append",
        table,
        lambda batch_df, label: table.append(with_owner(batch_df), label),
        every,
    )
