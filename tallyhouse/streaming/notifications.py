"""Streaming jobs on gateway notifications: deduplication, hourly aggregates, and burst detection."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    session_window,
    window,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.times import as_utc_instant, hour_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import asof_join
from tallyhouse.sources.feeds import credited, filter_not_null
from tallyhouse.sources.tables import KeyedTable, Table
from tallyhouse.streaming.jobs import (
    LiveTable,
    arrived_within,
    format_duration,
    read_latest_state,
    start,
    with_event_time,
)

LATENESS = timedelta(hours=24)
BURST_GAP = timedelta(minutes=5)
MIN_BURST_TRANSFERS = 3


def deduplicate_notifications(gateway: DataFrame) -> DataFrame:
    """In update mode, emit each distinct notification once, with `first_loaded_at`, in the first batch containing it.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, not the earliest. A retry must be dropped however
    late it arrives, so there is no watermark and the state keeps one entry per notification.
    """
    notifications = (
        gateway.withColumn("batch_time", current_timestamp())
        .groupBy(*gateway.drop("loaded_at").columns)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    return notifications.where("is_new").drop("is_new")


def start_dedup(
    gateway: DataFrame, output_dir: str, every: timedelta | None = None
) -> LiveTable:
    """Append gateway notifications to a deduplicated table as they arrive, dropping retries and repeated loads."""
    deduplicated = deduplicate_notifications(gateway)
    table = Table(
        gateway.sparkSession, f"{output_dir}/clean_notifications", deduplicated.schema
    )
    return start(deduplicated, "update", table, table.append, every)


def start_hourly_figures(
    gateway: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> LiveTable:
    """Maintain the count and the total, minimum and maximum amount of credited transfers per clock hour and type.

    Rows loaded more than `lateness` after their transfer are excluded and written to a side table.
    """
    spark = gateway.sparkSession
    credits = filter_not_null(
        credited(gateway), "transfer_type", "transfer_amt", "transfer_timestamp"
    )
    hourly_stats = (
        with_event_time(credits, "transfer_timestamp", lateness)
        .groupBy(
            window("event_time", "1 hour"),
            hour_of("transfer_timestamp").alias("hour_start"),
            "transfer_type",
        )
        .agg(
            count("*").alias("notifications"),
            total("transfer_amt").alias("amount"),
            F.max("transfer_amt").alias("max_amount"),
            F.min("transfer_amt").alias("min_amount"),
        )
        .drop("window")
    )
    hourly_table = KeyedTable(
        spark,
        f"{output_dir}/hourly_figures",
        ["hour_start", "transfer_type"],
        hourly_stats.schema,
    )
    late_credits = credits.where(~arrived_within("transfer_timestamp", lateness))
    late_table = Table(spark, f"{output_dir}/late_notifications", late_credits.schema)
    late_job = start(late_credits, "append", late_table, late_table.append, every)
    return LiveTable(
        hourly_table,
        start(hourly_stats, "update", hourly_table, hourly_table.upsert, every).queries
        + late_job.queries,
    )


def start_bursts(
    gateway: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    gap: timedelta = BURST_GAP,
    min_transfers: int = MIN_BURST_TRANSFERS,
    lateness: timedelta = LATENESS,
) -> LiveTable:
    """Detect bursts of a retailer's distinct transfers at most `gap` apart, such as a payment split to evade a limit.

    A late transfer can extend a burst or merge two, so each burst is written once, after the watermark has passed it.
    Deduplication uses an aggregation, which unlike `dropDuplicates` combines duplicates before the shuffle.

    Closing the job flushes the open bursts in their current state. After a restart, each burst replaces the flushed
    bursts that it extends or merges.
    """
    transfer_columns = [
        "client_id",
        "transfer_unique_no",
        "transfer_timestamp",
        "transfer_amt",
    ]
    bursts = (
        with_event_time(
            filter_not_null(credited(gateway), *transfer_columns),
            "transfer_timestamp",
            lateness,
        )
        .groupBy(*transfer_columns, "event_time")
        .count()
        .groupBy("client_id", session_window("event_time", format_duration(gap)))
        .agg(
            F.min("transfer_timestamp").alias("burst_start"),
            F.max("transfer_timestamp").alias("burst_end"),
            count("*").alias("transfers"),
            total("transfer_amt").alias("amount"),
        )
        .where(col("transfers") >= min_transfers)
        .drop("session_window")
    )
    table = KeyedTable(
        gateway.sparkSession,
        f"{output_dir}/bursts",
        ["client_id", "burst_start"],
        bursts.schema,
    )
    released = Table(table.spark, f"{table.path}_released")
    job = start(
        bursts,
        "append",
        table,
        partial(_write_bursts, table, released),
        every,
        emits_on_watermark=True,
    )
    return job._replace(
        release=partial(_release_bursts, table, released, gap, min_transfers)
    )


def _write_bursts(
    table: KeyedTable, released: Table, bursts: DataFrame, label: str
) -> None:
    """Upsert `bursts`, replacing any bursts flushed by the last close that start within them."""
    superseded = None
    if released.exists():
        bursts = materialize(bursts)
        released_bursts = asof_join(
            released.read().select(*table.key),
            bursts,
            ["client_id"],
            "burst_start",
            "burst_end",
        )
        superseded = released_bursts.where("burst_start <= burst_end")
    table.upsert(bursts, label, instead_of=superseded)


def _release_bursts(
    table: KeyedTable, released: Table, gap: timedelta, min_transfers: int
) -> None:
    """Flush the open bursts in the state store, merged with the buffered transfers, which all come after them."""
    sessions = read_latest_state(
        table, 0, "key.client_id", "value.min", "value.max", "value.count", "value.sum"
    )
    if sessions is None:
        return
    time_exprs = (f"key.transfer_timestamp AS {bound}" for bound in ("min", "max"))
    transfers = read_latest_state(
        table, 1, "key.client_id", *time_exprs, "1L AS count", "key.transfer_amt AS sum"
    )
    bursts = materialize(
        union_by_name(sessions, transfers)
        .groupBy(
            "client_id", session_window(as_utc_instant("max"), format_duration(gap))
        )
        .agg(
            F.min("min").alias("burst_start"),
            F.max("max").alias("burst_end"),
            F.sum("count").alias("transfers"),
            total("sum").alias("amount"),
        )
        .where(col("transfers") >= min_transfers)
        .drop("session_window")
    )
    # Both the new and the earlier bursts must be recorded as released until the upsert has replaced the earlier ones.
    released.append(bursts, "closing")
    _write_bursts(table, released, bursts, "closing")
    released.replace(bursts)
