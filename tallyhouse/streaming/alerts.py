"""Raise an alert when the bank has not reported a credited transfer in time.

Spark's state store keeps each reference's first notification and first bank credit indefinitely, as a credit may
precede its notification by any amount of time and a retry must never raise a second alert. Pending transfers are
kept in a separate small table, so that each batch can check their deadlines without scanning the whole state.

Each feed's clock is its latest `loaded_at`. A deadline expires when both clocks are past it, so a lagging feed
causes no false alerts. An idle feed, however, indicates an outage and must not block alerts: a running job waits
for it only for a grace period, and closing the job does not wait for it at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit

from tallyhouse.config import CREDIT, CREDITED
from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.times import moment
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import cached
from tallyhouse.sources.feeds import filter_not_null
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.jobs import LiveTable, start

SETTLEMENT_TIMEOUT = timedelta(hours=48)
IDLE_GRACE_PERIOD = timedelta(hours=6)
ALERT_SCHEMA = f"transfer_unique_no string, notified_at timestamp_ntz, deadline timestamp_ntz, amount {AMOUNT}"
_TRANSFER_KEY = "transfer_unique_no"
_CLOCK_COLUMNS = ("gateway_clock", "bank_clock")
_CLOSING = "_closing"


def _get_alert_tables(spark: SparkSession, output_dir: str) -> tuple[Table, Table]:
    return Table(spark, f"{output_dir}/waiting_transfers"), Table(
        spark, f"{output_dir}/unsettled_alerts", ALERT_SCHEMA
    )


def _aggregate_by_transfer(events: DataFrame, is_waiting_expr: str) -> DataFrame:
    return events.groupBy(_TRANSFER_KEY).agg(
        F.min("notice").alias("notice"),
        F.min("settled_at").alias("settled_at"),
        *(F.max(column).alias(column) for column in _CLOCK_COLUMNS),
        expr(is_waiting_expr).alias("is_waiting"),
    )


def _build_transfer_updates(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """In update mode, emit the state of each reference in the batch. `is_waiting` flags those first credited in it.

    Rows that credit no transfer are grouped under the null reference and only advance the feed clocks.
    """
    events = union_by_name(
        gateway.selectExpr(
            f"if(status = '{CREDITED}', {_TRANSFER_KEY}, NULL) AS {_TRANSFER_KEY}",
            "struct(loaded_at, transfer_amt IS NULL, -transfer_amt, transfer_amt) AS notice",
            "loaded_at AS gateway_clock",
        ),
        bank.selectExpr(
            f"if(drcr_flag = '{CREDIT}', rrn_num, NULL) AS {_TRANSFER_KEY}",
            "loaded_at AS settled_at",
            "loaded_at AS bank_clock",
        ),
    )
    events = events.withColumn("batch_time", current_timestamp())
    return _aggregate_by_transfer(
        events, "min(if(notice IS NULL, NULL, batch_time)) = max(batch_time)"
    )


def _min_clock(clocks: Sequence[datetime | None]) -> datetime:
    return min(clock or datetime.min for clock in clocks)


def _max_clock(clocks: Sequence[datetime | None]) -> datetime:
    return max(clock or datetime.min for clock in clocks)


def _get_feed_clocks(transfers: DataFrame) -> Row:
    return transfers.agg(
        *(F.max(column).alias(column) for column in _CLOCK_COLUMNS)
    ).first()


def _min_clock_with_idle_grace(
    waiting: Table, grace: timedelta, clocks: Row
) -> datetime:
    """Return the slower feed's clock. If it did not advance in this batch, cap its lag behind the faster at `grace`."""
    min_clock = _min_clock(clocks)
    max_clock = _max_clock(clocks)
    if max_clock - min_clock <= grace:
        return min_clock
    previous_min_clock = (
        _min_clock(_get_feed_clocks(waiting.read()))
        if waiting.exists()
        else datetime.min
    )
    return max_clock - grace if min_clock == previous_min_clock else min_clock


def _check_deadlines(
    waiting: Table,
    alerts: Table,
    patience: timedelta,
    now: Callable[[Row], datetime],
    news: DataFrame | None,
    label: str,
) -> None:
    """Move overdue transfers from `waiting` and `news` to `alerts`. `now` derives the cutoff from the feed clocks."""
    input_dfs = ([waiting.read()] if waiting.exists() else []) + (
        [] if news is None else [news]
    )
    with cached(
        _aggregate_by_transfer(union_by_name(*input_dfs), "bool_or(is_waiting)")
    ) as transfers:
        clocks = _get_feed_clocks(transfers)
        unsettled = (
            filter_not_null(transfers.where("is_waiting"), _TRANSFER_KEY)
            .withColumn("deadline", col("notice.loaded_at") + lit(patience))
            .where("(settled_at <= deadline) IS NOT TRUE")
        )
        is_overdue = col("deadline") < moment(now(clocks))
        overdue = unsettled.where(is_overdue).selectExpr(
            _TRANSFER_KEY,
            "notice.loaded_at AS notified_at",
            "deadline",
            "notice.transfer_amt AS amount",
        )
        alerts.append(overdue, label)
        clock_literals = (
            moment(clock).alias(column)
            for column, clock in clocks.asDict().items()
            if clock
        )
        clock_row = waiting.spark.range(0, 1, numPartitions=1).select(*clock_literals)
        waiting.replace(union_by_name(unsettled.where(~is_overdue), clock_row), label)


def start_alerts(
    gateway: DataFrame,
    bank: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    patience: timedelta = SETTLEMENT_TIMEOUT,
    grace: timedelta | None = IDLE_GRACE_PERIOD,
) -> LiveTable:
    """Append one alert for each transfer whose bank credit is not loaded within `patience` of its notification.

    With a trigger interval (`every`), also alert once one feed is `grace` past the deadline while the other is idle.
    """
    close = partial(close_alerts, gateway.sparkSession, output_dir, patience)
    waiting, alerts = _get_alert_tables(gateway.sparkSession, output_dir)
    if (alerts.label() or "").endswith(_CLOSING):
        # First complete any close that failed between its two writes.
        close()
    now = (
        _min_clock
        if every is None or grace is None
        else partial(_min_clock_with_idle_grace, waiting, grace)
    )
    write_batch = partial(_check_deadlines, waiting, alerts, patience, now)
    return LiveTable(
        alerts,
        start(
            _build_transfer_updates(gateway, bank),
            "update",
            waiting,
            write_batch,
            every,
        ).queries,
        close,
    )


def close_alerts(
    spark: SparkSession, output_dir: str, patience: timedelta = SETTLEMENT_TIMEOUT
) -> Table:
    """Check pending transfers against the faster feed's clock, and return the alert table.

    Call this while the job is stopped and has processed all available data, for instance at the end of the day.
    """
    waiting, alerts = _get_alert_tables(spark, output_dir)
    if waiting.exists() and not waiting.label().endswith(_CLOSING):
        _check_deadlines(
            waiting, alerts, patience, _max_clock, None, waiting.label() + _CLOSING
        )
    return alerts
