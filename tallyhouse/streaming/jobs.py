"""Shared utilities for streaming jobs: query startup, exactly-once writes, and event-time handling."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import HOUR, as_utc_instant
from tallyhouse.operators.reuse import materialize
from tallyhouse.session import session_settings
from tallyhouse.sources.folders import is_on_local_disk, glob_paths, scratch_scope
from tallyhouse.sources.tables import Table

# How far out of `loaded_at` order files may arrive before a watermark drops valid rows.
ARRIVAL_SLACK = HOUR

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
# Applied to each query unless already set on the session.
_DEFAULTS = {
    # Keep state off-heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's sessions within each partition before they are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per file with no gain in safety.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class LiveTable(NamedTuple):
    """An output table and the streaming queries that update it and its side tables.

    A job that buffers rows until later data finalizes them provides a `release` callback to flush them after it stops.
    """

    table: Table
    queries: tuple[StreamingQuery, ...]
    release: Callable[[], object] | None = None

    def close(self) -> Table:
        """Process all available data, stop, and flush buffered rows. The job can be restarted afterwards."""
        self.catch_up()
        self.stop()
        if self.release:
            self.release()
        return self.table

    def catch_up(self) -> Table:
        """Block until all available data has been processed. The queries keep running."""
        for query in self.queries:
            query.processAllAvailable()
        return self.table

    def wait(self) -> Table:
        """Block until the queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.table

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    stream_df: DataFrame,
    output_mode: str,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: timedelta | None = None,
    emits_on_watermark: bool = False,
) -> LiveTable:
    """Start a query that writes each micro-batch exactly once, or resume it from the checkpoint next to `table`.

    `write_batch(batch_df, label)` must write `table` last, using that label. The query runs every `trigger_interval`;
    without one it processes all available data and terminates. No-data micro-batches run when the watermark advances
    only if `emits_on_watermark` is set; otherwise expired state is evicted with the next batch of data.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if table.label() == label:
            # The rows are already written, but the batch must still be computed for its state to be committed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful queries, but it is safe to use on a batch's output.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope():
            write_batch(batch_df, label)

    settings = _get_unset_defaults(table)
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        emits_on_watermark
    ).lower()
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": format_duration(trigger_interval)}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(spark, settings):
        return LiveTable(
            table,
            (writer.option("checkpointLocation", f"{table.path}_checkpoint").start(),),
        )


def read_latest_state(table: Table, operator_id: int, *exprs: str) -> DataFrame | None:
    """Evaluate `exprs` on the `key` and `value` of an operator's state, or return None if no batch has committed.

    Operator IDs are counted from the end of the query.
    """
    checkpoint_path = f"{table.path}_checkpoint"
    if not glob_paths(table.spark, f"{checkpoint_path}/commits/[0-9]*"):
        return None
    with session_settings(table.spark, _get_unset_defaults(table)):
        state = (
            table.spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint_path)
        )
        return materialize(state.selectExpr(*exprs))


def _get_unset_defaults(table: Table) -> dict[str, str]:
    defaults = _DEFAULTS | (
        _LOCAL_DISK_DEFAULTS if is_on_local_disk(table.spark, table.path) else {}
    )
    return {
        name: value
        for name, value in defaults.items()
        if table.spark.conf.get(name, None) is None
    }


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def arrived_within(time_column: str, lateness: timedelta) -> Column:
    """Return whether a row was loaded at most `lateness` after its event time. This is independent of batching."""
    return col("loaded_at") <= col(time_column) + lit(lateness)


def with_event_time(df: DataFrame, time_column: str, lateness: timedelta) -> DataFrame:
    """Keep the rows that arrived within `lateness`, and add an `event_time` whose watermark drops none of them.

    With a plain watermark, one future-dated row would make every valid row after it look late. Spark uses the minimum
    of a query's watermarks, so a second branch that emits no rows caps it with a watermark on `loaded_at`.
    """

    def with_watermark(source_df: DataFrame, column: str) -> DataFrame:
        events = source_df.withColumn("event_time", as_utc_instant(column))
        return events.withWatermark(
            "event_time", format_duration(lateness + ARRIVAL_SLACK)
        )

    arrival_watermark_df = with_watermark(df, "loaded_at").where(
        "event_time IS NULL AND loaded_at IS NOT NULL"
    )
    return with_watermark(
        df.where(arrived_within(time_column, lateness)), time_column
    ).unionByName(arrival_watermark_df)
