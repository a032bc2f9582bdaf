"""The current gateway status of every transfer."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.config import BUSINESS_DATE
from tallyhouse.functions.times import moment
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.sources.feeds import filter_not_null, read_gateway
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.tables import KeyedTable, Table

_MERGE_KEY = "transfer_unique_no"
_COLUMNS = (
    "request_id",
    "client_id",
    "transfer_type",
    "status",
    "transfer_amt",
    "transfer_timestamp",
    "loaded_at",
)
# Keep the latest notification. The other columns are tie-breakers that make the result independent of row order.
_PRECEDENCE_COLUMNS = (
    "loaded_at",
    "status",
    "transfer_amt",
    "request_id",
    "client_id",
    "transfer_type",
    "transfer_timestamp",
)


def merge_notifications(gateway: DataFrame, folder: str) -> KeyedTable:
    """Upsert a batch into the status table in `folder`. Rows with a null transfer number go to the rejects table.

    The merge uses only max and min, so batches may overlap, be replayed or arrive out of order.
    """
    statuses = KeyedTable(
        gateway.sparkSession, f"{folder}/gateway_status", [_MERGE_KEY]
    )
    rejects_table = Table(gateway.sparkSession, f"{statuses.path}_rejects")
    updates = filter_not_null(gateway, _MERGE_KEY).select(
        _MERGE_KEY, *_COLUMNS, col("loaded_at").alias("first_loaded_at")
    )
    latest_statuses = (
        statuses.with_stored(updates)
        .groupBy(_MERGE_KEY)
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(_MERGE_KEY, *(f"winner.{name}" for name in _COLUMNS), "first_loaded_at")
    )
    rejected_rows = gateway.where(col(_MERGE_KEY).isNull())
    run_concurrently(
        statuses.spark,
        [
            partial(statuses.upsert, latest_statuses),
            partial(rejects_table.append_missing, rejected_rows),
        ],
    )
    return statuses


def gateway_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUSINESS_DATE,
) -> DataFrame:
    """Maintain and return the table of each transfer's current gateway status.

    Notifications loaded before `cutoff` form the initial load. The rest are merged twice to exercise idempotency.
    """
    gateway = read_gateway(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    is_before_cutoff = col("loaded_at") < moment(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        statuses = merge_notifications(gateway.where(batch_filter), folder)
    return statuses.read()


CURRENT_GATEWAY_STATUS_SQL = f"""
SELECT transfer_unique_no, {", ".join(_COLUMNS)},
    min(loaded_at) OVER (PARTITION BY transfer_unique_no) AS first_loaded_at
FROM ec_notify_request WHERE transfer_unique_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transfer_unique_no ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _PRECEDENCE_COLUMNS)})"""
