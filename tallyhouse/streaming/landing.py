"""Start any streaming job on a landing directory.

The directory has one subdirectory of incoming Parquet files per feed, named after its table, and `statements/` with
the bank's tree of CSV files. Wallet owners are read from `client_details.parquet` in the landing directory.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import (
    BANK,
    CLIENTS,
    GATEWAY,
    LEDGER,
    read_clients,
    stream_feed,
)
from tallyhouse.sources.statement_files import stream_statement_files
from tallyhouse.streaming.alerts import start_alerts
from tallyhouse.streaming.confirmations import start_confirmations
from tallyhouse.streaming.jobs import LiveTable
from tallyhouse.streaming.live_reports import start_recon_state, start_tracker
from tallyhouse.streaming.notifications import (
    start_bursts,
    start_dedup,
    start_hourly_figures,
)
from tallyhouse.streaming.statements import start_statement_log

STATEMENT_FILES = "statements"

StreamName = Literal[
    "statement_log",
    "dedup",
    "hourly_figures",
    "bursts",
    "confirmations",
    "alerts",
    "tracker",
    "recon_state",
]
_JOBS_AND_INPUTS = {
    "statement_log": (start_statement_log, STATEMENT_FILES),
    "dedup": (start_dedup, GATEWAY),
    "hourly_figures": (start_hourly_figures, GATEWAY),
    "bursts": (start_bursts, GATEWAY),
    "confirmations": (start_confirmations, GATEWAY, LEDGER, CLIENTS),
    "alerts": (start_alerts, GATEWAY, BANK),
    "tracker": (start_tracker, LEDGER, GATEWAY, STATEMENT_FILES),
    "recon_state": (start_recon_state, GATEWAY, BANK),
}


def start_stream(
    spark: SparkSession,
    name: StreamName,
    landing_dir: str,
    output_dir: str,
    every: timedelta | None = None,
    max_batch_bytes: int | None = None,
) -> LiveTable:
    """Start or resume a job. `max_batch_bytes` limits how much a micro-batch reads per feed, oldest file first."""
    options = (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": str(max_batch_bytes)}
    )

    def read_source(feed: str) -> DataFrame:
        if feed == CLIENTS:
            return read_clients(spark, landing_dir)
        if feed == STATEMENT_FILES:
            return stream_statement_files(spark, f"{landing_dir}/{feed}", **options)
        return stream_feed(spark, f"{landing_dir}/{feed}", feed, **options)

    start_job, *feeds = _JOBS_AND_INPUTS[name]
    return start_job(*map(read_source, feeds), output_dir, every)
