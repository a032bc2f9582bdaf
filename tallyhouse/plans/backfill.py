"""Backfill the three-way reconciliation for a date range in one job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import within_days
from tallyhouse.reports.books import Books
from tallyhouse.reports.three_way import RECON_SQL, reconcile
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.tables import DailyTable

RECON_BY_DAY_TABLE = "recon_by_day"


def recon_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile a date range (all dates by default), producing the same results as the individual daily runs.

    Partitions in the range are overwritten, or cleared if they have no new rows. Partitions outside the range
    are unchanged. Returns the full table.
    """
    table = DailyTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{RECON_BY_DAY_TABLE}"
    )
    books = Books.read(spark, data_dir).where(
        within_days(col("recon_date"), first_day, last_day)
    )
    existing_days_in_range = [
        day for day in table.days() if (first_day or day) <= day <= (last_day or day)
    ]
    with scratch_scope():
        table.replace_days(reconcile(books), existing_days_in_range)
    return table.read()


RECON_BACKFILL_SQL = f"WITH {RECON_SQL} SELECT * FROM recon"
