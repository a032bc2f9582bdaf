"""Restate the reconciliation for days affected by rows that arrived after the daily run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import day_literal, moment, within_days
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import cached
from tallyhouse.plans.scans import scanned_once
from tallyhouse.reports.books import (
    CREDITED_NOTIFICATIONS_SQL,
    DATED_POSTINGS_SQL,
    RECONCILABLE_ENTRIES_SQL,
    Books,
    arrived_on_time,
    filter_reconcilable_entries,
)
from tallyhouse.reports.three_way import (
    PAIRING_SQL,
    RECON_BY_DAY_SQL,
    HotKeys,
    find_recon_hot_keys,
    reconcile,
)
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.tables import DailyTable, Table


def find_days_with_late_rows(
    books: Books, loaded_since: datetime = datetime.min
) -> list[date]:
    """Return the sorted days that have late-arriving rows. At most one row per day is collected to the driver."""
    late_books = books.where(
        ~arrived_on_time() & (col("loaded_at") >= moment(loaded_since))
    )
    days = union_by_name(
        *(
            df.select("recon_date")
            for df in (
                filter_reconcilable_entries(late_books.entries),
                late_books.credits,
                late_books.postings,
            )
        )
    )
    return sorted(row.recon_date for row in days.distinct().collect())


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, marked 'ADDED' or 'REMOVED', with the difference in `copies`."""
    weighted_rows = union_by_name(
        before.withColumn("weight", lit(-1)), after.withColumn("weight", lit(1))
    )
    net_changes = (
        weighted_rows.groupBy(*after.columns)
        .agg(F.sum("weight").alias("weight"))
        .where("weight <> 0")
    )
    return net_changes.selectExpr(
        "if(weight > 0, 'ADDED', 'REMOVED') AS change",
        "abs(weight) AS copies",
        *after.columns,
    )


def restate(
    books: Books,
    recon_table: DailyTable,
    changes_table: Table,
    loaded_since: datetime = datetime.min,
    hot_keys: HotKeys | None = None,
) -> None:
    """Recompute only days with late-arriving rows, write the diff to `changes_table`, then overwrite their partitions.

    Pass the time of the last restatement as `loaded_since` to skip days that have already been restated.
    """
    days = find_days_with_late_rows(books, loaded_since)
    day = col("recon_date")
    is_restated = (
        within_days(day, days[0], days[-1]) & day.isin(*map(day_literal, days))
        if days
        else lit(False)
    )
    with cached(
        reconcile(books.where(is_restated), hot_keys=hot_keys)
    ) as restated_rows:
        changes_table.replace(
            diff_rows(recon_table.read().where(is_restated), restated_rows)
        )
        recon_table.replace_days(restated_rows)


def recon_late_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each day's reconciliation from on-time rows, restate days with late rows, and return the changed rows.

    This replay writes to separate tables. To restate a backfill in place, use the `recon_by_day` incremental load.
    """
    base_dir = f"{resolve_output_dir(spark, output_dir)}/restatement"
    recon_table = DailyTable(spark, f"{base_dir}/recon_by_day")
    changes_table = Table(spark, f"{base_dir}/recon_changes")
    books = Books.read(spark, data_dir)
    with scanned_once(
        replace(books, entries=filter_reconcilable_entries(books.entries)), "loaded_at"
    ) as books:
        hot_keys = find_recon_hot_keys(books)
        recon_table.replace_days(
            reconcile(books.where(arrived_on_time()), hot_keys=hot_keys),
            recon_table.days(),
        )
        restate(books, recon_table, changes_table, hot_keys=hot_keys)
    return changes_table.read()


_ON_TIME_FILTER_SQL = "AND loaded_at < recon_date + INTERVAL 30 HOUR"

RECON_LATE_RESTATEMENT_SQL = f"""
WITH first_version AS (
    WITH entries AS ({RECONCILABLE_ENTRIES_SQL} {_ON_TIME_FILTER_SQL}), credits AS ({CREDITED_NOTIFICATIONS_SQL} {_ON_TIME_FILTER_SQL}),
        postings AS ({DATED_POSTINGS_SQL} {_ON_TIME_FILTER_SQL}), {PAIRING_SQL}
    SELECT * FROM recon),
final_version AS ({RECON_BY_DAY_SQL})
SELECT 'ADDED' AS change, count(*) AS copies, * FROM (FROM final_version EXCEPT ALL FROM first_version) GROUP BY ALL
UNION ALL
SELECT 'REMOVED', count(*), * FROM (FROM first_version EXCEPT ALL FROM final_version) GROUP BY ALL"""
