"""History tables for the four daily reports, partitioned by day."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.config import (
    BUSINESS_DATE,
    DEFAULT_SETTINGS,
    KNOWN_COMMENTS,
    ReportSettings,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.times import day_literal, within_days
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import cached, run_concurrently
from tallyhouse.plans.daily_run import REPORT_TOTAL_COLUMNS, REPORT_TOTALS_SQL, DailyRun
from tallyhouse.plans.scans import scanned_once
from tallyhouse.reports.books import Books, get_dated_logs
from tallyhouse.reports.limits import LIMIT_TABLE, build_limit_report
from tallyhouse.reports.summary import SUMMARY_TABLE, build_statement_summary
from tallyhouse.reports.three_way import RECON_TABLE, reconcile
from tallyhouse.reports.tracker import TRACKER_TABLE, build_control_tracker
from tallyhouse.sources.feeds import filter_entries_by_comment, read_statement_lines
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.statement_files import (
    filter_lines_by_date_range,
    get_statement_source,
)
from tallyhouse.sources.tables import DailyTable
from tallyhouse.statements.history import append_statements
from tallyhouse.statements.ingest import LOG_TABLE


def get_history_tables(spark: SparkSession, base_dir: str) -> dict[str, DailyTable]:
    return {
        name: DailyTable(spark, f"{base_dir}/{name}_history")
        for name in REPORT_TOTAL_COLUMNS
    }


def archive_run(job: DailyRun) -> None:
    """Archive a completed run's four reports and all statement records to date in history tables under its output.

    Archiving a rerun overwrites that day's report partitions. Any statement files up to and including that day
    that are missing from the history are appended, so late-arriving files are picked up by the next run.
    """
    for name, history_table in get_history_tables(job.spark, job.output_dir).items():
        day = job.business_date(name)
        history_table.replace_days(
            job.tables[name].read().withColumn("recon_date", lit(day)), [day]
        )
    source = get_statement_source(job.spark, job.data_dir, job.statement_dir)
    day = job.business_date(LOG_TABLE)
    append_statements(
        source, job.output_dir, date_format=job.settings.date_format, last_file_day=day
    )


def append_reports(
    books: Books,
    lines: DataFrame,
    history_tables: Mapping[str, DailyTable],
    first_day: date | None = None,
    last_day: date | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Append each history table's missing days in a date range. Existing partitions are not recomputed or rewritten."""
    existing_days = {
        name: set(history_table.days())
        for name, history_table in history_tables.items()
    }
    report_builders = {
        RECON_TABLE: lambda new_books, _: reconcile(new_books),
        SUMMARY_TABLE: lambda _, log: build_statement_summary(
            log, settings.debits_per_day
        ),
        LIMIT_TABLE: lambda new_books, _: build_limit_report(
            new_books.credits, settings.bank_label
        ),
        TRACKER_TABLE: lambda new_books, log: build_control_tracker(
            new_books.entries, new_books.credits, log, settings.complete_days_only
        ),
    }

    def is_missing_from_any(*table_names: str) -> Column:
        day = col("recon_date")
        common_days = set.intersection(*(existing_days[name] for name in table_names))
        return within_days(day, first_day, last_day) & ~day.isin(
            *map(day_literal, common_days)
        )

    def append_report(table_name: str, logs: DataFrame) -> None:
        is_missing = is_missing_from_any(table_name)
        history_tables[table_name].replace_days(
            report_builders[table_name](books.where(is_missing), logs.where(is_missing))
        )

    logs = get_dated_logs(
        filter_lines_by_date_range(lines, first_day, last_day), settings
    )
    logs = logs.where(is_missing_from_any(SUMMARY_TABLE, TRACKER_TABLE))
    with cached(
        logs.select("recon_date", "txns_id", "drcr_flag", "transaction_date", "amount")
    ) as logs:
        # The count also materializes the caches, so concurrent reports do not compute the same partitions.
        pending_books = books.where(
            is_missing_from_any(*history_tables.keys() - {SUMMARY_TABLE})
        )
        pending_count = union_by_name(
            *(
                df.select("recon_date")
                for df in (
                    pending_books.entries,
                    pending_books.credits,
                    pending_books.postings,
                    logs,
                )
            )
        ).count()
        # Write history tables with no partitions even when nothing is pending, so they can be read as empty tables.
        tables_to_write = [
            name for name in history_tables if pending_count or not existing_days[name]
        ]
        run_concurrently(
            lines.sparkSession,
            [partial(append_report, name, logs) for name in tables_to_write],
        )


def report_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUSINESS_DATE,
) -> DataFrame:
    """Append the four daily reports to history tables, and return the row count and control total per table and day.

    The first load covers days before `cutoff` and the second covers the rest. The second is then replayed as a no-op.
    """
    history_tables = get_history_tables(spark, resolve_output_dir(spark, output_dir))
    books = Books.read(spark, data_dir)
    lines = read_statement_lines(spark, data_dir)
    with scanned_once(
        replace(
            books, entries=filter_entries_by_comment(books.entries, *KNOWN_COMMENTS)
        )
    ) as books:
        append_reports(
            books, lines, history_tables, last_day=cutoff - timedelta(days=1)
        )
        for _ in range(2):
            append_reports(books, lines, history_tables, first_day=cutoff)

    history_amounts = union_by_name(
        *(
            history_tables[name]
            .read()
            .selectExpr(f"'{name}' AS table_name", "recon_date", f"{column} AS amount")
            for name, column in REPORT_TOTAL_COLUMNS.items()
        )
    )
    return history_amounts.groupBy("table_name", "recon_date").agg(
        count("*").alias("row_count"), total("amount").alias("amount_total")
    )


REPORT_HISTORY_TOTALS_SQL = REPORT_TOTALS_SQL
