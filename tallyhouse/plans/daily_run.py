"""Daily batch job: load the previous day's statement and overwrite the four report tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.config import BUSINESS_DATE, DEFAULT_SETTINGS, ReportSettings
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.reports.books import Books, get_dated_log
from tallyhouse.reports.limits import LIMIT_BY_DAY_SQL, LIMIT_TABLE, build_limit_report
from tallyhouse.reports.summary import (
    SUMMARY_BY_DAY_SQL,
    SUMMARY_TABLE,
    build_statement_summary,
)
from tallyhouse.reports.three_way import RECON_BY_DAY_SQL, RECON_TABLE, reconcile
from tallyhouse.reports.tracker import (
    BANK_LEDGER_DIFF,
    COMPLETE_TRACKER_DAYS_SQL,
    TRACKER_TABLE,
    build_control_tracker,
)
from tallyhouse.sources.folders import (
    create_directory,
    glob_paths,
    resolve_output_dir,
    scratch_scope,
)
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.sources.tables import Table
from tallyhouse.statements.ingest import (
    LOG_TABLE,
    REJECTS_TABLE,
    STATEMENT_LOG_SQL,
    load_statement_log,
)

# The column summed to compute each table's control total.
REPORT_TOTAL_COLUMNS = {
    RECON_TABLE: "diff_ecollect_vs_bank",
    SUMMARY_TABLE: "debit_amount",
    LIMIT_TABLE: "max_amount",
    TRACKER_TABLE: BANK_LEDGER_DIFF,
}
TABLE_TOTAL_COLUMNS = {LOG_TABLE: "amount", **REPORT_TOTAL_COLUMNS}
_LOG_DEPENDENT_TABLES = (SUMMARY_TABLE, TRACKER_TABLE)

RUN_DATE = BUSINESS_DATE + timedelta(days=1)
MONTH_START_RUN_DATE = RUN_DATE.replace(day=1)


def get_business_date(run_date: date) -> date:
    """Return the business date to reconcile, which is the day before `run_date`."""
    return run_date - timedelta(days=1)


@dataclass
class DailyRun:
    """Job that overwrites the five daily tables under `output_dir`.

    Each table is overwritten atomically and labelled with the business date and run number. A failed run
    leaves every table in a consistent state, on either the previous date or the new one.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    statement_dir: str | None = None
    settings: ReportSettings = DEFAULT_SETTINGS

    def __post_init__(self) -> None:
        self.tables = {
            name: Table(self.spark, f"{self.output_dir}/{name}")
            for name in (*TABLE_TOTAL_COLUMNS, REJECTS_TABLE)
        }

    @scratch_scope()
    def run(
        self,
        run_date: date,
        resume: bool = False,
        only: Collection[str] = tuple(TABLE_TOTAL_COLUMNS),
    ) -> None:
        """Overwrite all tables, or the subset in `only`, with the results for the day before `run_date`.

        With `resume`, continue the last run if it was for the same date, skipping the tables it completed.
        The summary and tracker depend on this run's statement log; the other reports start immediately. If the
        settings require a statement and none exists, `MissingStatementError` is raised before anything is written.
        """
        day = get_business_date(run_date)
        lines = read_lines(
            self.spark, self.data_dir, self.statement_dir, day, self.settings
        )
        run_label = self._start(day, resume)
        write_report = partial(
            self._write_report,
            Books.read(self.spark, self.data_dir).on(day),
            day,
            run_label,
        )
        pending_tables = [
            name for name in only if self.tables[name].label() != run_label
        ]
        log_dependent_tables = [
            name for name in pending_tables if name in _LOG_DEPENDENT_TABLES
        ]

        def write_statement_tables() -> None:
            if self.tables[LOG_TABLE].label() != run_label:
                log_table = self.tables[LOG_TABLE]
                rejects_table = self.tables[REJECTS_TABLE]
                load_statement_log(
                    lines, log_table, rejects_table, run_label, self.settings
                )
            run_concurrently(
                self.spark,
                [partial(write_report, name) for name in log_dependent_tables],
            )

        steps = [
            partial(write_report, name)
            for name in pending_tables
            if name in (RECON_TABLE, LIMIT_TABLE)
        ]
        if log_dependent_tables or LOG_TABLE in pending_tables:
            steps.append(write_statement_tables)
        run_concurrently(self.spark, steps)

    def business_date(self, table_name: str) -> date:
        """Return the business date from an existing table's run label."""
        return date.fromisoformat(self.tables[table_name].label().partition("_")[0])

    def status(self) -> DataFrame:
        """Return the current business date, row count and control total of each existing table."""
        return union_by_name(
            *(
                self._status_of(name)
                for name in TABLE_TOTAL_COLUMNS
                if self.tables[name].exists()
            )
        )

    def publish(self, publish_dir: str) -> None:
        """Overwrite `<publish_dir>/<table>` with a plain Parquet snapshot of each table for external consumers."""
        writers = {
            f"{publish_dir}/{name}": self.tables[name].read().write.mode("overwrite")
            for name in TABLE_TOTAL_COLUMNS
        }
        run_concurrently(
            self.spark,
            [partial(writer.parquet, path) for path, writer in writers.items()],
        )
        create_directory(
            self.spark,
            f"{self.output_dir}/publications/{self.tables[LOG_TABLE].label()}",
        )

    def published_date(self) -> date | None:
        """Return the business date of the latest published run, or None if nothing has been published."""
        _, day = self._last_entry("publications")
        return day and date.fromisoformat(day)

    def copy_to_catalog(self, database: str) -> None:
        """Copy the tables to a Spark catalog database for SQL access, overwriting tables with the same names."""
        for name in TABLE_TOTAL_COLUMNS:
            self.tables[name].read().write.saveAsTable(
                f"{database}.{name}", mode="overwrite"
            )

    def _write_report(
        self, books: Books, day: date, run_label: str, table_name: str
    ) -> None:
        self.tables[table_name].replace(
            self._report(books, day, table_name).drop("recon_date"), run_label
        )

    def _report(self, books: Books, day: date, table_name: str) -> DataFrame:
        settings = self.settings
        log_table = self.tables[LOG_TABLE]
        if table_name == SUMMARY_TABLE:
            return build_statement_summary(
                get_dated_log(log_table.read(), day), settings.debits_per_day
            )
        if table_name == RECON_TABLE:
            return reconcile(books)
        if table_name == LIMIT_TABLE:
            return build_limit_report(books.credits, settings.bank_label)
        records = get_dated_log(log_table.read(), day, settings.bank_credit_date)
        return build_control_tracker(
            books.entries, books.credits, records, settings.complete_days_only
        )

    def _status_of(self, table_name: str) -> DataFrame:
        df = self.tables[table_name].read()
        return df.select(
            lit(table_name).alias("table_name"),
            lit(self.business_date(table_name)).alias("business_date"),
            count("*").alias("row_count"),
            total(TABLE_TOTAL_COLUMNS[table_name]).alias("amount_total"),
        )

    def _start(self, day: date, resume: bool) -> str:
        """Record the start of a new run and return its label, or return the label of the resumed run."""
        run_number, last_day = self._last_entry("runs")
        if not (resume and last_day == str(day)):
            run_number += 1
            create_directory(self.spark, f"{self.output_dir}/runs/{day}_{run_number}")
        return f"{day}_{run_number}"

    def _last_entry(self, marker_dir: str) -> tuple[int, str | None]:
        """Return the number and business date of the latest run in `marker_dir`, or (0, None) if there is none."""
        labels = (
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.output_dir}/{marker_dir}/*_*")
        )
        return max(
            (
                (int(run_number), day)
                for day, run_number in (label.split("_") for label in labels)
            ),
            default=(0, None),
        )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Load one day's statement, write the four reports, and return each table's row count and control total.

    The job executes `runs` times to simulate duplicate scheduler triggers. It is idempotent.
    """
    job = DailyRun(
        spark, data_dir, resolve_output_dir(spark, output_dir), statement_dir
    )
    for _ in range(runs):
        job.run(run_date)
    return job.status()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTH_START_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop a run after two tables, resume it, and return the status after each attempt.

    The previous day is run first, so the result shows each table's business date at the point of interruption.
    """
    job = DailyRun(spark, data_dir, resolve_output_dir(spark, output_dir))
    job.run(run_date - timedelta(days=1))
    job.run(run_date, only=(LOG_TABLE, RECON_TABLE))
    interrupted_status = job.status()
    job.run(run_date, resume=True)
    return union_by_name(
        interrupted_status.selectExpr("1 AS attempt", "*"),
        job.status().selectExpr("2 AS attempt", "*"),
    )


REPORTS_BY_DAY_SQL = {
    RECON_TABLE: RECON_BY_DAY_SQL,
    SUMMARY_TABLE: SUMMARY_BY_DAY_SQL,
    LIMIT_TABLE: LIMIT_BY_DAY_SQL,
    TRACKER_TABLE: COMPLETE_TRACKER_DAYS_SQL,
}

REPORT_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, recon_date, count(*) AS row_count, coalesce(sum({column}), 0) AS amount_total
    FROM ({REPORTS_BY_DAY_SQL[name]}) GROUP BY recon_date"""
    for name, column in REPORT_TOTAL_COLUMNS.items()
)

TABLE_TOTALS_SQL = f"""
totals AS (
    {REPORT_TOTALS_SQL}
    UNION ALL SELECT '{LOG_TABLE}', file_day, count(*), coalesce(sum(amount), 0) FROM ({STATEMENT_LOG_SQL}) GROUP BY 2),
names AS (SELECT unnest({list(TABLE_TOTAL_COLUMNS)}) AS table_name)"""

_STORED_TOTALS_SQL = """
SELECT held.*, coalesce(row_count, 0) AS row_count, coalesce(amount_total, 0) AS amount_total
FROM held LEFT JOIN totals ON totals.table_name = held.table_name AND recon_date = business_date"""

DAILY_RUN_SQL = f"""
WITH {TABLE_TOTALS_SQL}, held AS (SELECT table_name, DATE '{RUN_DATE}' - 1 AS business_date FROM names)
{_STORED_TOTALS_SQL}"""

DAILY_RUN_RESTART_SQL = f"""
WITH {TABLE_TOTALS_SQL},
held AS (
    SELECT attempt, table_name, DATE '{MONTH_START_RUN_DATE}'
        - if(attempt = 2 OR table_name IN ('{LOG_TABLE}', '{RECON_TABLE}'), 1, 2) AS business_date
    FROM (SELECT unnest([1, 2]) AS attempt, table_name FROM names))
{_STORED_TOTALS_SQL}"""
