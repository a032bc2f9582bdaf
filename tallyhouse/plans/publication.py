"""Run the daily job over a date range for one bank account, and publish tables readable without this library."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.config import STATEMENT_FOLDER, ReportSettings
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.daily_run import TABLE_TOTAL_COLUMNS, TABLE_TOTALS_SQL, DailyRun
from tallyhouse.sources.folders import resolve_output_dir
from tallyhouse.sources.statement_files import MissingStatementError

BANK_ACCOUNT = "000077000000001"
FIRST_DAY = date(2022, 8, 2)
LAST_DAY = date(2022, 8, 4)
_OUTCOME_SCHEMA = f"""
    business_date date, table_name string, outcome string, held_date date, row_count long, amount_total {TOTAL_TYPE}"""


def scheduled_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    statement_folder: str = STATEMENT_FOLDER,
    bank_account: str = BANK_ACCOUNT,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Run and publish each business date in a range, and return the status of the published tables after each run.

    Tables are written as plain Parquet under `published`. If a day's statement is missing, the tables are left
    unchanged and processing continues with the next day.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    settings = ReportSettings(
        statement_folder=statement_folder,
        bank_account=bank_account,
        require_statement=True,
    )
    job = DailyRun(spark, data_dir, base_dir, statement_dir, settings)
    outcomes = []
    for day in (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ):
        try:
            job.run(day + timedelta(days=1))
            job.publish(f"{base_dir}/published")
            outcome = "PUBLISHED"
        except MissingStatementError as error:
            logging.getLogger(__name__).warning(
                "Nothing is published for %s. %s", day, error
            )
            outcome = "NO_STATEMENT"
        outcomes += [
            (day, name, outcome, *stats)
            for name, *stats in _read_published_totals(job, f"{base_dir}/published")
        ]
    return spark.createDataFrame(outcomes, _OUTCOME_SCHEMA)


def _read_published_totals(job: DailyRun, publish_dir: str) -> list[tuple]:
    """Return the name, business date, row count and control total of each table as currently published."""
    if (day := job.published_date()) is None:
        return [(name, None, None, None) for name in TABLE_TOTAL_COLUMNS]
    tables = {
        name: job.spark.read.parquet(f"{publish_dir}/{name}")
        for name in TABLE_TOTAL_COLUMNS
    }
    totals = (
        df.select(lit(name), count("*"), total(TABLE_TOTAL_COLUMNS[name]))
        for name, df in tables.items()
    )
    return [
        (name, day, *stats)
        for name, *stats in union_by_name(
            *(total_df.toDF("name", "rows", "sum") for total_df in totals)
        ).collect()
    ]


SCHEDULED_PUBLICATION_SQL = f"""
WITH days AS (SELECT unnest(range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY))::DATE AS business_date),
chosen AS (
    FROM statement_lines JOIN days ON file_path = strftime(
        business_date, '%Y/%m/%d/{STATEMENT_FOLDER}/BS_%Y%m%d_{BANK_ACCOUNT}/BS_%Y%m%d_{BANK_ACCOUNT}.CSV')),
runs AS (
    SELECT business_date, (SELECT max(business_date) FROM chosen WHERE business_date <= days.business_date) AS held_date
    FROM days)
FROM (
    WITH statement_lines AS (SELECT * EXCLUDE (business_date) FROM chosen), {TABLE_TOTALS_SQL}
    SELECT business_date, names.table_name, if(held_date = business_date, 'PUBLISHED', 'NO_STATEMENT') AS outcome,
        held_date, if(held_date IS NULL, NULL, coalesce(row_count, 0)) AS row_count,
        if(held_date IS NULL, NULL, coalesce(amount_total, 0)) AS amount_total
    FROM runs CROSS JOIN names LEFT JOIN totals ON totals.table_name = names.table_name AND recon_date = held_date)"""
