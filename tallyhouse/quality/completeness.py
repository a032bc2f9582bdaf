"""Measure how complete each day's feeds were at the time of the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tallyhouse.functions.money import total, sum_where
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import (
    BOOKS_SQL,
    Books,
    arrived_on_time,
    filter_reconcilable_entries,
)


def measure_completeness(books: Books) -> DataFrame:
    """Return total and late counts and amounts of reconcilable rows, and the latest load time, per day and source."""
    source_rows = union_by_name(
        *(
            df.selectExpr(
                "recon_date",
                f"'{side}' AS side",
                f"{amount_column} AS amount",
                "loaded_at",
            )
            for side, df, amount_column in (
                (
                    "LEDGER",
                    filter_reconcilable_entries(books.entries),
                    "amount_transferred",
                ),
                ("GATEWAY", books.credits, "transfer_amt"),
                ("BANK", books.postings, "amount"),
            )
        )
    )
    return source_rows.groupBy("recon_date", "side").agg(
        count("*").alias("total_rows"),
        total("amount").alias("total_amount"),
        count_if(~arrived_on_time()).alias("late_rows"),
        sum_where(~arrived_on_time(), "amount").alias("late_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of rows that arrived after the daily run, per day and source."""
    return measure_completeness(Books.read(spark, data_dir))


FEED_COMPLETENESS_SQL = f"""
WITH {BOOKS_SQL},
arrivals AS (
    SELECT *, loaded_at >= recon_date + INTERVAL 30 HOUR AS is_late
    FROM (SELECT recon_date, 'LEDGER' AS side, amount_transferred AS amount, loaded_at FROM entries
          UNION ALL SELECT recon_date, 'GATEWAY', transfer_amt, loaded_at FROM credits
          UNION ALL SELECT recon_date, 'BANK', amount, loaded_at FROM postings))
SELECT recon_date, side, count(*) AS total_rows, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (is_late) AS late_rows, coalesce(sum(amount) FILTER (is_late), 0) AS late_amount,
    max(loaded_at) AS last_loaded_at
FROM arrivals GROUP BY ALL"""
