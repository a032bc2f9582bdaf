"""Compare the statement files with the bank table.

The reconciliation reads the table, while the summary and the tracker read the files, so any mismatch between the two
sources makes the reports inconsistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.functions.money import sum_where
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import filter_not_null, read_bank
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.statements.records import RECORDS_SQL, good_records


def compare_feeds(file_records: DataFrame, bank_records: DataFrame) -> DataFrame:
    """Return the (value date, reference) pairs whose posting count or total amount differs between the feeds."""
    postings = union_by_name(
        file_records.selectExpr("value_date", "rrn_num", "amount", "true AS in_file"),
        bank_records.selectExpr("value_date", "rrn_num", "amount", "false AS in_file"),
    )
    in_file = col("in_file")
    totals = (
        filter_not_null(postings, "value_date")
        .where(is_non_empty("rrn_num"))
        .groupBy("value_date", "rrn_num")
        .agg(
            count_if(in_file).alias("file_rows"),
            count_if(~in_file).alias("table_rows"),
            sum_where(in_file, "amount").alias("file_amount"),
            sum_where(~in_file, "amount").alias("table_amount"),
        )
    )
    mismatch_type = expr(
        """CASE WHEN table_rows = 0 THEN 'ONLY_FILE' WHEN file_rows = 0 THEN 'ONLY_TABLE'
                WHEN file_rows <> table_rows THEN 'COUNT' WHEN file_amount <> table_amount THEN 'AMOUNT' END"""
    )
    return filter_not_null(totals.withColumn("finding", mismatch_type), "finding")


def statement_feed_comparison(
    spark: SparkSession, data_dir: str, statement_dir: str | None = None
) -> DataFrame:
    """Report posting mismatches between the statement files and the separately loaded bank table."""
    return compare_feeds(
        good_records(read_lines(spark, data_dir, statement_dir)),
        read_bank(spark, data_dir),
    )


STATEMENT_FEED_COMPARISON_SQL = f"""
WITH {RECORDS_SQL},
in_files AS (
    SELECT value_date, rrn_num, count(*) AS n, sum(amount) AS amount FROM good_records
    WHERE value_date IS NOT NULL AND rrn_num <> '' GROUP BY ALL),
in_table AS (
    SELECT value_date, rrn_num, count(*) AS n, sum(amount) AS amount FROM ra_bank_statement
    WHERE value_date IS NOT NULL AND rrn_num <> '' GROUP BY ALL)
SELECT value_date, rrn_num, coalesce(f.n, 0) AS file_rows, coalesce(t.n, 0) AS table_rows,
    coalesce(f.amount, 0) AS file_amount, coalesce(t.amount, 0) AS table_amount,
    CASE WHEN t.n IS NULL THEN 'ONLY_FILE' WHEN f.n IS NULL THEN 'ONLY_TABLE'
         WHEN f.n <> t.n THEN 'COUNT' ELSE 'AMOUNT' END AS finding
FROM in_files f FULL JOIN in_table t USING (value_date, rrn_num)
WHERE file_rows <> table_rows OR file_amount <> table_amount"""
