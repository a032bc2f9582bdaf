"""Audit each account's daily statement files for completeness, timeliness and parse errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.times import morning_run_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.statement_files import file_day, read_lines
from tallyhouse.statements.records import IS_RECORD, RECORDS_SQL, parse_lines


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one audit row per account and day, from the earliest to the latest file date across all accounts.

    The account is the text between the last '_' in the path and the '.CSV' suffix. Non-matching paths are skipped.
    """
    path = col("file_path")
    lines = lines.where(
        path.endswith(".CSV") & path.contains("_") & file_day().isNotNull()
    )
    file_stats = materialize(
        parse_lines(lines)
        .groupBy("file_path", "file_day")
        .agg(
            expr(f"count_if({IS_RECORD} AND reason IS NULL) AS good_records"),
            expr(f"count_if({IS_RECORD} AND reason IS NOT NULL) AS bad_records"),
            F.max("delivered_at").alias("delivered_at"),
        )
        .withColumn(
            "account",
            expr("substring_index(left(file_path, length(file_path) - 4), '_', -1)"),
        )
    )
    calendar = file_stats.agg(sequence(F.min("file_day"), F.max("file_day"))).scalar()
    accounts = file_stats.select("account").distinct()
    expected = accounts.withColumn("calendar", calendar).select(
        "account", explode("calendar").alias("file_day")
    )

    audit = (
        union_by_name(file_stats, expected)
        .groupBy("account", "file_day")
        .agg(
            count("file_path").alias("files"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("good_records", "bad_records")
            ),
            F.max("delivered_at").alias("delivered_at"),
        )
    )
    is_late = col("delivered_at") >= morning_run_of("file_day")
    return audit.withColumn(
        "status",
        when(col("files") == 0, "MISSING").when(is_late, "LATE").otherwise("ON_TIME"),
    )


def statement_file_audit(
    spark: SparkSession, data_dir: str, statement_dir: str | None = None
) -> DataFrame:
    """Report statement delivery status and valid and invalid record counts for each bank account and day."""
    return audit_files(read_lines(spark, data_dir, statement_dir))


STATEMENT_FILE_AUDIT_SQL = f"""
WITH {RECORDS_SQL},
files AS (
    SELECT file_path, regexp_extract(file_path, '_([^_]*)[.]CSV$', 1) AS account,
        try_strptime(file_path[1:10], '%Y/%m/%d')::DATE AS file_day, max(delivered_at) AS delivered_at,
        (SELECT count(*) FROM records r WHERE r.file_path = s.file_path AND reason IS NULL) AS good,
        (SELECT count(reason) FROM records r WHERE r.file_path = s.file_path) AS bad
    FROM statement_lines s
    WHERE regexp_matches(file_path, '_[^_]*[.]CSV$') AND regexp_matches(file_path, '^[0-9]{{4}}(/[0-9][0-9]){{2}}/')
        AND file_path NOT LIKE '0000%' AND file_day IS NOT NULL
    GROUP BY file_path),
expected AS (
    SELECT account, unnest((SELECT generate_series(min(file_day), max(file_day), INTERVAL 1 DAY) FROM files))::DATE
        AS file_day
    FROM (SELECT DISTINCT account FROM files))
SELECT account, file_day, count(file_path) AS files, coalesce(sum(good), 0)::BIGINT AS good_records,
    coalesce(sum(bad), 0)::BIGINT AS bad_records, max(delivered_at) AS delivered_at,
    CASE WHEN count(file_path) = 0 THEN 'MISSING'
         WHEN max(delivered_at) >= file_day + INTERVAL 30 HOUR THEN 'LATE' ELSE 'ON_TIME' END AS status
FROM expected LEFT JOIN files USING (account, file_day) GROUP BY account, file_day"""
