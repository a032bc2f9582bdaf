"""Validate the continuity of each account's running balance across records, files and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.money import TOTAL_TYPE, signed_bank_amount
from tallyhouse.operators.joins import ROWS_PER_TASK
from tallyhouse.operators.running import with_previous
from tallyhouse.sources.feeds import filter_not_null
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.statements.records import RECORDS_SQL, good_records


def find_balance_gaps(
    records: DataFrame, lines_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return records whose balance differs from the account's previous balance plus their signed amount.

    Each account is processed in blocks of `lines_per_task` lines to avoid skew from a large account or file.
    """
    postings = records.select(
        "file_path",
        "line_no",
        "cod_account_number",
        "running_balance",
        signed_bank_amount().alias("movement"),
    )
    postings = with_previous(
        filter_not_null(postings, "cod_account_number", "running_balance", "movement"),
        keys=["cod_account_number"],
        order=["file_path", "line_no"],
        slice_by=expr(f"struct(file_path, line_no div {lines_per_task} AS block)"),
        value="running_balance",
        name="previous_balance",
    )
    return postings.selectExpr(
        "file_path",
        "line_no",
        "cod_account_number",
        "running_balance",
        f"cast(previous_balance + movement AS {TOTAL_TYPE}) AS expected_balance",
        f"cast(running_balance - previous_balance - movement AS {TOTAL_TYPE}) AS gap",
    ).where("gap <> 0")


def statement_balance_check(
    spark: SparkSession, data_dir: str, statement_dir: str | None = None
) -> DataFrame:
    """Detect missing, duplicate or altered statement lines from gaps in the running balance."""
    return find_balance_gaps(good_records(read_lines(spark, data_dir, statement_dir)))


STATEMENT_BALANCE_CHECK_SQL = f"""
WITH {RECORDS_SQL},
chain AS (
    SELECT file_path, line_no, cod_account_number, running_balance,
        lag(running_balance::DECIMAL(38,2)) OVER (PARTITION BY cod_account_number ORDER BY file_path, line_no)
            + CASE drcr_flag WHEN 'C' THEN amount ELSE -amount END AS expected_balance
    FROM good_records
    WHERE cod_account_number IS NOT NULL AND amount IS NOT NULL AND running_balance IS NOT NULL
        AND drcr_flag IN ('C', 'D'))
SELECT *, running_balance - expected_balance AS gap FROM chain WHERE running_balance <> expected_balance"""
