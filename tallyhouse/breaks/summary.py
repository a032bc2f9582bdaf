"""Daily summary of reconciliation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from tallyhouse.functions.money import total
from tallyhouse.reports.books import Books
from tallyhouse.reports.three_way import IS_BALANCED, RECON_SQL, pair_books


def summarize_breaks(recon_rows: DataFrame) -> DataFrame:
    """Aggregate the output of `pair_books` by day, sources present and whether the row balances."""
    source_labels = (
        when(col(f"has_{source}"), source.upper())
        for source in ("ledger", "gateway", "bank")
    )
    return recon_rows.groupBy(
        "recon_date",
        concat_ws("_", *source_labels).alias("sides"),
        expr(IS_BALANCED).alias("is_balanced"),
    ).agg(
        count("*").alias("row_count"),
        total("ftr_amount").alias("ledger_amount"),
        total("ecollect_detail_amt").alias("gateway_amount"),
        total("bank_amount").alias("bank_amount"),
        total(F.abs("diff_ecollect_vs_ftr")).alias("ledger_gap"),
        total(F.abs("diff_ecollect_vs_bank")).alias("bank_gap"),
    )


def recon_break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's reconciliation rows by which sources are present and whether they balance."""
    return summarize_breaks(pair_books(Books.read(spark, data_dir)))


RECON_BREAK_SUMMARY_SQL = f"""
WITH {RECON_SQL}
SELECT recon_date, sides, diff_ecollect_vs_ftr = 0 AND diff_ecollect_vs_bank = 0 AS is_balanced, count(*) AS row_count,
    sum(ftr_amount) AS ledger_amount, sum(ecollect_detail_amt) AS gateway_amount, sum(bank_amount) AS bank_amount,
    sum(abs(diff_ecollect_vs_ftr)) AS ledger_gap, sum(abs(diff_ecollect_vs_bank)) AS bank_gap
FROM paired GROUP BY ALL"""
