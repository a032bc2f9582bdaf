"""Export unbalanced reconciliation rows for the finance team as CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.reports.books import Books
from tallyhouse.reports.three_way import (
    AMOUNT_COLUMNS,
    IS_BALANCED,
    RECON_COLUMNS,
    RECON_SQL,
    TEXT_COLUMNS,
    reconcile,
)
from tallyhouse.sources.folders import resolve_output_dir

EXPORT_TABLE = "break_export"
EXPORT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in TEXT_COLUMNS),
        *(f"{name} {TOTAL_TYPE}" for name in AMOUNT_COLUMNS),
        "recon_date date",
    ]
)

# Standard CSV: embedded quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(df: DataFrame, output_dir: str) -> None:
    """Overwrite the export under `output_dir` with `df`, partitioned by day. Large partitions are split across tasks."""
    writer = (
        df.hint("rebalance", "recon_date")
        .write.partitionBy("recon_date")
        .options(**_CSV_OPTIONS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").csv(
        f"{output_dir}/{EXPORT_TABLE}"
    )


def read_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the export under `output_dir` using its declared schema."""
    # Spark reads any value equal to `nullValue` as null. A random sentinel keeps empty strings distinct from nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return (
        reader.schema(EXPORT_SCHEMA)
        .csv(f"{output_dir}/{EXPORT_TABLE}")
        .select(*RECON_COLUMNS)
    )


def break_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every day's unbalanced reconciliation rows as CSV, and return them as read back from the files."""
    base_dir = resolve_output_dir(spark, output_dir)
    write_export(
        reconcile(Books.read(spark, data_dir)).where(f"NOT ({IS_BALANCED})"), base_dir
    )
    return read_export(spark, base_dir)


UNBALANCED_ROWS_SQL = f"""
WITH {RECON_SQL} SELECT * FROM recon WHERE diff_ecollect_vs_ftr <> 0 OR diff_ecollect_vs_bank <> 0"""
