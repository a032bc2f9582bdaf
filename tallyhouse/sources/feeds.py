"""Input table readers, declared schemas and common filters.

Jobs locate their input through `data_dir`: either a directory with one Parquet file or directory per table, named
`<table>.parquet`, or `catalog:<database>` for tables of the same names in the Spark catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.config import CREDIT, CREDITED

LEDGER = "cme_wallet"
CLIENTS = "client_details"
GATEWAY = "ec_notify_request"
BANK = "ra_bank_statement"
STATEMENT_LINES = "statement_lines"
REVIEWS = "break_reviews"

SCHEMAS = {
    LEDGER: """
        unique_identification_no string, retailer_wallet_id string, amount_transferred decimal(18,2),
        comments string, transfer_date timestamp_ntz, loaded_at timestamp_ntz""",
    CLIENTS: "ret_wallet_id string, retailer_id string, updated_at timestamp_ntz",
    GATEWAY: """
        request_id string, client_id string, transfer_unique_no string, transfer_type string, status string,
        transfer_amt decimal(18,2), transfer_timestamp timestamp_ntz, loaded_at timestamp_ntz""",
    BANK: """
        value_date date, rrn_num string, aggent_id string, amount decimal(18,2), drcr_flag string,
        mobile_num string, transaction_date timestamp_ntz, loaded_at timestamp_ntz""",
    STATEMENT_LINES: "file_path string, line_no bigint, line string, delivered_at timestamp_ntz",
    REVIEWS: "review_id bigint, transfer_unique_no string, cause string, reviewed_at timestamp_ntz",
}

_CATALOG_PREFIX = "catalog:"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str | None
) -> DataFrame:
    if data_dir.startswith(_CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{table}")
        return df if schema is None else df.to(StructType.fromDDL(schema))
    return spark.read.load(f"{data_dir}/{table}.parquet", "parquet", schema)


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read_table(spark, data_dir, table, SCHEMAS[table])


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table with its stored schema instead of the declared one."""
    return _read_table(spark, data_dir, table, None)


def stream_feed(
    spark: SparkSession, landing_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream an input table's Parquet files from a landing directory, which may be a glob.

    `options` are passed to Spark's file source. Set `maxBytesPerTrigger` to process a backlog in bounded batches.
    """
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(landing_dir)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wallet ledger, one row per entry."""
    return read_feed(spark, data_dir, LEDGER)


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wallet-to-retailer mapping. A wallet may be missing or listed several times."""
    return read_feed(spark, data_dir, CLIENTS)


def read_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection gateway log, which has one row per notification and so several per transfer."""
    return read_feed(spark, data_dir, GATEWAY)


def read_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank postings, which are loaded into the warehouse independently of the statement files."""
    return read_feed(spark, data_dir, BANK)


def read_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw CSV bank statements, one row per line."""
    return read_feed(spark, data_dir, STATEMENT_LINES)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analysts' root-cause reviews of reconciliation breaks."""
    return read_feed(spark, data_dir, REVIEWS)


def filter_entries_by_comment(ledger: DataFrame, *comments: str) -> DataFrame:
    """Return the ledger entries with one of the given `comments` values."""
    return ledger.where(col("comments").isin(*comments))


def credited(gateway: DataFrame) -> DataFrame:
    """Return the gateway notifications with a credited status."""
    return gateway.where(col("status") == CREDITED)


def bank_credits(postings: DataFrame) -> DataFrame:
    """Filter bank postings or statement records to credits."""
    return postings.where(col("drcr_flag") == CREDIT)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all `columns` are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def select_distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns` that contain no nulls."""
    return filter_not_null(df, *columns).select(*columns).distinct()
