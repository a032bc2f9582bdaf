"""The input rows from each book for the daily reports, tagged with their reconciliation date.

Every report groups and joins by `recon_date`, so the same query plan serves both a single business day and a
multi-year backfill, and date filters are pushed down to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.config import (
    CREDITED,
    DEFAULT_SETTINGS,
    RECONCILED_COMMENTS,
    WALLET_ACCOUNT,
    ReportSettings,
)
from tallyhouse.functions.times import day_of, morning_run_of
from tallyhouse.sources.feeds import (
    credited,
    filter_entries_by_comment,
    filter_not_null,
    read_bank,
    read_clients,
    read_gateway,
    read_ledger,
)
from tallyhouse.statements.ingest import extract_log_records
from tallyhouse.statements.records import RECORDS_SQL


def _with_recon_date(df: DataFrame, time_column: str) -> DataFrame:
    return filter_not_null(df, time_column).withColumn(
        "recon_date", day_of(time_column)
    )


def get_dated_entries(ledger: DataFrame) -> DataFrame:
    """Return ledger entries of all types, with the booking date as `recon_date`."""
    return _with_recon_date(ledger, "transfer_date")


def filter_reconcilable_entries(entries: DataFrame) -> DataFrame:
    """Keep the ledger entries that represent money collected through the bank."""
    return filter_entries_by_comment(entries, *RECONCILED_COMMENTS)


def get_dated_credits(gateway: DataFrame) -> DataFrame:
    """Return credited notifications, with the transfer date as `recon_date`."""
    return _with_recon_date(credited(gateway), "transfer_timestamp")


def get_dated_postings(bank: DataFrame) -> DataFrame:
    """Return debit and credit bank postings, with the value date as `recon_date`."""
    return _with_recon_date(bank, "value_date")


def get_dated_log(
    log: DataFrame, business_date: date, transaction_date: date | None = None
) -> DataFrame:
    """Filter a day's statement log to `transaction_date` (default: `business_date`) and tag it with `business_date`."""
    records = log.where(
        day_of("transaction_date") == (transaction_date or business_date)
    )
    return records.withColumn("recon_date", lit(business_date))


def get_dated_logs(
    lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `get_dated_log`, but for all days: keep only records whose transaction date matches their file date."""
    records = extract_log_records(lines, settings)
    return records.where(
        day_of("transaction_date") == col("file_day")
    ).withColumnRenamed("file_day", "recon_date")


def arrived_on_time() -> Column:
    """Return a predicate for rows loaded before the first reconciliation run for their `recon_date`."""
    return col("loaded_at") < morning_run_of("recon_date")


@dataclass(frozen=True)
class Books:
    """The ledger, gateway and bank books tagged with `recon_date`, plus the wallet owner lookup table."""

    entries: DataFrame
    credits: DataFrame
    postings: DataFrame
    clients: DataFrame

    @classmethod
    def from_feeds(
        cls, ledger: DataFrame, gateway: DataFrame, bank: DataFrame, clients: DataFrame
    ) -> Books:
        return cls(
            get_dated_entries(ledger),
            get_dated_credits(gateway),
            get_dated_postings(bank),
            clients,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Books:
        return cls.from_feeds(
            *(
                reader(spark, data_dir)
                for reader in (read_ledger, read_gateway, read_bank, read_clients)
            )
        )

    def where(self, condition: Column) -> Books:
        """Filter all three books by a condition on `recon_date` or `loaded_at`."""
        entries, credits, postings = (
            book.where(condition)
            for book in (self.entries, self.credits, self.postings)
        )
        return Books(entries, credits, postings, self.clients)

    def on(self, recon_date: date) -> Books:
        return self.where(col("recon_date") == recon_date)


def credited_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gateway notifications included in the reports, with their reconciliation date."""
    return get_dated_credits(read_gateway(spark, data_dir))


def reconciled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger entries included in the reconciliation, with their reconciliation date."""
    return filter_reconcilable_entries(get_dated_entries(read_ledger(spark, data_dir)))


CREDITED_NOTIFICATIONS_SQL = f"""
SELECT *, transfer_timestamp::DATE AS recon_date FROM ec_notify_request
WHERE status = '{CREDITED}' AND transfer_timestamp IS NOT NULL"""

RECONCILABLE_ENTRIES_SQL = f"""
SELECT *, transfer_date::DATE AS recon_date FROM cme_wallet
WHERE comments IN {RECONCILED_COMMENTS} AND transfer_date IS NOT NULL"""

DATED_POSTINGS_SQL = "SELECT *, value_date AS recon_date FROM ra_bank_statement WHERE value_date IS NOT NULL"

BOOKS_SQL = f"""
entries AS ({RECONCILABLE_ENTRIES_SQL}), credits AS ({CREDITED_NOTIFICATIONS_SQL}), postings AS ({DATED_POSTINGS_SQL})"""

DATED_LOGS_SQL = f"""{RECORDS_SQL},
logs AS (
    SELECT *, file_day AS recon_date FROM good_records
    WHERE txns_id = '{WALLET_ACCOUNT}' AND transaction_date::DATE = file_day)"""
