"""Cache the books so that a multi-step job scans each source only once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from tallyhouse.operators.reuse import cached_on_disk
from tallyhouse.reports.books import Books
from tallyhouse.session import session_settings

_ENTRY_COLUMNS = (
    "unique_identification_no",
    "retailer_wallet_id",
    "amount_transferred",
    "comments",
)
_CREDIT_COLUMNS = (
    "request_id",
    "client_id",
    "transfer_unique_no",
    "transfer_type",
    "status",
    "transfer_amt",
)
_POSTING_COLUMNS = ("rrn_num", "aggent_id", "amount")
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scanned_once(books: Books, *carried: str) -> Iterator[Books]:
    """Persist the three books to disk within the context, pruned to the report columns plus those in `carried`.

    Shuffle files are cleaned up as soon as each step finishes, to free disk space for the cached data.
    """
    with (
        session_settings(books.entries.sparkSession, _SHUFFLE_CLEANUP_SETTINGS),
        cached_on_disk(
            books.entries.select("recon_date", *_ENTRY_COLUMNS, *carried)
        ) as entries,
        cached_on_disk(
            books.credits.select("recon_date", *_CREDIT_COLUMNS, *carried)
        ) as credits,
        cached_on_disk(
            books.postings.select("recon_date", *_POSTING_COLUMNS, *carried)
        ) as postings,
    ):
        yield Books(entries, credits, postings, books.clients)
