"""Small test cases with expected results calculated by hand from each job's requirements."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tallyhouse.analytics.extremes import extreme_transfers
from tallyhouse.analytics.rollup import collection_rollup
from tallyhouse.breaks.beneficiaries import beneficiary_mismatch
from tallyhouse.breaks.summary import recon_break_summary
from tallyhouse.config import LOAN, WALLET_ACCOUNT
from tallyhouse.plans.month_end import month_end_close
from tallyhouse.quality.completeness import feed_completeness
from tallyhouse.quality.control_totals import wallet_mapping_faults
from tallyhouse.quality.duplicates import duplicate_notifications
from tallyhouse.reports.limits import limit_month_to_date, type_arg_max, type_arg_min
from tallyhouse.reports.tracker import tracker_month_to_date
from tallyhouse.sources.tables import Table
from tallyhouse.statements.daily_totals import statement_daily_totals
from tallyhouse.statements.feed_comparison import statement_feed_comparison
from tests.support import (
    DAY,
    NOON,
    multiset,
    entry,
    notification,
    owner,
    posting,
    record,
    to_row_multiset,
    make_statement_lines,
    write_feeds,
)

JULY, AUGUST = date(2022, 7, 1), date(2022, 8, 1)
END_OF_JULY = datetime(2022, 7, 31, 12)
NEXT_NOON = NOON + timedelta(days=1)
TICK = timedelta(microseconds=1)


def test_rollup_counts_distinct_transfers_per_level_and_keeps_null_groups(
    spark, tmp_path
):
    gateway_rows = [
        notification(amount=1),
        notification(amount=2, status=None),
        notification("T2", None, client=None),
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            *gateway_rows,
            notification(amount=4, at=END_OF_JULY),
            notification(at=None),
        ],
    )
    july_totals = (1, 4, 1, 1)
    august_totals = (3, 3, 2, 1)
    july_end_date = END_OF_JULY.date()
    assert to_row_multiset(collection_rollup(spark, data_dir)) == multiset(
        ("STATUS", AUGUST, DAY, "UPI", "CREDITED", 2, 1, 2, 1),
        ("STATUS", AUGUST, DAY, "UPI", None, 1, 2, 1, 1),
        ("TYPE", AUGUST, DAY, "UPI", None, *august_totals),
        ("DAY", AUGUST, DAY, None, None, *august_totals),
        ("MONTH", AUGUST, None, None, None, *august_totals),
        ("STATUS", JULY, july_end_date, "UPI", "CREDITED", *july_totals),
        ("TYPE", JULY, july_end_date, "UPI", None, *july_totals),
        ("DAY", JULY, july_end_date, None, None, *july_totals),
        ("MONTH", JULY, None, None, None, *july_totals),
        ("ALL", None, None, None, None, 4, 7, 2, 1),
    )


def test_extreme_transfers_use_dense_rank_and_keep_ties(spark, tmp_path):
    transfers = [
        ("a", 9),
        ("a", 9),
        ("b", 9),
        ("c", 5),
        ("d", 0),
        ("e", -1),
        ("f", None),
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            *(notification(*row) for row in transfers),
            notification(status="FAILED"),
        ],
    )
    extremes_df = extreme_transfers(spark, data_dir)
    assert to_row_multiset(
        extremes_df, "extreme", "transfer_unique_no", "amount_rank", "tied_transfers"
    ) == multiset(
        *(
            ("HIGHEST", *row)
            for row in [("a", 1, 2), ("b", 1, 2), ("c", 2, 1), ("d", 3, 1)]
        ),
        *(("LOWEST", *row) for row in [("e", 1, 1), ("d", 2, 1), ("c", 3, 1)]),
    )
    assert to_row_multiset(
        type_arg_max(spark, data_dir), "transfer_unique_no", "transfer_amt"
    ) == multiset(*transfers[:3])
    assert to_row_multiset(
        type_arg_min(spark, data_dir), "transfer_unique_no", "transfer_amt"
    ) == multiset(("e", -1))


def test_month_to_date_metrics_reset_each_month(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification("july", 99, at=END_OF_JULY),
            notification("b", 7),
            *(notification(*row, at=NEXT_NOON) for row in [("a", 7), ("c", 2)]),
        ],
        ledger=[entry(amount=5), entry(comment=LOAN)],
        lines=make_statement_lines(
            record(amount=20),
            record(drcr_flag="D"),
            record(transaction_date=END_OF_JULY),
        ),
    )
    assert to_row_multiset(limit_month_to_date(spark, data_dir)) == multiset(
        (END_OF_JULY.date(), "UPI", 99, 99, 1, 99, 99, 99, "july", "july"),
        (DAY, "UPI", 7, 7, 1, 7, 7, 7, "b", "b"),
        (NEXT_NOON.date(), "UPI", 7, 2, 3, 16, 7, 2, "a", "c"),
    )
    assert to_row_multiset(tracker_month_to_date(spark, data_dir)) == multiset(
        (END_OF_JULY.date(), 0, 99, 0, 0, 99, 0, 0, -99),
        (DAY, 5, 7, 20, 5, 7, 20, 15, 13),
        (NEXT_NOON.date(), 0, 9, 0, 5, 16, 20, 15, 4),
    )


def test_statement_feed_comparison_reports_all_four_mismatch_types(spark, tmp_path):
    references = ["same", "ONLY_FILE", "COUNT", "COUNT", "AMOUNT", ""]
    data_dir = write_feeds(
        tmp_path,
        lines=make_statement_lines(
            *(record(narration=f"any/{reference}") for reference in references)
        ),
        bank=[
            posting("same", flag="D"),
            posting("ONLY_TABLE"),
            posting("COUNT", 200),
            posting("AMOUNT", 99),
        ],
    )
    assert to_row_multiset(
        statement_feed_comparison(spark, data_dir).drop("value_date")
    ) == multiset(
        ("ONLY_FILE", 1, 0, 100, 0, "ONLY_FILE"),
        ("ONLY_TABLE", 0, 1, 0, 100, "ONLY_TABLE"),
        ("COUNT", 2, 1, 200, 200, "COUNT"),
        ("AMOUNT", 1, 1, 100, 99, "AMOUNT"),
    )


def test_statement_totals_group_by_transaction_date_and_virtual_account(
    spark, tmp_path
):
    records = [
        record(),
        record(amount=""),
        record(drcr_flag="D", amount=30),
        record(drcr_flag="c"),
    ]
    lines = make_statement_lines(
        *records, record(narration="", transaction_date=END_OF_JULY)
    )
    assert to_row_multiset(
        statement_daily_totals(spark, write_feeds(tmp_path, lines=lines))
    ) == multiset(
        (DAY, WALLET_ACCOUNT, 2, 1, 100, 30, 70, 0),
        (END_OF_JULY.date(), None, 1, 0, 100, 0, 100, 1),
    )


def test_wallets_without_exactly_one_mapping_are_reported_as_misstated(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        ledger=[
            entry(wallet=wallet)
            for wallet in ("W1", None, "thrice", "thrice", "shared")
        ],
        clients=[
            owner(),
            owner(None),
            *[owner("thrice")] * 3,
            owner("shared"),
            owner("shared", "B"),
        ],
    )
    assert to_row_multiset(wallet_mapping_faults(spark, data_dir)) == multiset(
        (None, "UNKNOWN", 0, 0, 1, 100, -100),
        ("thrice", "REPEATED", 3, 1, 2, 200, 400),
        ("shared", "SEVERAL_OWNERS", 2, 2, 1, 100, 100),
    )


def test_duplicate_credit_overstatement_is_total_minus_max_amount(spark, tmp_path):
    duplicates = [
        notification("a"),
        notification("b", 30),
        notification("c", 1, request="R2", loaded=NEXT_NOON),
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            *map(notification, "abcd"),
            *duplicates,
            notification("d", status="PENDING"),
        ],
    )
    assert to_row_multiset(duplicate_notifications(spark, data_dir)) == multiset(
        ("a", 2, 1, 1, "REPEAT", 100, NOON, NOON),
        ("b", 2, 1, 2, "AMOUNT_CONFLICT", 30, NOON, NOON),
        ("c", 2, 2, 2, "SEVERAL_REQUESTS", 1, NOON, NEXT_NOON),
    )


def test_break_summary_groups_by_sources_and_sums_absolute_differences(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        clients=[owner()],
        ledger=[entry(), entry("alone", 5)],
        gateway=[
            notification(),
            notification("over", request="R2"),
            notification("short", request="R3"),
        ],
        bank=[posting(), posting("over", 110), posting("short", 90), posting(None, 0)],
    )
    assert to_row_multiset(recon_break_summary(spark, data_dir)) == multiset(
        (DAY, "LEDGER_GATEWAY_BANK", True, 1, 100, 100, 100, 0, 0),
        (DAY, "GATEWAY_BANK", False, 2, 0, 200, 200, 200, 20),
        (DAY, "LEDGER", False, 1, 5, 0, 0, 5, 0),
        (DAY, "BANK", True, 1, 0, 0, 0, 0, 0),
    )


def test_beneficiary_mismatch_checks_bank_credits_and_current_wallet_owners(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        gateway=[notification(), notification()],
        bank=[
            posting(),
            posting(agent="B"),
            posting(agent="debited", flag="D"),
            posting(agent=None),
        ],
        ledger=[entry(), entry(wallet="unlisted")],
        clients=[owner(), owner(retailer="C", since=NEXT_NOON)],
    )
    assert to_row_multiset(beneficiary_mismatch(spark, data_dir)) == multiset(
        ("R1", "T1", "A", "BANK", "B"), ("R1", "T1", "A", "LEDGER", "C")
    )


def test_rows_loaded_at_or_after_morning_run_start_are_late(spark, tmp_path):
    run_start = datetime(2022, 8, 8, 6)
    bank_rows = [posting(loaded=run_start - TICK), posting(amount=7, loaded=run_start)]
    data_dir = write_feeds(
        tmp_path,
        bank=bank_rows,
        ledger=[entry(), entry(comment=LOAN, loaded=run_start)],
    )
    assert to_row_multiset(feed_completeness(spark, data_dir)) == multiset(
        (DAY, "BANK", 2, 107, 1, 7, run_start), (DAY, "LEDGER", 1, 100, 0, 0, NOON)
    )


def test_late_booking_adjusts_next_month_and_leaves_closed_month_unchanged(
    spark, tmp_path
):
    close_cutoff = datetime(2022, 8, 1, 6)
    base_feeds = {"clients": [owner()], "ledger": [entry(amount=60, at=END_OF_JULY)]}
    bank_rows = [posting(day=END_OF_JULY.date(), loaded=close_cutoff - TICK)]
    expected_july = (JULY, "A", 0, 100, 60, 0, 40)
    data_dir = write_feeds(tmp_path / "first", bank=bank_rows, **base_feeds)
    assert to_row_multiset(month_end_close(spark, data_dir, str(tmp_path))) == multiset(
        expected_july
    )

    bank_rows += [
        posting("late", 7, day=END_OF_JULY.date(), loaded=close_cutoff),
        posting(amount=2, flag="D"),
    ]
    data_dir = write_feeds(tmp_path / "second", bank=bank_rows, **base_feeds)
    assert to_row_multiset(month_end_close(spark, data_dir, str(tmp_path))) == multiset(
        expected_july, (AUGUST, "A", 40, -2, 0, 7, 45)
    )
    late_bookings_df = Table(spark, f"{tmp_path}/late_bookings").read()
    assert to_row_multiset(
        late_bookings_df, "reference", "own_month", "period_start"
    ) == multiset(("late", JULY, AUGUST))
