"""Tests for reconciliation break reports and feed data quality checks, using handwritten rows."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.breaks.amounts import amount_breaks
from tallyhouse.breaks.audit_trail import request_audit_trail
from tallyhouse.breaks.balances import open_break_ageing
from tallyhouse.breaks.bridge import tracker_difference_bridge
from tallyhouse.breaks.by_request import recon_by_request, unfunded_recharges
from tallyhouse.breaks.reversals import reversal_pairing
from tallyhouse.breaks.unapplied import unapplied_receipts
from tallyhouse.config import LOAN, RECHARGE, RECHARGE_REVERSAL, WALLET_ACCOUNT
from tallyhouse.quality.comments import comment_variants
from tallyhouse.quality.control_totals import recon_control_totals
from tallyhouse.quality.day_boundary import day_boundary_shift
from tallyhouse.quality.validation import (
    FINDINGS_TABLE,
    SchemaError,
    check_schema,
    input_validation,
)
from tallyhouse.sources.feeds import BANK, read_bank
from tallyhouse.sources.tables import Table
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

HOUR = timedelta(hours=1)


def test_recon_by_request_avoids_double_counting_and_identifies_break_source(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification("T1"),
            notification("T1"),
            notification("T2"),
            notification("T3", request="R2"),
        ],
        ledger=[
            entry(amount=250),
            entry(amount=50, comment=RECHARGE_REVERSAL),
            entry("R2"),
            entry("R3"),
        ],
        bank=[posting("T1"), posting("T2"), posting("T3"), posting("T3", flag="D")],
    )
    assert to_row_multiset(recon_by_request(spark, data_dir)) == multiset(
        ("R1", 2, 200, 200, 200, "BALANCED"),
        ("R2", 1, 100, 100, 0, "BANK_BREAK"),
        ("R3", 0, 100, 0, 0, "LEDGER_BREAK"),
    )


def test_unfunded_recharges_use_latest_gateway_status(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            *(
                notification(request=request)
                for request in ("sound", "doubled", "returned")
            ),
            notification(request="returned", status="RETURNED", loaded=NOON + HOUR),
        ],
        ledger=map(entry, ["sound", "doubled", "doubled", "returned", "unknown"]),
    )
    assert to_row_multiset(
        unfunded_recharges(spark, data_dir), "request_id", "exposure", "reason"
    ) == multiset(
        ("doubled", 100, "OVER_CREDITED"),
        ("returned", 100, "NOT_CREDITED"),
        ("unknown", 100, "NO_NOTIFICATION"),
    )


def test_unapplied_receipts_include_funds_held_for_uncredited_transfers(
    spark, tmp_path
):
    statuses = [
        ("stuck", "PENDING"),
        ("sent back", "RETURNED"),
        ("fine", "PENDING"),
        ("fine", "CREDITED"),
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification(transfer, status=status) for transfer, status in statuses
        ],
        bank=[
            *map(posting, ["stuck", "sent back", "fine", "other business"]),
            posting("sent back", flag="D"),
        ],
    )
    assert to_row_multiset(unapplied_receipts(spark, data_dir)) == multiset(
        ("stuck", "R1", "A", "PENDING", 100, DAY, 100)
    )


def test_unapplied_receipts_exclude_funds_credited_to_wallet(spark, tmp_path):
    statuses = {
        "recharged": "FAILED",
        "credited": "credited ",
        "unknown": None,
        "open": "pending",
        "undone": "FAILED",
    }
    shared_request_statuses = {"a": "CREDITED", "b": "PENDING", "c": "PENDING"}
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            *(
                notification(transfer, request=transfer, status=status)
                for transfer, status in statuses.items()
            ),
            *(
                notification(transfer, request="shared", status=status)
                for transfer, status in shared_request_statuses.items()
            ),
        ],
        bank=[
            *map(posting, [*statuses, *shared_request_statuses]),
            posting("open", 1, flag="D", day=DAY - timedelta(9)),
        ],
        ledger=[
            entry("recharged", comment=RECHARGE.lower()),
            *(
                entry("undone", comment=comment)
                for comment in (RECHARGE, RECHARGE_REVERSAL)
            ),
            entry("shared", 230),
        ],
    )
    assert to_row_multiset(
        unapplied_receipts(spark, data_dir),
        "transfer_unique_no",
        "held_since",
        "unapplied_amount",
    ) == multiset(("open", DAY, 99), ("undone", DAY, 100), ("c", DAY, 70))


def test_audit_trail_lists_request_records_in_arrival_order(spark, tmp_path):
    loaded_at = NOON + timedelta(hours=1)
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification(),
            notification(),
            notification(request="R2"),
            notification(request=""),
        ],
        ledger=[entry(loaded=loaded_at), entry("never notified")],
        bank=[posting(loaded=loaded_at), posting("other")],
        lines=make_statement_lines(record(), record(amount="made-up fault")),
    )
    assert to_row_multiset(
        request_audit_trail(spark, data_dir),
        "request_id",
        "step_no",
        "source",
        "line_no",
        "copies",
    ) == multiset(
        *[
            ("R1", 1, "GATEWAY", None, 2),
            ("R1", 2, "BANK", None, 1),
            ("R1", 3, "LEDGER", None, 1),
        ],
        ("R1", 4, "STATEMENT", 2, 1),
        *[
            ("R2", 1, "GATEWAY", None, 1),
            ("R2", 2, "BANK", None, 1),
            ("R2", 3, "STATEMENT", 2, 1),
        ],
    )


def test_classifies_amount_breaks_by_kind(spark, tmp_path):
    credits = {
        "ROUNDING": [99],
        "BANK_FEE": [50],
        "SHORT": [49.99],
        "OVER": [101.01],
        "REPEATED_POSTING": [100, 100],
    }
    bank = [
        posting(kind, amount)
        for kind, amounts in {**credits, "split": [30, 70]}.items()
        for amount in amounts
    ]
    data_dir = write_feeds(
        tmp_path, gateway=map(notification, [*credits, "split", "missing"]), bank=bank
    )
    assert to_row_multiset(
        amount_breaks(spark, data_dir), "transfer_unique_no", "kind"
    ) == multiset(*zip(credits, credits, strict=True))


def test_break_ageing_stops_when_cleared_and_resets_when_reopened(spark, tmp_path):
    bank = [
        posting(amount=amount, day=date(2022, 8, day))
        for amount, day in [(100, 12), (1, 13)]
    ]
    ageing_df = open_break_ageing(
        spark, write_feeds(tmp_path, gateway=[notification()], bank=bank)
    )
    assert to_row_multiset(
        ageing_df.selectExpr("day(as_of)", "direction", "bucket", "open_amount")
    ) == multiset(
        *(
            (day, "BANK_SHORT", bucket, 100)
            for day, bucket in enumerate(["0", "1-3", "1-3", "1-3", "4-7"], 7)
        ),
        (13, "BANK_OVER", "0", 1),
        (14, "BANK_OVER", "1-3", 1),
    )


def test_difference_bridge_assigns_one_cause_per_reference(spark, tmp_path):
    def make_credit_record(reference, amount, **overrides):
        return record(
            narration=f"{WALLET_ACCOUNT}/{reference}", amount=amount, **overrides
        )

    previous_day_credit = make_credit_record(
        "late", 100, transaction_date=NOON - 24 * HOUR
    )
    data_dir = write_feeds(
        tmp_path,
        gateway=map(notification, ["same", "short", "late", "lost", None]),
        lines=make_statement_lines(
            make_credit_record("same", 100),
            make_credit_record("short", 90),
            previous_day_credit,
            make_credit_record("new", 7),
            make_credit_record("", 1),
        ),
    )
    assert to_row_multiset(
        tracker_difference_bridge(spark, data_dir), "cause", "difference"
    ) == multiset(
        ("MATCHED", 0),
        ("AMOUNT_DIFFERS", -10),
        ("TIMING", -100),
        ("GATEWAY_ONLY", -100),
        ("BANK_ONLY", 7),
        ("NO_REFERENCE", -99),
    )


def test_reversal_matches_by_id_then_by_amount_within_seven_day_lookback(
    spark, tmp_path
):
    reversals = [("R1", 20), ("by amount", 30), ("too old", 40), ("other kind", 50)]
    ledger = [
        entry("R1", 10, at=NOON - 999 * HOUR),
        entry("R1", 10, at=NOON + HOUR),
        entry("R2", 20),
        entry("R3", 30, at=NOON - 168 * HOUR),
        entry("R4", 40, at=NOON - 169 * HOUR),
        entry("R5", 50, comment=LOAN),
        *(entry(*reversal, comment=RECHARGE_REVERSAL) for reversal in reversals * 2),
    ]
    pairs_df = reversal_pairing(spark, write_feeds(tmp_path, ledger=ledger))
    assert to_row_multiset(
        pairs_df, "reversal_id", "matched_by", "original_at"
    ) == multiset(
        ("R1", "ID", NOON - 999 * HOUR),
        ("by amount", "AMOUNT", NOON - 168 * HOUR),
        ("too old", "NONE", None),
        ("other kind", "NONE", None),
    )


def test_control_totals_report_dropped_and_duplicated_amounts(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        clients=[owner()],
        ledger=[entry(amount=200), entry("R2", 7, wallet="unknown")],
        gateway=[notification("T1"), notification("T2")],
    )
    assert to_row_multiset(recon_control_totals(spark, data_dir)) == multiset(
        (DAY, "LEDGER", 2, 207, 400, 7, 200), (DAY, "GATEWAY", 2, 200, 200, 0, 0)
    )


def test_comment_variants_case_fold_only_ascii_letters(spark, tmp_path):
    variant = "wallet recharge by ecollection ✓"
    comments = (
        RECHARGE,
        variant,
        variant,
        RECHARGE.replace("i", "İ"),
        f"{RECHARGE} 2",
        None,
    )
    data_dir = write_feeds(
        tmp_path, ledger=[entry(comment=comment) for comment in comments]
    )
    assert to_row_multiset(comment_variants(spark, data_dir)) == multiset(
        (variant, RECHARGE, 2, 1, 200, DAY, DAY)
    )


def test_amounts_after_local_midnight_shift_to_next_day(spark, tmp_path):
    ledger = [
        entry(amount=1, at=datetime(2022, 8, 7, 18, 29, 59)),
        entry(amount=2, at=datetime(2022, 8, 7, 18, 30)),
    ]
    assert to_row_multiset(
        day_boundary_shift(spark, write_feeds(tmp_path, ledger=ledger))
    ) == multiset(("LEDGER", DAY, 3, 1, 0, 2), ("LEDGER", date(2022, 8, 8), 0, 2, 2, 0))


def test_validation_records_invalid_rows_with_failed_rules(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path, bank=[posting(), posting(), posting("", -1, flag=None)]
    )
    assert to_row_multiset(
        input_validation(spark, data_dir, str(tmp_path))
    ) == multiset((BANK, DAY, 3, 1, 0, 1, 1, 1, 1))
    [finding] = Table(spark, f"{tmp_path}/{FINDINGS_TABLE}").read().collect()
    assert finding.rules == ["missing_key", "bad_amount", "bad_code"]
    assert json.loads(finding.record)["amount"] == -1


def test_check_schema_rejects_missing_columns_and_type_mismatches(spark, small_dir):
    bank_df = read_bank(spark, small_dir).drop("rrn_num")
    with pytest.raises(SchemaError, match="rrn_num is missing.*amount is double"):
        check_schema(BANK, bank_df.withColumn("amount", bank_df.amount.cast("double")))
