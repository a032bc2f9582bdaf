"""Merged tables reach the same final state regardless of how their input is batched, ordered or replayed."""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise

from tallyhouse.breaks.balances import get_balance_movements
from tallyhouse.registers.gateway_status import (
    CURRENT_GATEWAY_STATUS_SQL,
    merge_notifications,
)
from tallyhouse.registers.open_items import (
    OPEN_ITEMS_SQL,
    merge_movements,
    open_items_merge,
)
from tallyhouse.registers.postings import MERGED_POSTINGS_SQL, merge_statements
from tallyhouse.registers.wallet_owners import merge_owners
from tallyhouse.sources.feeds import (
    CLIENTS,
    read_bank,
    read_gateway,
    read_statement_lines,
)
from tallyhouse.sources.tables import Table
from tallyhouse.statements.records import IS_RECORD
from tests.support import (
    multiset,
    crash_on_write,
    make_feed_df,
    notification,
    owner,
    posting,
    to_row_multiset,
    run_sql,
    write_feeds,
)


def test_gateway_status_merge_is_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    gateway_df = read_gateway(spark, awkward_dir)
    for bucket in (2, 0, 2, 1):
        status_table = merge_notifications(
            gateway_df.where(f"pmod(hash(loaded_at), 3) = {bucket}"), str(tmp_path)
        )
    assert to_row_multiset(status_table.read()) == to_row_multiset(
        run_sql(CURRENT_GATEWAY_STATUS_SQL, awkward_dir)
    )
    rejected_df = Table(spark, f"{status_table.path}_rejects").read()
    assert to_row_multiset(rejected_df) == to_row_multiset(
        gateway_df.where("transfer_unique_no IS NULL")
    )


def test_each_record_is_merged_or_rejected_exactly_once_after_crash(
    spark, awkward_dir, tmp_path
):
    lines_df = read_statement_lines(spark, awkward_dir)
    merge_statements(lines_df.where("file_path >= '2022/08/07'"), str(tmp_path))
    with crash_on_write("statement_postings"):
        merge_statements(lines_df, str(tmp_path), delivered_before=date(2022, 8, 3))
    postings_table = merge_statements(lines_df, str(tmp_path))

    expected = run_sql(MERGED_POSTINGS_SQL, awkward_dir)
    assert to_row_multiset(
        postings_table.read(), *expected.column_names
    ) == to_row_multiset(expected)
    rejected_count = Table(spark, f"{postings_table.path}_rejects").read().count()
    assert (
        sum(expected["copies"].to_pylist()) + rejected_count
        == lines_df.where(IS_RECORD).count()
    )


def test_late_owner_assignment_splits_existing_validity_period(spark, tmp_path):
    january, february, march = (datetime(2022, month, 1) for month in (1, 2, 3))
    batches = [owner(since=january), owner(since=march), owner("W2", since=march)], [
        owner("W1", "B", february)
    ]
    for batch in (*batches, batches[1]):
        history_table = merge_owners(make_feed_df(spark, CLIENTS, batch), str(tmp_path))
    assert to_row_multiset(history_table.read()) == multiset(
        ("W1", january, "A", february, False),
        ("W1", february, "B", march, False),
        ("W1", march, "A", None, True),
        ("W2", march, "A", None, True),
    )


def test_daily_merges_open_update_close_and_reopen_breaks(spark, tmp_path):
    def august(day):
        return date(2022, 8, day)

    data_dir = write_feeds(
        tmp_path,
        gateway=[notification("slow"), notification("lost"), notification("prompt")],
        bank=[
            posting("prompt"),
            posting("slow", 60, day=august(8)),
            posting("slow", 40, day=august(9)),
            posting("slow", 5, day=august(10), flag="D"),
        ],
    )
    movements_df = get_balance_movements(
        read_gateway(spark, data_dir), read_bank(spark, data_dir)
    )
    for day in (6, 7, 8, 8, 7, 9, 10):
        open_items_table = merge_movements(
            movements_df.where(movements_df.day == august(day)), str(tmp_path)
        )
    assert to_row_multiset(open_items_table.read()) == multiset(
        ("slow", august(7), august(9), -100, -40),
        ("slow", august(10), None, -5, -5),
        ("lost", august(7), None, -100, -100),
    )


def test_incremental_merge_matches_full_load_after_crash(spark, sample_dir, tmp_path):
    movements_df = get_balance_movements(
        read_gateway(spark, sample_dir), read_bank(spark, sample_dir)
    )
    cutoff_dates = [
        "2022-07-01",
        "2022-08-08",
        "2022-08-09",
        "2022-08-10",
        "2022-09-01",
    ]
    for since, until in pairwise(cutoff_dates):
        batch_df = movements_df.where(
            f"loaded_at >= '{since} 06:00' AND loaded_at < '{until} 06:00'"
        )
        if since == "2022-08-09":
            with crash_on_write("open_items_journal"):
                merge_movements(batch_df, str(tmp_path))
        open_items_table = merge_movements(batch_df, str(tmp_path))
    assert to_row_multiset(open_items_table.read()) == to_row_multiset(
        run_sql(OPEN_ITEMS_SQL, sample_dir)
    )


def test_future_dated_row_does_not_block_merges_and_late_row_retracts_break(
    spark, tmp_path
):
    far_future = datetime(2099, 1, 1)
    next_day = date(2022, 8, 8)
    gateway = [notification("slow"), notification("late")]
    bank = [posting("odd", day=far_future.date(), at=far_future)]
    open_items_merge(
        spark,
        write_feeds(tmp_path / "first", gateway=gateway, bank=bank),
        str(tmp_path),
    )
    bank += [
        posting("slow", day=next_day),
        posting("late", loaded=datetime(2022, 8, 20)),
    ]
    open_items_df = open_items_merge(
        spark,
        write_feeds(tmp_path / "second", gateway=gateway, bank=bank),
        str(tmp_path),
    )
    assert to_row_multiset(open_items_df, "reference", "closed_on") == multiset(
        ("odd", None), ("slow", next_day)
    )
