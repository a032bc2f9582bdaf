"""Tests for streaming jobs, restarted from their checkpoint after each data delivery."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import stream
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.alerts import close_alerts
from tallyhouse.streaming.landing import STATEMENT_FILES, start_stream
from tests.support import (
    DAY,
    FEEDS,
    NOON,
    make_feed_arrow_table,
    multiset,
    crash_on_write,
    entry,
    notification,
    owner,
    posting,
    record,
    to_row_multiset,
    make_statement_path,
    write_csv,
    write_feeds,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        write_feeds(folder, clients=[owner(), owner(retailer="undated", since=None)])
        for name in (*FEEDS.values(), STATEMENT_FILES):
            (folder / name).mkdir()

    def deliver(self, **feeds):
        for name, rows in feeds.items():
            pq.write_table(
                make_feed_arrow_table(FEEDS[name], rows), self.folder / "incoming"
            )
            (self.folder / "incoming").rename(
                self.folder / FEEDS[name] / f"{uuid.uuid4()}.parquet"
            )

    def run(self, job, **feeds):
        """Write the input rows, run the job until all available data is processed, and return its output table."""
        self.deliver(**feeds)
        return (
            start_stream(self.spark, job, str(self.folder), self.output).wait().read()
        )

    def run_and_close(self, job, **feeds):
        self.deliver(**feeds)
        return stream(self.spark, job, str(self.folder), self.output)

    def side_table(self, name):
        return Table(self.spark, f"{self.output}/{name}").read()


@pytest.fixture
def landing(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_statement_files_are_loaded_exactly_once_after_crash(landing):
    statement_dir = landing.folder / STATEMENT_FILES
    late_day = date(2022, 7, 1)
    write_csv(
        statement_dir,
        make_statement_path(),
        record(),
        record(),
        record(narration="other account"),
    )
    landing.run("statement_log")
    write_csv(
        statement_dir,
        make_statement_path(late_day),
        record(),
        record(amount="made-up fault"),
    )
    with crash_on_write("live_statement_log"):
        landing.run("statement_log")

    assert to_row_multiset(landing.run("statement_log"), "file_day") == multiset(
        (DAY,), (DAY,), (late_day,)
    )
    assert to_row_multiset(
        landing.side_table("live_statement_log_rejects"), "line_no", "reason"
    ) == multiset((3, "amount"))


def test_line_numbers_are_preserved_across_file_splits(landing):
    malformed_lines = [f"{line_no},made-up fault" for line_no in range(2, 900)]
    for account in "12":
        write_csv(
            landing.folder / STATEMENT_FILES,
            make_statement_path(account=account),
            *malformed_lines,
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(landing.spark, small_split_conf):
        assert landing.run("statement_log").isEmpty()
    rejects = to_row_multiset(
        landing.side_table("live_statement_log_rejects"), "line_no", "line"
    )
    assert rejects == dict.fromkeys(enumerate(malformed_lines, 2), 2)


def test_dedup_drops_retries_regardless_of_delay_and_emits_changes(landing):
    late_load_time = NOON + 9999 * HOUR
    undated = notification(None, None, at=None)
    landing.run(
        "dedup", gateway=[notification(loaded=NOON + HOUR), notification(), undated]
    )
    retries = [
        notification(loaded=late_load_time),
        undated,
        notification(status="RETURNED", loaded=late_load_time),
    ]
    assert to_row_multiset(
        landing.run("dedup", gateway=retries),
        "transfer_unique_no",
        "status",
        "first_loaded_at",
    ) == multiset(
        ("T1", "CREDITED", NOON),
        (None, "CREDITED", NOON),
        ("T1", "RETURNED", late_load_time),
    )


def test_batch_replay_is_idempotent_after_post_write_crash(landing):
    with crash_on_write("clean_notifications", once_written=True):
        landing.run("dedup", gateway=[notification("T1")])
    deduplicated_df = landing.run(
        "dedup", gateway=[notification("T1"), notification("T2")]
    )
    assert to_row_multiset(deduplicated_df, "transfer_unique_no") == multiset(
        ("T1",), ("T2",)
    )


def test_backlog_is_processed_in_bounded_micro_batches(landing):
    for transfer_id in "abc":
        landing.deliver(gateway=[notification(transfer_id)])
    table = start_stream(
        landing.spark, "dedup", str(landing.folder), landing.output, max_batch_bytes=1
    ).wait()
    assert (table.read().count(), len(table.folders())) == (3, 3)


def test_lateness_is_evaluated_per_row_even_after_future_dated_event(landing):
    future_time = datetime(2099, 1, 1)
    next_noon = NOON + 24 * HOUR
    landing.run(
        "hourly_figures",
        gateway=[notification(amount=1), notification(at=future_time, loaded=NOON)],
    )
    landing.run(
        "hourly_figures",
        gateway=[notification(amount=2, at=NOON + HOUR - TICK, loaded=next_noon)],
    )
    boundary_rows = [
        notification(amount=4, loaded=next_noon),
        notification(amount=8, loaded=next_noon + TICK),
    ]
    assert to_row_multiset(
        landing.run("hourly_figures", gateway=boundary_rows)
    ) == multiset((NOON, "UPI", 3, 7, 4, 1), (future_time, "UPI", 1, 100, 100, 100))
    assert to_row_multiset(
        landing.side_table("late_notifications"), "transfer_amt"
    ) == multiset((8,))


def test_late_transfer_merges_two_bursts_before_either_is_emitted(landing):
    def make_transfers(*minutes, delay=0 * HOUR):
        return [
            notification(str(n), at=NOON + n * MINUTE, loaded=NOON + n * MINUTE + delay)
            for n in minutes
        ]

    isolated_transfer = notification("alone", at=NOON + 19 * MINUTE + TICK)
    assert landing.run(
        "bursts", gateway=[*make_transfers(0, 1, 2, 12, 13, 14), isolated_transfer]
    ).isEmpty()
    assert landing.run(
        "bursts",
        gateway=make_transfers(7, 14, delay=24 * HOUR)
        + make_transfers(8, delay=25 * HOUR),
    ).isEmpty()
    assert to_row_multiset(
        landing.run("bursts", gateway=make_transfers(9999))
    ) == multiset(("A", NOON, NOON + 14 * MINUTE, 7, 700))


def test_close_flushes_open_bursts_without_duplicates_on_restart(landing):
    def make_transfers(*minutes):
        return [notification(str(n), at=NOON + n * MINUTE) for n in minutes]

    def collect_windows(bursts_df):
        return to_row_multiset(
            bursts_df.selectExpr(
                "minute(burst_start)", "minute(burst_end)", "transfers"
            )
        )

    assert collect_windows(
        landing.run_and_close("bursts", gateway=make_transfers(1, 2, 3, 12, 13, 14))
    ) == multiset((1, 3, 3), (12, 14, 3))
    # The last transfer advances the watermark into the burst, so the burst is stored in state as two parts.
    assert collect_windows(
        landing.run_and_close("bursts", gateway=make_transfers(8, 25 * 60 + 10))
    ) == multiset((1, 14, 7))
    assert collect_windows(
        landing.run("bursts", gateway=make_transfers(15, 9999))
    ) == multiset((1, 15, 8))


def test_recharge_is_confirmed_regardless_of_feed_arrival_order(landing):
    def make_recharge(delay, request="R1", wallet="W1"):
        return entry(request, wallet=wallet, at=NOON + delay)

    initial_recharges = [
        make_recharge(-TICK),
        make_recharge(HOUR),
        make_recharge(HOUR + TICK),
        make_recharge(MINUTE, "too late"),
    ]
    assert landing.run(
        "confirmations", ledger=initial_recharges, gateway=[notification(request="R2")]
    ).isEmpty()
    confirmed_df = landing.run(
        "confirmations",
        gateway=[
            notification(loaded=NOON + 48 * HOUR),
            notification(request="too late", loaded=NOON + 49 * HOUR),
        ],
        ledger=[make_recharge(HOUR), make_recharge(0 * HOUR, "R2", "unlisted")],
    )
    assert to_row_multiset(
        confirmed_df, "request_id", "transfer_date", "retailer_id"
    ) == multiset(("R1", NOON + HOUR, "A"), ("R2", NOON, None))


def test_confirmations_are_deduplicated_across_files_and_batches(landing):
    for file_count in (2, 6):
        for _ in range(file_count):
            landing.deliver(gateway=[notification()] * 100, ledger=[entry()] * 100)
        assert landing.run("confirmations").count() == 1


def test_alert_waits_for_both_feeds_fires_once_and_is_never_retracted(landing):
    deadline = NOON + 48 * HOUR
    after_deadline = NOON + 60 * HOUR
    landing.run(
        "alerts",
        gateway=map(notification, ["in time", "overdue"]),
        bank=[posting("paid first")],
    )
    post_deadline_rows = [
        notification(transfer_id, loaded=after_deadline)
        for transfer_id in ("paid first", "last")
    ]
    assert landing.run("alerts", gateway=post_deadline_rows).isEmpty()
    with crash_on_write("waiting_transfers"):
        landing.run(
            "alerts",
            bank=[
                posting("in time", loaded=deadline),
                posting("overdue", loaded=deadline + TICK),
            ],
        )

    overdue_alert = "overdue", NOON, deadline, 100
    assert to_row_multiset(
        landing.run(
            "alerts",
            gateway=[notification("overdue", loaded=after_deadline + 99 * HOUR)],
        )
    ) == multiset(overdue_alert)
    for _ in range(2):
        alerts_table = close_alerts(landing.spark, landing.output)
        assert to_row_multiset(alerts_table.read()) == multiset(
            overdue_alert, ("last", after_deadline, after_deadline + 48 * HOUR, 100)
        )


def test_idle_bank_feed_delays_alerts_only_by_grace_period(landing):
    active_stream = start_stream(
        landing.spark,
        "alerts",
        str(landing.folder),
        landing.output,
        every=timedelta(seconds=0.1),
    )
    try:
        for hours, expected_count in [(0, 0), (54, 0), (55, 1)]:
            landing.deliver(gateway=[notification(str(hours), at=NOON + hours * HOUR)])
            assert active_stream.catch_up().read().count() == expected_count
    finally:
        active_stream.stop()
    alerts_df = landing.run_and_close(
        "alerts", gateway=[notification("last", at=NOON + 103 * HOUR)]
    )
    assert to_row_multiset(alerts_df, "transfer_unique_no") == multiset(("0",), ("54",))


def test_row_updates_tracker_for_its_event_date_regardless_of_delay(landing):
    assert to_row_multiset(landing.run("tracker", ledger=[entry()])) == multiset(
        (DAY, 100, None, None, None, None)
    )
    write_csv(
        landing.folder / STATEMENT_FILES, make_statement_path(), record(amount=250)
    )
    tracker_df = landing.run("tracker", ledger=[entry(loaded=NOON + 9999 * HOUR)])
    assert to_row_multiset(tracker_df) == multiset((DAY, 200, None, 250, 50, None))


def test_reference_transitions_through_reconciliation_states(landing):
    transitions = {
        "AWAITING_GATEWAY": {"bank": [posting(amount=60)]},
        "AMOUNT_DIFFERS": {"gateway": [notification(loaded=NOON + HOUR)]},
        "MATCHED": {
            "bank": [posting(amount=40)],
            "gateway": [notification(status="PENDING")],
        },
        "AWAITING_BANK": {"bank": [posting(flag="D")]},
        "VOID": {"gateway": [notification(status="RETURNED", loaded=NOON + HOUR)]},
    }
    for expected_state, feeds in transitions.items():
        assert to_row_multiset(
            landing.run("recon_state", **feeds), "reference", "state"
        ) == multiset(("T1", expected_state))
