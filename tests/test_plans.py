"""Tests for the output of multi-step jobs after reruns, failures and input changes."""

from __future__ import annotations

import csv
from datetime import date, datetime, timedelta
from itertools import product
from unittest.mock import patch

import pytest

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.plans.backfill import RECON_BY_DAY_TABLE, recon_backfill
from tallyhouse.plans.daily_run import RUN_DATE, TABLE_TOTAL_COLUMNS, DailyRun
from tallyhouse.plans.export import (
    EXPORT_TABLE,
    break_export,
    read_export,
    write_export,
)
from tallyhouse.plans.report_history import (
    REPORT_HISTORY_TOTALS_SQL,
    append_reports,
    get_history_tables,
    report_history_append,
)
from tallyhouse.plans.restatement import (
    RECON_LATE_RESTATEMENT_SQL,
    recon_late_restatement,
    restate,
)
from tallyhouse.reports.books import Books, arrived_on_time
from tallyhouse.reports.limits import LIMIT_FORMAT_SQL, LIMIT_TABLE
from tallyhouse.reports.summary import STATEMENT_SUMMARY_SQL, SUMMARY_TABLE
from tallyhouse.reports.three_way import (
    AMOUNT_COLUMNS,
    RECON_TABLE,
    RECON_THREE_WAY_SQL,
    TEXT_COLUMNS,
    find_recon_hot_keys,
    reconcile,
)
from tallyhouse.reports.tracker import CONTROL_TRACKER_SQL, TRACKER_TABLE
from tallyhouse.sources.feeds import read_statement_lines
from tallyhouse.sources.tables import DailyTable, Table
from tallyhouse.statements.ingest import LOG_TABLE, STATEMENT_INGEST_SQL
from tests.support import (
    DAY,
    NOON,
    multiset,
    with_read_counter,
    crash_on_write,
    entry,
    executed_plans,
    make_df,
    notification,
    owner,
    posting,
    to_row_multiset,
    run_sql,
    write_feeds,
)

NEXT_DAY = DAY + timedelta(days=1)
SQL_BY_TABLE = {
    LOG_TABLE: STATEMENT_INGEST_SQL,
    RECON_TABLE: RECON_THREE_WAY_SQL,
    SUMMARY_TABLE: STATEMENT_SUMMARY_SQL,
    LIMIT_TABLE: LIMIT_FORMAT_SQL,
    TRACKER_TABLE: CONTROL_TRACKER_SQL,
}


def list_partition_files(table_dir, day):
    return sorted(table_dir.glob(f"recon_date={day}/part-*"))


@pytest.fixture
def odd_dir(tmp_path):
    """Write five dated rows per book, including nulls, duplicates and late arrivals, plus one with a null date."""
    late_load_time = NOON + timedelta(days=2)
    day_before = NOON - timedelta(days=1)

    def make_edge_case_rows(make_row, undated_kwargs, earlier_kwargs):
        return [
            make_row(),
            make_row(),
            make_row(None, None),
            make_row(None, 7, loaded=late_load_time),
            make_row(loaded=late_load_time, **earlier_kwargs),
            make_row(**undated_kwargs),
        ]

    return write_feeds(
        tmp_path / "odd",
        ledger=make_edge_case_rows(entry, {"at": None}, {"at": day_before}),
        gateway=make_edge_case_rows(notification, {"at": None}, {"at": day_before}),
        bank=make_edge_case_rows(posting, {"day": None}, {"day": day_before.date()}),
        clients=[owner(), owner(), owner(retailer=None), owner(None)],
    )


def test_crashed_run_leaves_tables_intact_and_resumes_from_failed_step(
    spark, sample_dir, tmp_path
):
    DailyRun(spark, sample_dir, str(tmp_path)).run(DAY)
    with crash_on_write(SUMMARY_TABLE):
        DailyRun(spark, sample_dir, str(tmp_path)).run(RUN_DATE)

    job = DailyRun(spark, sample_dir, str(tmp_path))
    expected_dates = {name: DAY for name in TABLE_TOTAL_COLUMNS} | {
        SUMMARY_TABLE: DAY - timedelta(days=1)
    }
    assert to_row_multiset(job.status(), "table_name", "business_date") == multiset(
        *expected_dates.items()
    )

    committed_folders = job.tables[RECON_TABLE].folders()
    job.run(RUN_DATE, resume=True)
    assert job.tables[RECON_TABLE].folders() == committed_folders
    for name, sql in SQL_BY_TABLE.items():
        assert to_row_multiset(job.tables[name].read()) == to_row_multiset(
            run_sql(sql, sample_dir)
        )


def test_rerun_overwrites_all_tables_even_with_empty_input(
    spark, sample_dir, empty_dir, tmp_path
):
    DailyRun(spark, sample_dir, str(tmp_path)).run(RUN_DATE)
    job = DailyRun(spark, empty_dir, str(tmp_path))
    job.run(RUN_DATE)
    assert to_row_multiset(job.status()) == multiset(
        *((name, DAY, 0, 0) for name in TABLE_TOTAL_COLUMNS)
    )


@pytest.mark.parametrize(
    "corrected, expected", [([posting(amount=3)], [(DAY, 3)]), ([], [])]
)
def test_backfill_overwrites_only_partitions_in_date_range(
    spark, tmp_path, corrected, expected
):
    original_dir = write_feeds(
        tmp_path / "before", bank=[posting(amount=1), posting(amount=2, day=NEXT_DAY)]
    )
    recon_backfill(spark, original_dir, output_dir=str(tmp_path))
    files_before = list_partition_files(tmp_path / RECON_BY_DAY_TABLE, NEXT_DAY)

    corrected_dir = write_feeds(
        tmp_path / "after", bank=[*corrected, posting(amount=4, day=NEXT_DAY)]
    )
    result_df = recon_backfill(spark, corrected_dir, DAY, DAY, str(tmp_path))
    assert to_row_multiset(result_df, "recon_date", "bank_amount") == multiset(
        *expected, (NEXT_DAY, 2)
    )
    assert list_partition_files(tmp_path / RECON_BY_DAY_TABLE, NEXT_DAY) == files_before


def test_restatement_rewrites_only_partitions_with_late_rows(spark, tmp_path):
    cutoff = datetime(2022, 8, 8, 6)
    bank = [
        posting(amount=1, loaded=cutoff - timedelta(microseconds=1)),
        posting(amount=2, loaded=cutoff),
        posting(amount=4, loaded=cutoff, day=NEXT_DAY),
    ]
    books = Books.read(spark, write_feeds(tmp_path, bank=bank))
    table = DailyTable(spark, f"{tmp_path}/days")
    changes = Table(spark, f"{tmp_path}/changes")
    table.replace_days(reconcile(books.where(arrived_on_time())))
    files_before = list_partition_files(tmp_path / "days", NEXT_DAY)

    restate(books, table, changes)
    assert to_row_multiset(
        changes.read(), "change", "copies", "bank_amount"
    ) == multiset(("REMOVED", 1, 1), ("ADDED", 1, 3))
    assert to_row_multiset(table.read(), "recon_date", "bank_amount") == multiset(
        (DAY, 3), (NEXT_DAY, 4)
    )
    assert list_partition_files(tmp_path / "days", NEXT_DAY) == files_before

    files_before = list_partition_files(tmp_path / "days", "*")
    restate(books, table, changes, loaded_since=cutoff + timedelta(hours=1))
    assert (
        changes.read().isEmpty()
        and list_partition_files(tmp_path / "days", "*") == files_before
    )


def test_restatement_scans_books_once_for_both_versions(spark, odd_dir):
    books, rows_read = with_read_counter(Books.read(spark, odd_dir))
    with patch.object(Books, "read", return_value=books), executed_plans(
        spark
    ) as plans:
        changes = to_row_multiset(recon_late_restatement(spark, odd_dir))
    assert changes and changes == to_row_multiset(
        run_sql(RECON_LATE_RESTATEMENT_SQL, odd_dir)
    )
    assert rows_read.value == 3 * 5
    assert sum("Sample" in plan for plan in plans) == 1


def test_hot_keys_from_full_books_are_reusable_for_filtered_books(spark, odd_dir):
    books = Books.read(spark, odd_dir)
    hot_keys = find_recon_hot_keys(books, rows_per_task=1)
    on_time_books = books.where(arrived_on_time())
    assert hot_keys.keys() == {"request", "reference"}
    assert to_row_multiset(reconcile(on_time_books, 1, hot_keys)) == to_row_multiset(
        reconcile(on_time_books)
    )


def test_history_load_appends_new_days_and_preserves_existing_days(spark, tmp_path):
    history_tables = get_history_tables(spark, str(tmp_path))
    for name, bank in {
        "first": [posting(amount=1)],
        "second": [posting(), posting(amount=2, day=NEXT_DAY)],
    }.items():
        data_dir = write_feeds(tmp_path / name, bank=bank)
        append_reports(
            Books.read(spark, data_dir),
            read_statement_lines(spark, data_dir),
            history_tables,
        )
    assert to_row_multiset(
        history_tables[RECON_TABLE].read(), "recon_date", "bank_amount"
    ) == multiset((DAY, 1), (NEXT_DAY, 2))


def test_history_append_scans_books_once_for_all_loads_and_reports(spark, odd_dir):
    books, rows_read = with_read_counter(Books.read(spark, odd_dir))
    with patch.object(Books, "read", return_value=books):
        totals = to_row_multiset(report_history_append(spark, odd_dir))
    assert totals and totals == to_row_multiset(
        run_sql(REPORT_HISTORY_TOTALS_SQL, odd_dir)
    )
    assert rows_read.value == 3 * 5


def test_repeated_history_load_does_not_recompute_reports(spark, sample_dir, tmp_path):
    inputs = Books.read(spark, sample_dir), read_statement_lines(spark, sample_dir)
    append_reports(*inputs, get_history_tables(spark, str(tmp_path)), DAY, DAY)
    history_tables = get_history_tables(spark, str(tmp_path))
    with executed_plans(spark) as plans:
        append_reports(*inputs, history_tables, DAY, DAY)
    assert not any("WriteFiles" in plan for plan in plans)
    for name, table in history_tables.items():
        assert to_row_multiset(table.read().drop("recon_date")) == to_row_multiset(
            run_sql(SQL_BY_TABLE[name], sample_dir)
        )


def test_export_writes_standard_csv_that_round_trips(spark, tmp_path):
    references = [
        "007",
        " padded ",
        'a "quoted", one',
        '"',
        "two\nlines",
        "cr\r",
        "\r\n",
        "é😀",
        "\\",
        "#",
        "null",
        "",
    ]
    stale_dir = write_feeds(
        tmp_path / "stale", bank=[posting("stale"), posting(day=date(2022, 8, 1))]
    )
    breaks = [posting(text, "0.10") for text in [*references, None]]
    data_dir = write_feeds(tmp_path / "data", bank=[*breaks, posting("balanced", 0)])
    break_export(spark, stale_dir, str(tmp_path))
    exported_df = break_export(spark, data_dir, str(tmp_path))

    assert to_row_multiset(exported_df, "bank_rrn_num") == multiset(
        *((text,) for text in [*references, None])
    )
    [csv_path] = list_partition_files(tmp_path / EXPORT_TABLE, "*")
    with csv_path.open(newline="", encoding="utf-8") as text:
        written = [
            (row["bank_rrn_num"], row["bank_amount"]) for row in csv.DictReader(text)
        ]
    assert multiset(*written) == multiset(
        *((text, "0.10") for text in [*references, ""])
    )


def test_export_round_trips_special_characters_in_all_text_columns(spark, tmp_path):
    characters = ' \t\r\n\0",\\#a\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(characters, repeat=length)
    ]
    df = make_df(spark, "text", zip([*texts, None, "long " * 300_000])).selectExpr(
        f"DATE '{DAY}' AS recon_date",
        *(f"text AS {name}" for name in TEXT_COLUMNS),
        *(f"cast(-1 AS {TOTAL_TYPE}) AS {name}" for name in AMOUNT_COLUMNS),
    )
    write_export(df, str(tmp_path))
    written = to_row_multiset(df)
    read_back = to_row_multiset(read_export(spark, str(tmp_path)))
    assert [
        row[1][:9] for row in written - read_back
    ] == [] and read_back.total() == written.total()
