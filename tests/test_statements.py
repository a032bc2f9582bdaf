"""Tests for parsing, reading and loading statement files. Malformed lines are synthetic and deliberately corrupted."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from tallyhouse.config import WALLET_ACCOUNT, ReportSettings
from tallyhouse.session import session_settings
from tallyhouse.sources.feeds import STATEMENT_LINES
from tallyhouse.sources.statement_files import read_statement_files
from tallyhouse.sources.tables import Table
from tallyhouse.statements.balance_check import find_balance_gaps
from tallyhouse.statements.file_audit import audit_files
from tallyhouse.statements.history import append_statements
from tallyhouse.statements.ingest import REJECTS_TABLE, statement_ingest
from tallyhouse.statements.quarantine import QUARANTINE_TABLE, quarantine_replay
from tallyhouse.statements.records import (
    FIELDS,
    FILE_SCHEMA,
    NARRATION_PIECES,
    good_records,
    parse_records,
    get_rejected_records,
)
from tests import brute_force
from tests.support import (
    DAY,
    HEADER,
    NOON,
    multiset,
    crash_on_write,
    make_feed_df,
    get_final_plan,
    to_decimal,
    record,
    to_row_multiset,
    make_statement_lines,
    make_statement_path,
    write_csv,
    write_feeds,
)


def make_lines_df(spark, *files):
    return make_feed_df(
        spark, STATEMENT_LINES, (line for file in files for line in file)
    )


def test_valid_record_is_cast_to_schema_types(spark, tmp_path):
    line = record(
        value_date="2022-08-08 23:59:59",
        cheque_number="007",
        amount="-1.5",
        urn='" 1,""2"" "',
    )
    ingested_df = statement_ingest(
        spark, write_feeds(tmp_path, lines=make_statement_lines(line))
    )
    assert ingested_df.first().asDict() == {
        "transaction_date": NOON,
        "cod_account_number": 77,
        "narration": f"{WALLET_ACCOUNT}/T1/1000000001/A",
        "value_date": date(2022, 8, 8),
        "cheque_number": "007",
        "drcr_flag": "C",
        "amount": to_decimal("-1.50"),
        "date_post": DAY,
        "running_balance": to_decimal(100),
        "urn": ' 1,"2" ',
        "bank_reference_number": "BK1",
        "txns_id": WALLET_ACCOUNT,
        "rrn_num": "T1",
        "mobile_num": "1000000001",
        "aggent_id": "A",
    }


def test_rejection_reason_is_first_validation_error(spark):
    invalid_amounts = '"1,000"', "1e3", "+1", " 1", "1.", ".5", "1.234", "٣", "1" * 17
    expected_reasons = {
        record(): None,
        "1": None,
        record() + ",surplus,fields": None,
        record(amount='""', narration="back\\slash\\"): None,
        record(narration='"' + 'long ""é"", ' * 20_000 + '"'): None,
        record(narration='a"b'): "quoting",
        record(narration='"open'): "quoting",
        record(narration='"a"b', amount="x"): "quoting",
        record() + ',"open': "quoting",
        HEADER: "transaction_date",
        record(transaction_date="2022-02-30 10:00:00"): "transaction_date",
        record(transaction_date="2022-08-07T10:00:00"): "transaction_date",
        record(transaction_date="2022-08-07 10:00:60", amount="x"): "transaction_date",
        record(cod_account_number="1" * 19): "cod_account_number",
        record(narration="bare,comma"): "value_date",
        record(value_date="2022-08-07 24:00:00"): "value_date",
        record(date_post="2022-8-7"): "date_post",
        record(running_balance="1.00 CR"): "running_balance",
        **{record(amount=text): "amount" for text in invalid_amounts},
    }
    parsed_df = parse_records(
        make_lines_df(spark, make_statement_lines("", *expected_reasons))
    )
    assert to_row_multiset(parsed_df, "line", "reason") == multiset(
        *expected_reasons.items()
    )


def test_parsing_matches_reference_parser_on_fuzzed_lines(spark):
    rng = random.Random(0)

    def corrupt_line(line):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line))
            noise = rng.choice([*'0123456789,,"" .-:+TZe\\\t\r\0٣😀', "", '""'])
            line = line[:pos] + noise + line[pos + rng.choice([0, 1, 1, 1, 9]) :]
        return line

    def get_expected_row(line):
        fields = brute_force.split_fields(line)
        values = dict.fromkeys(FILE_SCHEMA)
        for name, text in zip(FILE_SCHEMA, fields or (), strict=False):
            try:
                values[name] = text and brute_force.parse_typed_value(
                    text, FILE_SCHEMA[name]
                )
            except ValueError:
                return line, name
        return (
            (line, *(values[name] for name in FIELDS)) if fields else (line, "quoting")
        )

    valid_lines = record(), record(
        narration='"a,""b"""',
        value_date="2024-02-29 23:59:59",
        amount='"-' + "9" * 16 + '"',
    )
    fuzzed_lines = [corrupt_line(line) for line in valid_lines * 10_000]
    parsed_df = parse_records(make_lines_df(spark, make_statement_lines(*fuzzed_lines)))
    valid_rows = to_row_multiset(parsed_df.where("reason IS NULL"), "line", *FIELDS)
    assert len(valid_rows) > 1000 and valid_rows + to_row_multiset(
        get_rejected_records(parsed_df), "line", "reason"
    ) == multiset(*map(get_expected_row, fuzzed_lines))


def test_custom_date_format_is_parsed_only_when_configured(spark, tmp_path):
    day_first_line = record(
        transaction_date="06/08/2022 09:30:00", value_date="08/08/2022", date_post=""
    )
    data_dir = write_feeds(
        tmp_path,
        lines=make_statement_lines(day_first_line, record(value_date="31/02/2022")),
    )
    assert statement_ingest(spark, data_dir).isEmpty()
    ingested_df = statement_ingest(
        spark, data_dir, settings=ReportSettings(date_format="dd/MM/yyyy")
    )
    assert to_row_multiset(
        ingested_df, "transaction_date", "value_date", "date_post"
    ) == multiset((datetime(2022, 8, 6, 9, 30), date(2022, 8, 8), None))


def test_narration_splits_into_four_columns(spark):
    narrations = "a/b", "a//c/", "a/b/c/d/e", " a ", ""
    lines_df = make_lines_df(
        spark, make_statement_lines(*(record(narration=text) for text in narrations))
    )
    assert to_row_multiset(good_records(lines_df), *NARRATION_PIECES) == multiset(
        ("a", "b", None, None),
        ("a", "", "c", ""),
        ("a", "b", "c", "d"),
        (" a ", None, None, None),
        (None,) * 4,
    )


def test_ingest_reads_csv_files_for_one_day_and_rejects_invalid_records(
    spark, tmp_path
):
    input_dir = tmp_path / "bank files+"
    output_dir = str(tmp_path / "out")
    invalid_line = record(amount="n/a")
    non_wallet_lines = record(narration=f" {WALLET_ACCOUNT}/T"), record(narration="")
    write_csv(
        input_dir,
        make_statement_path(),
        record(amount=1),
        record(amount=1),
        "",
        invalid_line,
        *non_wallet_lines,
        line_break="\r\n",
    )
    write_csv(
        input_dir,
        "2022/08/07/second.csv",
        record(amount=2, transaction_date="2022-08-01 00:00:00"),
    )
    write_csv(input_dir, "2022/08/07/notes.txt", record(amount=3))
    write_csv(input_dir, make_statement_path(date(2022, 8, 8)), record(amount=4))

    for _ in range(2):
        ingested_df = statement_ingest(spark, "unused", DAY, output_dir, str(input_dir))
        assert to_row_multiset(ingested_df, "amount") == multiset((1,), (1,), (2,))
    assert to_row_multiset(
        Table(spark, f"{output_dir}/{REJECTS_TABLE}").read()
    ) == multiset((make_statement_path(), 5, invalid_line, "amount"))
    assert statement_ingest(
        spark, "unused", date(2022, 8, 9), output_dir, str(input_dir)
    ).isEmpty()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    write_csv(tmp_path, make_statement_path(), *map(str, range(2, 3000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_statement_files(spark, str(tmp_path))
    assert to_row_multiset(lines_df, "line_no", "line") == multiset(
        (1, HEADER), *((line_no, str(line_no)) for line_no in range(2, 3000))
    )


def test_parsing_uses_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_final_plan(
        good_records(spark.read.parquet(f"{small_dir}/{STATEMENT_LINES}.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_replay_releases_repairable_records_and_keeps_others_quarantined(
    spark, tmp_path
):
    lines = make_statement_lines(
        record(),
        record(
            transaction_date="06/08/2022 09:30",
            amount='"1,00,000.50"',
            running_balance='"2,000 CR"',
        ),
        record(transaction_date="31/02/2022 09:30"),
        record(running_balance="1 CR CR"),
        record(amount='"1,000'),
    )
    released_df = quarantine_replay(
        spark, write_feeds(tmp_path, lines=lines), str(tmp_path)
    )
    assert to_row_multiset(
        released_df, "line_no", "transaction_date", "amount", "running_balance"
    ) == multiset((3, datetime(2022, 8, 6, 9, 30), to_decimal("100000.50"), 2000))
    assert to_row_multiset(
        Table(spark, f"{tmp_path}/{QUARANTINE_TABLE}").read(), "line_no"
    ) == multiset((4,), (5,), (6,))


def test_history_loads_each_file_exactly_once_after_crash(spark, tmp_path):
    file_a, file_b, file_c = (
        make_statement_lines(
            record(urn=name), record(urn=name), record(amount=name), path=name
        )
        for name in "abc"
    )
    append_statements(make_lines_df(spark, file_a), str(tmp_path))
    with crash_on_write("statement_history"):
        append_statements(make_lines_df(spark, file_a, file_b), str(tmp_path))
    for _ in range(2):
        history_table = append_statements(
            make_lines_df(spark, file_a, file_b, file_c), str(tmp_path)
        )

    assert to_row_multiset(history_table.read(), "urn", "file_day") == multiset(
        *((name, None) for name in "aabbcc")
    )
    assert to_row_multiset(
        Table(spark, f"{history_table.path}_rejects").read(), "file_path"
    ) == multiset(("a",), ("b",), ("c",))


@pytest.mark.parametrize("lines_per_task", [1, 2, 1000])
def test_running_balance_is_checked_across_blocks_and_files(spark, lines_per_task):
    def make_file_lines(day, *postings):
        records = (
            record(drcr_flag=flag, amount=amount, running_balance=balance)
            for flag, amount, balance in postings
        )
        return make_statement_lines(
            *records, path=make_statement_path(date(2022, 8, day))
        )

    lines_df = make_lines_df(
        spark,
        make_file_lines(
            1,
            ("C", 5, 500),
            ("D", 100, 400),
            ("c", 7, 407),
            ("C", 10, 417),
            ("C", 10, 417),
        ),
        make_file_lines(2, ("C", 3, 420), ("C", 1, 421)),
        make_file_lines(4, ("D", 1, 420.01)),
    )
    gaps_df = find_balance_gaps(good_records(lines_df), lines_per_task)
    assert to_row_multiset(gaps_df, "line_no", "gap") == multiset(
        (5, 7), (6, -10), (2, to_decimal("0.01"))
    )


def test_audit_reports_missing_files_late_files_and_invalid_records(spark):
    def make_file_lines(day, account, delivered_at, *records):
        return make_statement_lines(
            *records,
            path=make_statement_path(date(2022, 8, day), account),
            delivered=delivered_at,
        )

    lines_df = make_lines_df(
        spark,
        make_file_lines(
            1, "007", datetime(2022, 8, 2, 5, 59, 59), record(), "", record(amount="x")
        ),
        make_file_lines(3, "008", datetime(2022, 8, 4, 6)),
        make_statement_lines(record(), path="2022/08/09/other_009.csv"),
    )
    audit_df = audit_files(lines_df).selectExpr(
        "account", "day(file_day)", "good_records", "bad_records", "status"
    )
    assert to_row_multiset(audit_df) == multiset(
        ("007", 1, 1, 1, "ON_TIME"),
        ("008", 3, 0, 0, "LATE"),
        *(
            (account, day, 0, 0, "MISSING")
            for account, day in [("007", 2), ("007", 3), ("008", 1), ("008", 2)]
        ),
    )
