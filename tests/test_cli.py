"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.sources.statement_files import MissingStatementError
from tallyhouse.sources.tables import Table
from tests.support import (
    multiset,
    notification,
    owner,
    posting,
    record,
    to_row_multiset,
    make_statement_lines,
    make_statement_path,
    write_csv,
    write_feeds,
)


def test_run_on_first_of_month_reads_previous_month_folder(spark, tmp_path, capsys):
    day = date(2022, 12, 31)
    output_dir = tmp_path / "output"
    records = (
        record(transaction_date=f"{day} 10:00:00", narration=account)
        for account in ("42", "43")
    )
    write_csv(tmp_path / "statements", make_statement_path(day), *records)
    spark.sql("CREATE DATABASE finance")
    options = {
        "data-dir": write_feeds(tmp_path / "data", bank=[posting(day=day)]),
        "statement-dir": tmp_path / "statements",
        "output-dir": output_dir,
        "run-date": "2023-01-01",
        "virtual-account": "42",
        "database": "finance",
    }
    for _ in range(2):
        main(
            [
                "run",
                "--keep-history",
                *(f"--{name}={value}" for name, value in options.items()),
            ],
            spark,
        )

    assert "|statement_ingest |2022-12-31   |1 " in capsys.readouterr().out
    assert to_row_multiset(spark.table("finance.statement_summary")) == multiset(
        (day, "42", None, 100)
    )
    assert to_row_multiset(
        spark.read.parquet(f"{output_dir}/recon_three_way_history"), "recon_date"
    ) == multiset((day,))
    assert to_row_multiset(
        Table(spark, f"{output_dir}/statement_history").read(), "txns_id"
    ) == multiset(("42",), ("43",))


def test_history_loads_late_file_without_rereading_loaded_files(spark, tmp_path):
    root = tmp_path / "statements"
    data_dir = write_feeds(tmp_path / "data")
    days = (date(2022, 8, 4), date(2022, 8, 7))
    options = [
        f"--data-dir={data_dir}",
        f"--statement-dir={root}",
        f"--output-dir={tmp_path}",
    ]
    write_csv(root, make_statement_path(days[1]), record())
    main(["load", "statement_history", *options], spark)

    # Write an invalid checksum so that any further read of the loaded file fails.
    loaded_file = root / make_statement_path(days[1])
    loaded_file.with_name(f".{loaded_file.name}.crc").write_bytes(
        b"crc\0\0\0\2\0\0\0\0\0"
    )
    write_csv(root, make_statement_path(days[0], account="[late]*"), record())
    main(["run", "--keep-history", "--run-date=2022-08-09", *options], spark)
    assert to_row_multiset(
        Table(spark, f"{tmp_path}/statement_history").read(), "file_day"
    ) == multiset(*zip(days))


def test_run_selects_and_requires_statement_and_publishes_parquet(spark, tmp_path):
    root = tmp_path / "statements"
    publish_dir = tmp_path / "published"
    for account in ("1", "2"):
        write_csv(root, make_statement_path(account=account), record(urn=account))
    write_csv(root, "2022/08/07/Other/report.csv", record(urn="other"))
    command = [
        "run",
        f"--data-dir={write_feeds(tmp_path / 'data')}",
        f"--statement-dir={root}",
        "--require-statement",
    ]
    command += [f"--output-dir={tmp_path}", f"--publish-dir={publish_dir}"]
    for option, urn in [
        ("--statement-folder=Other", "other"),
        ("--bank-account=2", "2"),
    ]:
        main([*command, option, "--run-date=2022-08-08"], spark)
        assert to_row_multiset(
            pq.read_table(publish_dir / "statement_ingest"), "urn"
        ) == multiset((urn,))

    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(
        MissingStatementError, match=make_statement_path(date(2022, 8, 8), account="2")
    ):
        main([*command, "--bank-account=2", "--run-date=2022-08-09"], spark)
    assert set(tmp_path.rglob("*")) == paths_before
    assert "max_amount" in pq.read_table(publish_dir / "limit_format").column_names


@pytest.mark.parametrize(
    "table", ["statement_postings", "gateway_status", "wallet_owners", "open_items"]
)
def test_incremental_load_respects_loaded_since(spark, tmp_path, table):
    gateway = [notification("known"), notification("new", loaded=datetime(2022, 8, 9))]
    data_dir = write_feeds(
        tmp_path / "data",
        gateway=gateway,
        clients=[owner()],
        lines=make_statement_lines(record()),
    )
    options = [
        f"--data-dir={data_dir}",
        f"--output-dir={tmp_path}",
        f"--save-to={tmp_path}/result",
    ]
    main(["load", table, "--loaded-since=2022-08-08", *options], spark)
    assert len(pq.read_table(tmp_path / "result")) == 1


def test_backfill_is_restated_in_place(spark, tmp_path):
    bank = [posting(), posting(amount=5, loaded=datetime(2022, 8, 20))]
    for command, postings in (["recon_backfill"], bank[:1]), (
        ["load", "recon_by_day"],
        bank,
    ):
        data_dir = write_feeds(tmp_path / command[0], bank=postings)
        main([*command, f"--data-dir={data_dir}", f"--output-dir={tmp_path}"], spark)
    assert to_row_multiset(
        pq.read_table(tmp_path / "recon_by_day"), "bank_amount"
    ) == multiset((105,))


def test_save_to_writes_job_result(spark, tmp_path):
    data_dir = write_feeds(tmp_path, bank=[posting(), posting(amount=30, flag="D")])
    main(
        ["bank_returns", "--data-dir", data_dir, "--save-to", f"{tmp_path}/result"],
        spark,
    )
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/result"), "rrn_num", "net_amount"
    ) == multiset(("T1", 70))


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        ("amount_time_matching --max-gap 45m", "max_gap", timedelta(minutes=45)),
        ("client_velocity --limit 0.10", "limit", Decimal("0.10")),
        ("recon_backfill --first-day 2022-08-01", "first_day", date(2022, 8, 1)),
        ("control_tracker --no-complete-days-only", "complete_days_only", False),
    ],
)
def test_job_parameters_are_parsed_as_typed_options(arguments, name, value):
    assert (
        vars(build_parser().parse_args([*arguments.split(), "--data-dir", "data"]))[
            name
        ]
        == value
    )


@pytest.mark.parametrize(
    "arguments",
    ["run --data-dir data", "amount_time_matching --data-dir data --max-gap 45"],
)
def test_incomplete_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
