"""Test data builders and result comparison helpers. All identifiers and phone numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.config import RECHARGE, WALLET_ACCOUNT
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.reports.books import Books
from tallyhouse.sources.feeds import (
    BANK,
    CLIENTS,
    GATEWAY,
    LEDGER,
    REVIEWS,
    SCHEMAS,
    STATEMENT_LINES,
)
from tallyhouse.sources.tables import Table
from tallyhouse.statements.records import FILE_SCHEMA

DAY = date(2022, 8, 7)
NOON = datetime(2022, 8, 7, 12)
HEADER = ",".join(FILE_SCHEMA)

FEEDS = {
    "ledger": LEDGER,
    "clients": CLIENTS,
    "gateway": GATEWAY,
    "bank": BANK,
    "lines": STATEMENT_LINES,
    "reviews": REVIEWS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def to_decimal(amount: float | str | Decimal | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def entry(
    request="R1", amount=100, *, wallet="W1", comment=RECHARGE, at=NOON, loaded=None
) -> tuple:
    return request, wallet, to_decimal(amount), comment, at, loaded or at or NOON


def owner(wallet="W1", retailer="A", since=datetime(2020, 1, 1)) -> tuple:
    return wallet, retailer, since


def notification(
    transfer="T1",
    amount=100,
    *,
    request="R1",
    client="A",
    kind="UPI",
    status="CREDITED",
    at=NOON,
    loaded=None,
) -> tuple:
    return (
        request,
        client,
        transfer,
        kind,
        status,
        to_decimal(amount),
        at,
        loaded or at or NOON,
    )


def posting(
    reference="T1",
    amount=100,
    *,
    agent="A",
    flag="C",
    day=DAY,
    mobile=None,
    at=NOON,
    loaded=None,
) -> tuple:
    return (
        day,
        reference,
        agent,
        to_decimal(amount),
        flag,
        mobile,
        at,
        loaded or at or NOON,
    )


def record(**overrides: object) -> str:
    """Build a statement CSV line from valid defaults, inserting any field overrides as raw text."""
    defaults = {
        "row_number": "1",
        "transaction_date": NOON,
        "cod_account_number": "0077",
        "narration": f"{WALLET_ACCOUNT}/T1/1000000001/A",
        "value_date": DAY,
        "cheque_number": "",
        "drcr_flag": "C",
        "amount": "100.00",
        "date_post": DAY,
        "running_balance": "100.00",
        "urn": "001",
        "bank_reference_number": "BK1",
    }
    return ",".join(str(value) for value in (defaults | overrides).values())


def make_statement_path(day: date = DAY, account: str = "0077") -> str:
    name = f"BS_{day:%Y%m%d}_{account}"
    return f"{day:%Y/%m/%d}/EmailReports/Account Statement/{name}/{name}.CSV"


def make_statement_lines(
    *records: str, path: str = make_statement_path(), delivered=datetime(2022, 8, 8, 4)
) -> list[tuple]:
    return [
        (path, line_no, line, delivered)
        for line_no, line in enumerate((HEADER, *records), 1)
    ]


def write_csv(root: Path, path: str, *records: str, line_break: str = "\n") -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(line_break.join((HEADER, *records, "")).encode())


def make_feed_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [
        column.split() for column in " ".join(SCHEMAS[table].split()).split(", ")
    ]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_feeds(data_dir: Path, **feeds: Iterable[tuple]) -> str:
    """Write each feed's rows, keyed as in `FEEDS`, to Parquet in `data_dir`. Omitted feeds are written empty."""
    assert feeds.keys() <= FEEDS.keys()
    data_dir.mkdir(exist_ok=True)
    for name, table in FEEDS.items():
        pq.write_table(
            make_feed_arrow_table(table, feeds.get(name, ())),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the space-separated `columns`, inferring types from the values."""
    table = pa.table(list(map(list, zip(*rows, strict=True))), columns.split())
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_feed_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_feed_arrow_table(table, rows), SCHEMAS[table])


def to_row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return Counter(
        tuple(map(_normalize_value, row)) for row in zip(*values, strict=True)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_job_on_datasets(
    spark: SparkSession, job: Callable, data_dirs: Sequence[str]
) -> dict[str, pa.Table]:
    """Return the job's result for each data directory. Runs execute concurrently in separate Spark sessions."""
    runs = [
        partial(lambda path: job(spark.newSession(), path).toArrow(), data_dir)
        for data_dir in data_dirs
    ]
    return dict(zip(data_dirs, run_concurrently(spark, runs), strict=True))


def assert_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: Sequence[str]
) -> None:
    results = run_job_on_datasets(spark, job, data_dirs)
    assert any(result.num_rows for result in results.values())
    for data_dir, result in results.items():
        expected = run_sql(sql, data_dir)
        assert result.column_names == expected.column_names
        actual_rows = to_row_multiset(result)
        expected_rows = to_row_multiset(expected)
        unexpected = list(actual_rows - expected_rows)[:5]
        missing = list(expected_rows - actual_rows)[:5]
        assert (
            not unexpected and not missing
        ), f"{data_dir}\nsurplus: {unexpected}\nmissing: {missing}"


@contextmanager
def crash_on_write(table_name: str, once_written: bool = False) -> Iterator[None]:
    """Inject a failure before `table_name` is written (after, if `once_written`) and assert that the block raises."""
    original_write = Table._write

    def failing_write(table: Table, *args) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if once_written or not is_target:
            original_write(table, *args)
        if is_target:
            raise OSError("simulated crash")

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the initial physical plan tree of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    baseline_id = get_last_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        plan_tree = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("\n\n")[0]
        )
        plans.append(plan_tree.rpartition("== Initial Plan ==")[2])


def with_read_counter(books: Books) -> tuple[Books, Accumulator]:
    """Return instrumented `books` and an accumulator counting rows read from entries, credits and postings."""
    rows_read = books.entries.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_dfs = (
        df.mapInArrow(count_rows, df.schema)
        for df in (books.entries, books.credits, books.postings)
    )
    return Books(*instrumented_dfs, books.clients), rows_read


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
