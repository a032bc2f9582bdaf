"""Helpers for building small test corpora and reading sample data. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import vocabulary_path
from tallyhouse.session import session_settings
from tests.support import to_row_multiset

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that could collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "score",
        "spans",
        "n_words",
        "n_hit",
        "fingerprint",
        "text_hash",
        "bucket",
        "shard",
        "start",
        "ids",
    ),
    *(
        "n_tokens",
        "secrets",
        "redacted",
        "metadata",
        "label",
        "identity",
        "payload",
        "sha1",
        "node",
        "query",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, Unicode, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "  One\tTWO\r\nÉté x y \x00 \x1c İ K 日本語 🙂🙂  "),
        (904, generate_text(904, 40_000)),
        (905, "x" * 20_000),
        (906, "again " * 3_000),
        *[(907, generate_text(907, 60))] * 3,
        (908, generate_text(1908, 50)),
        (908, generate_text(2908, 50)),
        (None, generate_text(909, 40)),
        (None, None),
        (-5, "negative id"),
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra columns that expose column name collisions."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("own").alias(name) for name in CLASHING_NAMES))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def words_of(
    text: str | None, fold_case: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER if fold_case else {}))


@cache
def library_encoder(vocabulary: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the full text directly to the tokenizer library."""
    if vocabulary.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(vocabulary)
        )
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_as_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_row_multiset(actual) == to_row_multiset(expected)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit the Arrow batch size so that groups span batches, as they do on large datasets."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows)}
    ):
        yield
