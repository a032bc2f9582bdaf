"""Test that each pipeline stage handles its injected test documents and leaves clean documents unchanged."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tallyhouse.llm.batches import materialize_rows
from tallyhouse.llm.corpus import read_documents
from tests.llm.support import documents, make_edge_case_documents, read_sample_rows
from tests.llm.test_packing import assert_covers, validate_and_get_padding

CLEAN, COPY, NEAR_COPY, JUNK, LEAK, WITH_SECRET = range(10_000, 10_006)
# Fake credential, for testing only.
PASSWORD = "madeup.password1"


@pytest.fixture(scope="module")
def planted(small_dir) -> dict[int, str]:
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    quality_text = " ".join(
        texts[doc_id]
        for doc_id, label in read_sample_rows(small_dir, "labels", "doc_id", "quality")
        if label
    )
    words = [
        word for word in quality_text.split(" ") if len(word) < 20 and "=" not in word
    ][::-1]
    clean_text, leak_prefix, secret_prefix = (
        " ".join(words[start : start + size])
        for start, size in ((0, 3000), (3000, 400), (3400, 400))
    )
    return {
        CLEAN: clean_text,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} more",
        JUNK: "$$$ ".join(words[4000:4300]),
        LEAK: f"{leak_prefix} {read_sample_rows(small_dir, 'benchmark', 'text')[0][0]}",
        WITH_SECRET: f"{secret_prefix} password: {PASSWORD}",
    }


@pytest.fixture(scope="module")
def corpus_dir(small_dir, planted, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in planted.items()
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
        output_dir / "documents.parquet",
    )
    for table_name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{table_name}.parquet", output_dir)
    return str(output_dir)


def test_each_stage_handles_injected_documents(spark, corpus_dir, planted):
    docs_df = source_df = read_documents(spark, corpus_dir)
    remaining_ids = set(planted)
    for (_, apply), dropped_ids in zip(
        STAGES, [{JUNK}, {COPY, NEAR_COPY}, {LEAK}, set()], strict=False
    ):
        docs_df = materialize_rows(apply(spark, docs_df, corpus_dir)).rows
        texts = {row.doc_id: row.text for row in docs_df.collect()}
        remaining_ids = remaining_ids - dropped_ids
        assert (
            docs_df.dtypes == source_df.dtypes
            and texts.keys() & planted.keys() == remaining_ids
        )
    assert texts[CLEAN] == planted[CLEAN] and texts[WITH_SECRET] == planted[
        WITH_SECRET
    ].replace(PASSWORD, "[SECRET]")
    assert (
        docs_df.where("n_chars <> length(text)").isEmpty()
        and len(texts) > 0.7 * source_df.count()
    )

    pieces = run(spark, corpus_dir).toPandas()
    assert_covers(pieces, texts)
    assert (validate_and_get_padding(pieces) > 0).sum() <= 2


@pytest.mark.parametrize(("name", "apply"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, apply):
    for rows in (make_edge_case_documents(), []):
        docs_df = documents(spark, rows)
        result = apply(spark, docs_df, small_dir).toArrow()
        assert set(result["doc_id"].to_pylist()) <= {doc_id for doc_id, _ in rows}
        assert name == "packing" or result.column_names == docs_df.columns
