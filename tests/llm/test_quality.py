"""Test the factorisation machine's logits, feature interactions and accuracy on held-out labels."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality import (
    QualityModel,
    _extract_features,
    fit_corpus_quality_model,
    fit_quality_model,
    quality_scores,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import to_row_multiset


@pytest.fixture(scope="module")
def model(spark, small_dir) -> QualityModel:
    return fit_corpus_quality_model(spark, small_dir)


def test_sum_of_squares_identity_matches_pairwise_sum():
    model = QualityModel(np.random.default_rng(0).normal(size=(512, 4)))
    entries, offsets = _extract_features(
        pa.record_batch({"text": [generate_text(1, 30), None], "metadata": [[7], [8]]}),
        512,
    )
    for logit, vector in zip(
        model.logits(entries, offsets)[0], np.split(entries, offsets[1:-1]), strict=True
    ):
        terms = [model.parameters[feature] * value for feature, value in vector]
        assert logit == pytest.approx(
            sum(a[0] for a in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_predicts_held_out_labels(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scores) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if scores[row[0]].held_out
    ]
    for target_label in (0, 1):
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id, label in labels
                    if label == target_label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, model, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = read_sample_rows(small_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    table(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert np.allclose(
        fit_corpus_quality_model(spark, str(tmp_path)).parameters,
        model.parameters,
        atol=1e-6,
    )


def test_learns_xor_interaction_between_word_and_metadata(spark):
    rows = [
        (i, "ab" if i % 2 else "cd", f"site{i // 2 % 2}", (i + i // 2) % 2)
        for i in range(400)
    ]
    docs_df = table(spark, "doc_id long, text string, site string, quality int", rows)
    model = fit_quality_model(
        docs_df, docs_df, ["site"], max_examples=200, features=1024
    )
    assert all(
        abs(row.score - row.quality) < 0.2 for row in model.score(docs_df).collect()
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text(0, 50_000)
    rows = [
        *make_edge_case_documents(),
        (1, long_text),
        (2, long_text + " SPAM!!" * 50_000),
    ]
    scored_rows = to_row_multiset(model.score(documents(spark, rows)), "text", "score")
    score_by_text = dict(scored_rows.keys())
    assert scored_rows.total() == len(rows) and len(score_by_text) == len(scored_rows)
    assert all(0 <= score <= 1 for score in score_by_text.values())
    assert (
        score_by_text[None] == score_by_text[""]
        and score_by_text[rows[-1][1]] != score_by_text[long_text]
    )


def test_filtering_preserves_columns(spark, model):
    docs_df = documents(spark, make_edge_case_documents())
    assert to_row_multiset(model.keep_good(docs_df, keep_from=0)) == to_row_multiset(
        docs_df
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = documents(spark, [(1, "a"), (None, "b")])
    model = fit_quality_model(
        docs_df,
        table(spark, "doc_id long, quality int", [(1, None), (None, 1), (2, 0)]),
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0.5, 0.5]
    assert model.score(documents(spark, [])).collect() == []
