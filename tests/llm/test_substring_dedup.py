"""Tests that substring deduplication matches a brute-force comparison of all word windows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.substring_dedup import (
    SUBSTRING_DEDUP_SQL,
    _SuperKmerSplitter,
    _find_hot_minimisers,
    _emit_super_kmers,
    remove_repeated_passages,
    substring_dedup,
)
from tests.llm.support import (
    assert_same_as_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    small_batches,
    words_of,
)
from tests.support import to_row_multiset


def deduplicate_brute_force(rows: list[tuple], window: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, text] = (doc_id, len(words), len(removed), kept_text)
    return Counter(results[row] for row in rows)


def make_record_batch(texts: list[str], first_id: int = 0) -> pa.RecordBatch:
    ids = list(range(first_id, first_id + len(texts)))
    return pa.record_batch({"text": texts, "doc_order": ids, "text_hash": ids})


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_as_sql(
        substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )


def test_matches_brute_force_on_edge_cases_and_all_passage_alignments(spark):
    passage = generate_text(1, 70).split()
    excerpts = (" ".join(passage[i % 30 :][: 18 + i % 5]) for i in range(60))
    rows = [
        (i, f"{generate_text(i, i % 7)} {excerpt}\n{generate_text(-i - 99, 3)}")
        for i, excerpt in enumerate(excerpts)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, " ".join(passage)),
        (999, generate_text(904, 30_000)),
    ]
    result = remove_repeated_passages(documents(spark, rows[::-1]), keep_layout=False)
    assert to_row_multiset(result.drop("spans")) == deduplicate_brute_force(rows, 20)


@pytest.mark.parametrize(
    ("window", "passes", "hot_windows"), [(1, 1, 10**9), (5, 3, 10**9), (6, 1, 1)]
)
def test_tuning_parameters_do_not_change_result(
    spark, large_data_plans, window, passes, hot_windows
):
    rows = [(-i, generate_text(i, i % 40, vocabulary=3)) for i in range(300)]
    with small_batches(spark, 23):
        result = remove_repeated_passages(
            documents(spark, rows), window, False, 2, passes, hot_windows
        )
        assert to_row_multiset(result.drop("spans")) == deduplicate_brute_force(
            rows, window
        )


def test_preserves_whitespace_around_removed_passage(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " É:\n\na  b\tc\nA b c ")]), 3, passes=1
    )
    first, second = result.orderBy("doc_id").collect()
    assert (first.kept_text, first.spans) == ("a b c", [])
    assert (second.kept_text, second.spans) == (" É:\n\n\nA b c ", [(1, 4)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, []), passes=1).collect() == []


def test_shuffle_amplification_is_bounded_and_duplicates_are_emitted_once_per_task():
    text = generate_text(0, 5000)
    batches = [make_record_batch([text] * 4, first_id) for first_id in (0, 4, 8)]
    emitted = [
        output["words"].to_pylist()
        for output in _emit_super_kmers(_SuperKmerSplitter(20, 4), 0, 1, iter(batches))
        if "words" in output
    ]
    assert 5000 < sum(len(words.split()) for words in emitted[0]) < 3.5 * 5000
    assert emitted[1:] == [[], []]


def test_hot_minimiser_handling_reduces_bucket_skew(spark):
    texts = [
        f"{generate_text(i, 25)} {generate_text(-1, 12, 10**6)} {generate_text(i + 10**6, 25)}"
        for i in range(3000)
    ]
    hot_minimisers = _find_hot_minimisers(
        spark.createDataFrame(pa.table(make_record_batch(texts))),
        _SuperKmerSplitter(20, 4),
        hot_windows=1500,
    )
    max_bucket_sizes = [
        Counter(
            splitter.super_kmers(make_record_batch(texts))["bucket"].to_pylist()
        ).most_common(1)[0][1]
        for splitter in (
            _SuperKmerSplitter(20, 4),
            _SuperKmerSplitter(20, 4, hot_minimisers),
        )
    ]
    assert max_bucket_sizes[0] > 1000 and max_bucket_sizes[1] < max_bucket_sizes[0] / 3
