"""Test benchmark contamination detection against brute-force word n-gram matching."""

from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    _build_window_index,
    _find_occurrences,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.words import Words
from tests.llm.support import (
    assert_same_as_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from tests.support import get_final_plan, to_row_multiset

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 25)
ITEMS = [
    *[(2, QUESTION)] * 2,
    (10, f"{generate_text(2, 5)} {QUESTION}"),
    (3, "Short, ITEM!"),
    (4, "Été"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, " ".join(generate_text(904, 40_000).split()[-10:])),
]
DOCS = [
    *make_edge_case_documents(),
    (1, f"Before. {QUESTION.upper().replace(' ', ' - ')}; after"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:])),
    (4, "a short_item, été and Été short"),
    (5, "item: the nameless item"),
    *[(None, QUESTION)] * 2,
]


def decontaminate_brute_force(docs: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    results = Counter()
    for item_id, text in items:
        words = words_of(text, True, WORD)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words = words_of(text, True, WORD)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return results


def test_sample_matches_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_as_sql(result_df, BENCHMARK_CONTAMINATION_SQL, sample_dir)
    plan = get_final_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("bytes_per_scan", [10**6, 150])
def test_edge_cases_match_brute_force_with_single_or_multiple_scans(
    spark, bytes_per_scan
):
    result = find_contamination(
        documents(spark, DOCS).coalesce(1),
        table(spark, SCHEMA, ITEMS),
        10,
        bytes_per_scan,
    )
    result = result.toArrow()
    assert to_row_multiset(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == decontaminate_brute_force(DOCS, ITEMS)
    clean_texts = dict(to_row_multiset(result, "doc_id", "clean_text").keys())
    assert (clean_texts[1], clean_texts[4], clean_texts[900]) == (
        "Before. ; after",
        "a , été and  short",
        "",
    )
    assert set(result["row"].to_pylist()) == {"own"}


def test_hash_collisions_do_not_cause_false_matches():
    with patch.object(
        Words, "hashes", lambda words: np.zeros(words.first[-1], np.uint64)
    ):
        index = _build_window_index(
            pa.table({"item_id": ["1"], "text": ["a b c"]}), window=2
        )
        occurrences = _find_occurrences(index, Words(pa.array(["x y b c a"])))
    assert occurrences[:2].T.tolist() == [[2, 4]]


def test_clean_rows_stay_unchanged(spark):
    result_df = drop_contaminated(documents(spark, DOCS), table(spark, SCHEMA, ITEMS))
    clean_rows = [
        row
        for row in DOCS
        if not next(iter(decontaminate_brute_force([row], ITEMS)))[2]
    ]
    assert to_row_multiset(result_df) == to_row_multiset(documents(spark, clean_rows))


def test_handles_empty_input(spark):
    assert drop_contaminated(
        documents(spark, DOCS), table(spark, SCHEMA, [])
    ).count() == len(DOCS)
    assert (
        find_contamination(documents(spark, []), table(spark, SCHEMA, ITEMS)).collect()
        == []
    )
