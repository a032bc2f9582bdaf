"""Test the sampler's posterior distribution and the language model's normalisation and predictive accuracy."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tallyhouse.llm.franchise import pair_key
from tallyhouse.llm.language_model import (
    LanguageModel,
    fit_language_model,
    language_model_scores,
)
from tallyhouse.llm.seating import TableSampler, strength_log_likelihood
from tallyhouse.llm.shards import deserialize_arrays
from tallyhouse.llm.words import Words
from tallyhouse.session import session_settings
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    small_batches,
    words_of,
)
from tests.support import executed_plans, to_row_multiset

END = ""


def tokenize(text: str | None) -> list[str]:
    return [*words_of(text, fold_case=True), END]


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    state = seed % 30
    words = []
    for _ in range(40):
        state = (3 * state + rng.choice((1, 8))) % 31
        words.append(f"c{state}")
    return " ".join(words)


TRAINING = [
    *((doc_id, generate_markov_text(doc_id)) for doc_id in range(200)),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    with small_batches(spark, 7):
        return fit_language_model(
            documents(spark, TRAINING), burn_in=1, samples=2, bytes_per_shard=20_000
        )


def enumerate_seatings(num_customers: int) -> Iterator[list[int]]:
    """Yield the table sizes for every Chinese restaurant process seating of labelled customers."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


@pytest.mark.parametrize(("discount", "rate"), [(0.8, 0.3), (0.3, 4.0)])
def test_sampled_table_counts_match_exact_distribution(discount, rate):
    weights = np.zeros(8)
    for sizes in enumerate_seatings(7):
        weights[len(sizes)] += math.prod(
            rate * math.prod(n - discount for n in range(1, size)) for size in sizes
        )
    samples = TableSampler(discount).draw(
        np.full(100_000, 7), rate, np.random.default_rng(0)
    )
    assert np.bincount(samples, minlength=8) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@pytest.mark.parametrize("rate", [1e-6, 0.5, 20, 300, 1e4, 1e9])
def test_large_count_approximation_is_close_to_exact_sampler(rate):
    customer_counts = np.full(5000, 513)
    rng = np.random.default_rng(0)
    exact, approximate = (
        TableSampler(0.8, limit).draw(customer_counts, rate, rng)
        for limit in (513, 512)
    )
    assert approximate.mean() == pytest.approx(
        exact.mean(), abs=0.1 * exact.std() + 0.01
    )
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.03)


def test_log_likelihood_peaks_near_true_strength():
    rng = np.random.default_rng(0)
    table_counts = np.zeros(2000, np.int64)
    for num_seated in range(100):
        table_counts += rng.random(len(table_counts)) < (10 + 0.5 * table_counts) / (
            10 + num_seated
        )
    strengths = np.array([1, 5, 8, 10, 12, 20, 100.0])
    assert (
        strengths[
            strength_log_likelihood(
                np.full(len(table_counts), 100), table_counts, 0.5, strengths
            ).argmax()
        ]
        == 10
    )


def collect_seatings_by_key(
    shards_df: DataFrame, key_array_name: str, value_array_name: str
) -> dict[int, np.ndarray]:
    """Map each key in the shards to its `value_array_name` entries across all posterior samples."""
    rows = shards_df.toArrow().sort_by("sample")
    values_by_key = {}
    for shard in rows["shard"].unique():
        keys, *samples = deserialize_arrays(
            rows.filter(pc.field("shard") == shard), key_array_name, value_array_name
        )
        values_by_key.update(zip(keys.tolist(), np.column_stack(samples), strict=True))
    return values_by_key


def test_scores_match_mean_prediction_over_consistent_posterior_samples(spark, model):
    bigram_counts = Counter(
        bigram for _, text in TRAINING for bigram in pairwise([END, *tokenize(text)])
    )
    unigram_counts = Counter(word for _, word in bigram_counts.elements())
    vocabulary = sorted(unigram_counts)
    key_by_word = dict(
        zip(
            vocabulary, [0, *Words(pa.array(vocabulary)).hashes().tolist()], strict=True
        )
    )
    bigram_keys = pair_key(
        *np.array(
            [[key_by_word[word] for word in bigram] for bigram in bigram_counts],
            np.uint64,
        ).T
    ).tolist()
    stored_tables = collect_seatings_by_key(model.pairs, "dishes", "tables")
    bigram_tables = {
        bigram: stored_tables.get(key, np.ones(2))
        for bigram, key in zip(bigram_counts, bigram_keys, strict=True)
    }
    context_tables = Counter()
    parent_customers = Counter()
    for (context, word), table_counts in bigram_tables.items():
        assert (
            1
            <= table_counts.min()
            <= table_counts.max()
            <= bigram_counts[context, word]
        )
        context_tables[context], parent_customers[word] = (
            context_tables[context] + table_counts,
            parent_customers[word] + table_counts,
        )
    assert len(stored_tables) == sum(count > 1 for count in bigram_counts.values())
    assert any(first != second for first, second in stored_tables.values())
    for array_name, expected in (
        ("tables", context_tables),
        ("customers", parent_customers),
    ):
        actual = collect_seatings_by_key(model.words, "words", array_name)
        assert all(
            (actual[key_by_word[word]] == expected[word]).all() for word in vocabulary
        )

    parent_tables = collect_seatings_by_key(model.words, "words", "parent_tables")
    total_parent_customers = sum(parent_customers.values())
    strength = np.array([sample.strength for sample in model.samples])
    base_mass = (1 + 0.8 * sum(parent_tables.values())) / (len(vocabulary) + 1)

    def compute_probability(context: str, word: str) -> float:
        parent_prob = (
            parent_customers[word]
            - 0.8 * parent_tables.get(key_by_word.get(word), 0)
            + base_mass
        ) / (1 + total_parent_customers)
        discounted_count = bigram_counts[context, word] - 0.8 * bigram_tables.get(
            (context, word), 0
        )
        return np.mean(
            (
                discounted_count
                + (strength + 0.8 * context_tables[context]) * parent_prob
            )
            / (strength + unigram_counts[context])
        )

    for context in (END, "c4", "again", "unseen"):
        assert sum(
            compute_probability(context, word) for word in [*vocabulary, "unseen"]
        ) == pytest.approx(1)
    rows = [
        (1, generate_markov_text(1)),
        (2, "C4 unseen unseen c13 c4"),
        (3, None),
        (None, "again " * 2000),
        (3, None),
    ]
    scored_rows = model.score(documents(spark, rows), passes=2).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([END, *tokenize(dict(rows)[row.doc_id])])
        )
        assert row.score == pytest.approx(expected, rel=1e-4)


def test_learns_word_order(spark, model):
    texts = [
        generate_markov_text(1000),
        " ".join(sorted(generate_markov_text(1000).split())),
    ]
    original, reordered = (
        model.score(documents(spark, enumerate(texts)), passes=1)
        .orderBy("doc_id")
        .collect()
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.perplexity < 6 and reordered.perplexity > 100


def test_sweeps_and_scoring_do_not_shuffle_model_shards(spark):
    docs_df = documents(spark, TRAINING[:50])
    initial_tables = spark.catalog.listTables()
    with executed_plans(spark) as plans:
        fit_language_model(docs_df, burn_in=0, samples=1, passes=1).score(
            docs_df, passes=1
        )
    colocated_pattern = re.compile(
        r"FlatMapGroupsInArrow.*\n.*Project.*\n.*Sort.*\n.*Union"
    )
    operator_counts = [
        (len(colocated_pattern.findall(plan)), plan.count("Exchange"))
        for plan in plans
        if colocated_pattern.search(plan)
    ]
    # A sweep shuffles the draws, then the table count updates. Scoring shuffles two request types and the responses.
    assert operator_counts == [(2, 1), (1, 1), (2, 3)]
    assert spark.catalog.listTables() == initial_tables


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.sources.bucketing.enabled", "spark.sql.unionOutputPartitioning"],
)
def test_edge_case_scores_are_unchanged_when_shards_are_shuffled(spark, model, setting):
    docs_df = documents(spark, make_edge_case_documents())
    with session_settings(spark, {setting: "false"}):
        shuffled_model = fit_language_model(
            documents(spark, TRAINING), burn_in=1, samples=2, bytes_per_shard=20_000
        )
        expected = to_row_multiset(shuffled_model.score(docs_df, passes=1))
    assert to_row_multiset(
        model.score(docs_df, passes=1)
    ) == expected and expected.total() == len(make_edge_case_documents())


def test_sample_statistics_match_reference_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    tokens_by_doc = {
        doc_id: tokenize(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    scored_rows = language_model_scores(spark, sample_dir).collect()
    total_tokens = counts.total()
    assert sorted(row.doc_id for row in scored_rows) == sorted(tokens_by_doc)
    for row in scored_rows:
        tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1, passes=1)
    assert model.score(documents(spark, []), passes=1).collect() == []
    assert model.score(documents(spark, [(1, "all unknown")]), passes=1).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
