"""Test SimHash fingerprints and near-duplicate clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    small_batches,
    table,
    words_of,
)
from tests.support import to_row_multiset


def compute_fingerprint(text: str | None) -> int:
    words = words_of(text, fold_case=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, frozenset[int]]:
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def simhash_brute_force(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    min_id_by_cluster = {}
    for doc_id, fingerprint in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        min_id_by_cluster[clusters[fingerprint]] = doc_id
    return [
        (doc_id, fingerprint, min_id_by_cluster.get(clusters[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = simhash_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_row_multiset(simhash_groups(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "One"),
        (2, "one TWO"),
        (3, "ONE\ttwo"),
        (950, generate_text(904, 39_990)),
    ]
    expected = Counter(
        (doc_id, signed(fingerprint), cluster_id)
        for doc_id, fingerprint, cluster_id in simhash_brute_force(rows)
    )
    assert to_row_multiset(group_near_duplicates(documents(spark, rows))) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 10**6), (3, 16), (4, 100), (0, 10**6)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, large_data_plans, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for flippable_bits in (
        range(64),
        range(0, 64, 3),
        range(44, 64),
        range(12),
        range(24, 42),
    ):
        centre = rng.getrandbits(64)
        for _ in range(200):
            fingerprints.add(
                signed(
                    centre
                    ^ sum(
                        1 << bit for bit in rng.sample(flippable_bits, rng.randrange(8))
                    )
                )
            )
    fingerprints_df = table(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    with small_batches(spark, 500):
        edges = list(
            to_row_multiset(
                find_near_duplicate_edges(fingerprints_df, distance, bucket_size)
            )
        )
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, large_data_plans
):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(7, 80)) for doc_id in range(500)),
        (950, generate_text(904, 39_990)),
    ]
    docs_df = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert deduplicated.column_names == docs_df.columns and to_row_multiset(
        deduplicated
    ) <= to_row_multiset(docs_df)
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        [-5, 0, 900, 903, 904, 905, 906, 907, 908, 908, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
