"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.graph_search import (
    measure_recall,
    nearest_neighbours,
    search,
    search_to_recall,
)
from tallyhouse.llm.neighbour_graph import (
    NeighbourGraph,
    top_k_per_group,
    build_neighbour_graph,
)
from tests.llm.support import (
    read_sample_rows,
    small_batches,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def find_neighbours_brute_force(
    queries: list[tuple], vectors: list[tuple], k: int = 20
) -> list[tuple]:
    ids, matrix = map(np.array, zip(*vectors, strict=True))
    rows = []
    for query_id, query in queries:
        scores = (matrix * query).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, ids[i], pytest.approx(scores[i], rel=1e-12))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_skewed_vectors() -> list[tuple]:
    """Generate random vectors with varying norms, a dense cluster, and one vector duplicated in a third of the rows."""
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(2400, 16)) * rng.uniform(0.7, 1.3, (2400, 1))
    cluster = rng.normal(size=16) + rng.normal(0, 0.02, (400, 16))
    matrix = rng.permutation(
        np.vstack([random_vectors, cluster, np.tile(rng.normal(size=16), (1400, 1))])
    )
    return list(enumerate(matrix.tolist()))


@pytest.fixture(scope="module")
def graph(spark) -> NeighbourGraph:
    return build_neighbour_graph(
        table(spark, SCHEMA, make_skewed_vectors()), degree=16, nodes_per_shard=300
    )


def test_sample_has_high_recall_and_correct_scores(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = find_neighbours_brute_force(
        [row for row in vectors if row[0] % 20 == 0], vectors
    )
    actual = nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.99
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    assert all(
        row.score == scores.get((row.query_id, row.vec_id), row.score) for row in actual
    )


def test_nn_descent_has_high_recall_with_bounded_degree(graph):
    nodes = graph.nodes.join(graph.links, "node").orderBy("node").toArrow()
    matrix = np.array(nodes["embedding"].to_pylist())
    adjacency_lists = nodes["links"].to_pylist()
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        len(adjacency_lists) == graph.size == 2801
        and max(map(len, adjacency_lists)) <= graph.width
    )
    assert (
        np.mean(list(map(np.isin, np.argsort(-scores)[:, :16], adjacency_lists))) > 0.8
    )


def test_adjacency_lists_include_next_node_without_duplicates_or_self_loops(graph):
    for node, shard, neighbours in graph.links.select(
        "node", "shard", "links"
    ).collect():
        assert shard == node // graph.nodes_per_shard
        assert (
            len(set(neighbours)) == len(neighbours)
            and node not in neighbours
            and (node + 1) % graph.size in neighbours
        )


@pytest.mark.parametrize("unit", [1e-30, 1e30])
def test_nn_descent_distinguishes_similar_vectors_at_extreme_scales(spark, unit):
    matrix = np.random.default_rng(3).normal(1, 0.1, (300, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    graph = build_neighbour_graph(
        table(spark, SCHEMA, list(enumerate((unit * matrix).tolist()))), degree=16
    )
    adjacency_lists = [row.links for row in graph.links.orderBy("node").collect()]
    true_neighbours = np.argsort(-matrix @ matrix.T)[:, 1:9]
    assert np.mean(list(map(np.isin, true_neighbours, adjacency_lists))) > 0.98


def test_single_iteration_has_high_recall_on_unclustered_vectors(spark):
    matrix = np.random.default_rng(5).normal(size=(6000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    graph = build_neighbour_graph(
        table(spark, SCHEMA, list(enumerate(matrix.tolist()))), max_iterations=1
    )
    adjacency_lists = [
        row.links for row in graph.links.where("node < 500").orderBy("node").collect()
    ]
    true_neighbours = np.argsort(-matrix[:500] @ matrix.T)[:, 1:21]
    assert np.mean(list(map(np.isin, true_neighbours, adjacency_lists))) > 0.9


def test_searches_collinear_vectors_across_shards_and_batches(spark):
    collinear = np.outer(np.linspace(0.5, 1.5, 500), np.ones(8))
    rng = np.random.default_rng(6)
    vectors = list(
        enumerate(
            rng.permutation(np.vstack([collinear, rng.normal(size=(300, 8))])).tolist()
        )
    )
    vectors_df = table(spark, SCHEMA, vectors).coalesce(2)
    with small_batches(spark, 3):
        actual = search(
            build_neighbour_graph(vectors_df, nodes_per_shard=256),
            vectors_df.where("vec_id % 4 = 0"),
        ).collect()
    assert (
        len(actual) == 20 * 200
        and recall(actual, find_neighbours_brute_force(vectors[::4], vectors)) >= 0.99
    )


@pytest.mark.parametrize("step", [1, 1 << 52])
def test_top_k_per_group_keeps_first_duplicate_and_breaks_ties_by_node(step):
    groups, nodes, scores = np.random.default_rng(4).integers(
        0, [[9], [30], [4]], (3, 2000)
    ) * [[step], [step], [1]]
    first_rows = {
        pair: row
        for row, pair in reversed(list(enumerate(zip(groups, nodes, strict=True))))
    }.values()
    ranked_rows = sorted(first_rows, key=lambda row: (-scores[row], nodes[row]))
    expected = [
        row
        for group in np.unique(groups)
        for row in [row for row in ranked_rows if groups[row] == group][:5]
    ]
    assert top_k_per_group(groups, nodes, scores.astype(float), 5).tolist() == expected


def test_recall_under_skew_for_indexed_and_new_queries(spark, graph):
    vectors = make_skewed_vectors()
    indexed_queries = vectors[::20]
    new_queries = list(
        enumerate(np.random.default_rng(1).normal(size=(60, 16)).tolist(), 10**6)
    )
    result_df = search(
        graph, table(spark, SCHEMA, [*indexed_queries, *new_queries]), beam=128
    )
    actual = result_df.collect()
    assert len(actual) == 20 * (len(indexed_queries) + len(new_queries))
    for queries in (indexed_queries, new_queries):
        assert recall(actual, find_neighbours_brute_force(queries, vectors)) >= 0.95
    measured_recall = measure_recall(
        result_df.where("rank > 5"),
        table(spark, SCHEMA, new_queries),
        table(spark, SCHEMA, vectors),
    )
    assert measured_recall == pytest.approx(
        recall(
            [row for row in actual if row.rank > 5],
            find_neighbours_brute_force(new_queries, vectors),
        ),
        0.01,
    )


def test_beam_width_increases_until_target_recall_is_reached(spark):
    vectors = list(enumerate(np.random.default_rng(2).normal(size=(800, 48)).tolist()))
    sparse_graph = build_neighbour_graph(
        table(spark, SCHEMA, vectors), degree=6, max_iterations=1
    )
    queries_df = table(spark, SCHEMA, vectors[::20])
    expected = find_neighbours_brute_force(vectors[::20], vectors)
    with pytest.warns(UserWarning, match="A beam of 32 reaches"):
        narrow_beam_rows = search_to_recall(
            sparse_graph, queries_df, recall=0.9, beam=32, max_beam=32
        ).collect()
    wide_beam_rows = search_to_recall(
        sparse_graph, queries_df, recall=0.9, beam=32
    ).collect()
    assert recall(narrow_beam_rows, expected) < 0.9 <= recall(
        wide_beam_rows, expected
    ) and 32 < wide_beam_rows[0].beam < len(vectors)
    assert wide_beam_rows[0].measured_recall == pytest.approx(
        recall(wide_beam_rows, expected)
    )


def test_recall_counts_any_tied_vector_as_a_match(spark):
    vectors_df = table(
        spark, SCHEMA, [*((vec_id, [0.1, 0.7]) for vec_id in range(5)), (5, [0.1, 0.6])]
    )
    result_df = table(
        spark, "query_id long, vec_id long, score double", [(0, 4, 0.5), (0, 5, 0.43)]
    )
    assert (
        measure_recall(result_df, vectors_df.where("vec_id = 0"), vectors_df, results=2)
        == 0.5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(9, [1.0, 0.0]), (3, [1.0, 0.0]), (5, [1.0, 7.0]), (4, [-2.0, 0.0])]
    valid_rows += [(-20, [1e30, -1e30]), (6, [0.5, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows[:-1],
        (6, [0.5]),
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = with_clashing_columns(table(spark, SCHEMA, rows))
    assert sorted(
        search(build_neighbour_graph(vectors_df), vectors_df).collect()
    ) == find_neighbours_brute_force(sorted(valid_rows), valid_rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    graph = build_neighbour_graph(table(spark, SCHEMA, rows))
    assert search(graph, table(spark, SCHEMA, [(0, [1.0])])).collect() == []
    assert search_to_recall(graph, table(spark, SCHEMA, rows)).collect() == []
