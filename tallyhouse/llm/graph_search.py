"""Approximate maximum inner product search using greedy beam search over a neighbour graph.

Each query keeps a beam of its top-scoring nodes and expands the best unexpanded ones until none remain. Queries are
grouped into blocks and advance in lockstep. Each hop fetches the adjacency lists of the expanded nodes and sends
scoring requests to the shards holding their neighbours, which return the nodes that qualify for a beam. Neither the
vectors nor the graph are broadcast.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number, xxhash64

from tallyhouse.llm.arrays import (
    pack_binaries,
    iter_cache_sized_slices,
    unpack_binaries,
    group_into_lists,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    index_within_run,
    split_by_size,
    runs,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    materialize_rows,
)
from tallyhouse.llm.corpus import read_embeddings
from tallyhouse.llm.neighbour_graph import (
    NO_NODE,
    NeighbourGraph,
    top_k_per_group,
    build_neighbour_graph,
    pack_vectors,
    padded,
    unpack_vectors,
    filter_valid_vectors,
)
from tallyhouse.llm.shards import (
    PACKETS_SCHEMA,
    as_records,
    cogroup_shards,
    build_packets,
)
from tallyhouse.operators.joins import skew_join, union_by_name

_BEAM_NODES_PER_BLOCK = 1 << 15
_ENTRY_NODES = 32
# Relative tolerance for floating-point differences caused by summation order.
_SCORE_TOLERANCE = 1e-12
_NODES_PER_ROW = 1 << 10
_LINK_LISTS_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 19
_STEP_DTYPE = np.dtype([("query", "<i8"), ("node", "<i8")])
_SCORED_STEP_DTYPE = np.dtype([*_STEP_DTYPE.descr, ("score", "<f8")])
# Finished searches set only `query` and `shortlist`. Active searches set every column except `shortlist`.
_SEARCH_STATE_SCHEMA = "shard long, query long, vector binary, beam binary, steps binary, shortlist array<long>"
_PACKED_NODES_SCHEMA = "shard long, place long, vectors binary, links binary"
_REQUESTS_SCHEMA = "shard long, sender long, askers binary, places binary"


@dataclass(frozen=True)
class _BeamSearch:
    """Beam search operations that run on individual graph shards and query blocks."""

    size: int
    dimension: int
    width: int
    nodes_per_shard: int
    beam: int
    shortlist: int

    @property
    def queries_per_block(self) -> int:
        return max(1, _BEAM_NODES_PER_BLOCK // self.beam)

    @property
    def node_type(self) -> np.dtype:
        return np.min_scalar_type(-1 - self.size)

    @property
    def place_type(self) -> np.dtype:
        return np.min_scalar_type(self.nodes_per_shard)

    @property
    def entry_type(self) -> np.dtype:
        return np.dtype([("node", self.node_type), ("score", "<f8"), ("is_open", bool)])

    @property
    def lead_type(self) -> np.dtype:
        return np.dtype([("query", "<i8"), ("links", self.node_type, (self.width,))])

    @property
    def asker_type(self) -> np.dtype:
        """The dtype of a request to score `count` nodes in a shard and return those scoring at least `floor`."""
        return np.dtype(
            [
                ("query", "<i8"),
                ("floor", "<f8"),
                ("count", "<i8"),
                ("vector", "<f4", (self.dimension,)),
            ]
        )

    def pack(self, shard: int, batches: Batches) -> Iterator[Columns]:
        """Pack a shard's nodes into a few `_PACKED_NODES_SCHEMA` rows, since they are shuffled on every hop."""
        nodes = pa.Table.from_batches(batches).sort_by("node")
        for chunk in iter_cache_sized_slices(len(nodes), _NODES_PER_ROW):
            links = padded(nodes["links"][chunk], self.width, NO_NODE).astype(
                self.node_type
            )
            vectors = unpack_binaries(nodes["vector"][chunk], np.dtype("<f4"))
            yield {
                "shard": [shard],
                "place": [chunk.start],
                "vectors": [vectors.tobytes()],
                "links": [links.tobytes()],
            }

    def start(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "shard": batch["query"].to_numpy() // self.queries_per_block,
                "query": batch["query"],
                "vector": pack_vectors(batch["embedding"], self.dimension),
            }

    def enter(self, batches: Batches) -> Iterator[Columns]:
        """Emit each query's entry nodes (`wanted`) as its initial candidates."""
        lists_per_query = _ENTRY_NODES // self.width + 1
        for batch in batches:
            links = padded(
                batch["wanted"], lists_per_query * self.width, NO_NODE
            ).reshape(-1, self.width)
            yield self._leads(
                np.repeat(batch["query"].to_numpy(), lists_per_query), links
            )

    def follow(self, searches: Batches) -> Iterator[Columns]:
        for steps in (
            unpack_binaries(batch["steps"], _STEP_DTYPE) for batch in searches
        ):
            yield build_packets(steps, steps["node"] // self.nodes_per_shard)

    def lead_on(
        self, shard: int, nodes: pa.Table, requests: Batches
    ) -> Iterator[Columns]:
        """Send each query the adjacency lists of the nodes it is expanding."""
        links = unpack_binaries(
            nodes.sort_by("place")["links"], self.node_type
        ).reshape(-1, self.width)
        for records in (
            unpack_binaries(batch["records"], _STEP_DTYPE) for batch in requests
        ):
            for steps in (
                records[chunk]
                for chunk in iter_cache_sized_slices(len(records), _LINK_LISTS_AT_ONCE)
            ):
                yield self._leads(
                    steps["query"], links[steps["node"] % self.nodes_per_shard]
                )

    def ask(
        self, block: int, searches: pa.Table, candidates: Batches
    ) -> Iterator[Columns]:
        """Build one scoring request row per shard for a block's distinct candidates that are not already in the beam."""
        searches = searches.sort_by("query")
        query_ids, (row_idx, beam) = searches["query"].to_numpy(), self._beams(searches)
        min_scores = np.full(len(query_ids), -np.inf)
        is_last = index_within_run(row_idx) == self.beam - 1
        min_scores[row_idx[is_last]] = beam["score"][is_last]

        def encode_keys(row_idx: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
            """Encode (query, node) pairs as integer keys that sort by shard, query and node."""
            node_ids = node_ids.astype(np.int64)
            return (
                node_ids // self.nodes_per_shard * (len(query_ids) - 1) + row_idx
            ) * self.nodes_per_shard + node_ids

        candidate_keys = []
        for records in (
            unpack_binaries(batch["records"], self.lead_type) for batch in candidates
        ):
            candidate_keys.append(
                encode_keys(
                    np.searchsorted(query_ids, records["query"])[:, None],
                    records["links"],
                )[records["links"] != NO_NODE]
            )
        beam_keys = np.sort(encode_keys(row_idx, beam["node"]))
        all_keys = np.concatenate([beam_keys, *candidate_keys])
        all_keys.sort()
        is_new = is_run_start(all_keys)
        is_new[np.searchsorted(all_keys, beam_keys)] = False
        request_keys, local_indices = np.divmod(all_keys[is_new], self.nodes_per_shard)

        starts, counts = runs(request_keys)
        shard_ids, row_idx = np.divmod(request_keys[starts], len(query_ids))
        vectors = unpack_vectors(searches["vector"], self.dimension)
        requests = as_records(
            self.asker_type,
            query=query_ids[row_idx],
            floor=min_scores[row_idx],
            count=counts,
            vector=vectors[row_idx],
        )
        bounds = lengths_to_offsets(runs(shard_ids)[1])
        yield {
            "shard": shard_ids[bounds[:-1]],
            "sender": np.full(len(bounds) - 1, block),
            "askers": pack_binaries(requests, bounds),
            "places": pack_binaries(
                local_indices.astype(self.place_type),
                lengths_to_offsets(counts)[bounds],
            ),
        }

    def answer(
        self, shard: int, nodes: pa.Table, requests: Batches
    ) -> Iterator[Columns]:
        vectors = unpack_vectors(nodes.sort_by("place")["vectors"], self.dimension)
        for batch in requests:
            records = unpack_binaries(batch["askers"], self.asker_type)
            local_indices, offsets = unpack_binaries(
                batch["places"], self.place_type
            ), lengths_to_offsets(records["count"])
            for chunk in split_by_size(records["count"], _PAIRS_AT_ONCE):
                queries = records[chunk]
                bounds = offsets[chunk.start : chunk.stop + 1].tolist()
                query_spans = zip(
                    queries["vector"].astype(np.float64),
                    map(slice, bounds, bounds[1:]),
                    strict=True,
                )
                scores = np.concatenate(
                    [
                        np.vecdot(vectors.take(local_indices[span], axis=0), vector)
                        for vector, span in query_spans
                    ]
                )
                accepted_idx = np.flatnonzero(
                    scores >= np.repeat(queries["floor"], queries["count"])
                )
                query_ids = np.repeat(queries["query"], queries["count"])[accepted_idx]
                node_ids = (
                    local_indices[bounds[0] + accepted_idx].astype(np.int64)
                    + shard * self.nodes_per_shard
                )
                scored_nodes = as_records(
                    _SCORED_STEP_DTYPE,
                    query=query_ids,
                    node=node_ids,
                    score=scores[accepted_idx],
                )
                yield build_packets(scored_nodes, query_ids // self.queries_per_block)

    def advance(
        self, max_expansions: int, block: int, searches: pa.Table, responses: Batches
    ) -> Iterator[Columns]:
        """Merge scored nodes into a block's beams and select each beam's top `max_expansions` open nodes to expand."""
        searches = searches.sort_by("query")
        query_ids, (row_idx, beam) = searches["query"].to_numpy(), self._beams(searches)
        for scored_nodes in (
            unpack_binaries(batch["records"], _SCORED_STEP_DTYPE) for batch in responses
        ):
            row_idx = np.append(
                row_idx, np.searchsorted(query_ids, scored_nodes["query"])
            )
            beam = np.append(
                beam,
                as_records(
                    self.entry_type,
                    node=scored_nodes["node"],
                    score=scored_nodes["score"],
                    is_open=True,
                ),
            )
            top_idx = top_k_per_group(
                row_idx, beam["node"].astype(np.int64), beam["score"], self.beam
            )
            row_idx = row_idx[top_idx]
            beam = beam.take(top_idx)

        expand_idx = np.flatnonzero(beam["is_open"])
        expand_idx = expand_idx[index_within_run(row_idx[expand_idx]) < max_expansions]
        beam["is_open"][expand_idx] = False
        steps = as_records(
            _STEP_DTYPE,
            query=query_ids[row_idx[expand_idx]],
            node=beam["node"][expand_idx],
        )
        n_steps = np.bincount(row_idx[expand_idx], minlength=len(query_ids))
        state = {
            "shard": pa.array(np.full(len(query_ids), block)),
            "query": searches["query"],
            "vector": searches["vector"],
            "beam": pack_binaries(
                beam, lengths_to_offsets(np.bincount(row_idx, minlength=len(query_ids)))
            ),
            "steps": pack_binaries(steps, lengths_to_offsets(n_steps)),
        }
        is_active = n_steps > 0
        is_shortlisted = index_within_run(row_idx) < self.shortlist
        yield {name: values.filter(is_active) for name, values in state.items()}
        shortlists = group_into_lists(
            beam["node"][is_shortlisted], row_idx[is_shortlisted], len(query_ids)
        )
        yield {
            "query": query_ids[~is_active],
            "shortlist": shortlists.filter(~is_active),
        }

    def _beams(self, searches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the beams into (row indices, entries), with each beam in descending score order."""
        lengths = (
            pc.binary_length(searches["beam"]).fill_null(0).to_numpy()
            // self.entry_type.itemsize
        )
        return (
            lengths_to_run_ids(lengths),
            unpack_binaries(searches["beam"], self.entry_type).copy(),
        )

    def _leads(self, query_ids: np.ndarray, links: np.ndarray) -> Columns:
        return build_packets(
            as_records(self.lead_type, query=query_ids, links=links),
            query_ids // self.queries_per_block,
        )


def search(
    graph: NeighbourGraph, queries: DataFrame, results: int = 20, beam: int = 256
) -> DataFrame:
    """Return the top `results` matches for each query that passes `filter_valid_vectors`, excluding its own id.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision inner product of the
    original vectors. Ties go to the smaller id. Queries with duplicate ids are searched independently. A wider `beam`
    improves recall, and the search is exact if the graph has at most `beam` nodes. See `search_to_recall`.
    """
    if not 0 < results < min(beam, graph.ids_per_node):
        raise ValueError(
            "results must be positive, and less than both the beam and the graph's ids_per_node."
        )
    searcher = _BeamSearch(
        graph.size,
        graph.dimension,
        graph.width,
        graph.nodes_per_shard,
        beam,
        2 * results,
    )
    queries = materialize_rows(
        _with_entry_nodes(filter_valid_vectors(queries), graph)
    ).rows
    nodes = materialize_rows(
        map_groups(graph.links, "shard", searcher.pack, _PACKED_NODES_SCHEMA)
    )
    searches = map_batches(queries, searcher.start, _SEARCH_STATE_SCHEMA)
    candidates = map_batches(queries, searcher.enter, PACKETS_SCHEMA)
    result_states, stale_states = [], []
    for hop in count():
        beams = searches.drop("steps", "shortlist")
        responses = cogroup_shards(
            nodes.rows.drop("links"),
            cogroup_shards(beams, candidates, searcher.ask, _REQUESTS_SCHEMA),
            searcher.answer,
            PACKETS_SCHEMA,
        )
        # Expand only a few nodes in the first hops, since most early beam entries will soon be evicted.
        advance = partial(searcher.advance, min(beam, 4 ** (hop + 1)))
        state = materialize_rows(
            cogroup_shards(beams, responses, advance, _SEARCH_STATE_SCHEMA)
        )
        while stale_states:
            stale_states.pop().release()
        n_active, n_finished = state.rows.agg(
            F.count("shard"), F.count("shortlist")
        ).first()
        (stale_states if n_active and not n_finished else result_states).append(state)
        if not n_active:
            nodes.release()
            shortlisted = union_by_name(
                *(
                    frame.rows.select("query", explode("shortlist").alias("node"))
                    for frame in result_states
                )
            )
            return _rank_candidates(shortlisted, queries, graph.nodes, results)
        searches = state.rows.where("shard IS NOT NULL")
        steps = map_batches(searches.select("steps"), searcher.follow, PACKETS_SCHEMA)
        candidates = cogroup_shards(
            nodes.rows.drop("vectors"), steps, searcher.lead_on, PACKETS_SCHEMA
        )


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: int = 20,
    recall: float = 0.95,
    beam: int = 256,
    max_beam: int = 8192,
    sample_size: int = 200,
) -> DataFrame:
    """Run `search` on all queries, doubling `beam` until `measure_recall` reaches `recall` on `sample_size` of them.

    Recall at a fixed beam width drops as the graph grows, so the width is tuned on the data. The output also includes
    the final `beam` and `measured_recall`. Task memory is proportional to the beam width. If `max_beam` misses the
    target, its result is returned with a warning, and the graph should be rebuilt with a higher degree.
    """
    indexed_vectors = graph.nodes.select(
        explode("vec_ids").alias("vec_id"), "embedding"
    )
    while True:
        matches = materialize_rows(search(graph, queries, results, beam))
        measured_recall = measure_recall(
            matches.rows, queries, indexed_vectors, results, sample_size
        )
        if measured_recall >= recall or beam >= min(max_beam, graph.size):
            break
        matches.release()
        beam = min(2 * beam, max_beam)
    if measured_recall < recall:
        warnings.warn(
            f"A beam of {beam} reaches a recall of only {measured_recall:.3f}.",
            stacklevel=2,
        )
    return matches.rows.withColumns(
        {"beam": lit(beam), "measured_recall": lit(measured_recall)}
    )


def measure_recall(
    matches: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    results: int = 20,
    sample_size: int = 200,
) -> float:
    """Estimate recall@k of `matches`, with k = `results`, using brute-force search on `sample_size` queries.

    A vector tied with the k-th exact result counts as a hit. Recall is 1 if there are no true neighbours.
    """
    sampled_queries = (
        filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    query_ids = sampled_queries["vec_id"].to_numpy()
    dimension = pc.max(pc.list_value_length(sampled_queries["embedding"])).as_py() or 1
    query_vectors = padded(sampled_queries["embedding"], dimension, 0)

    def select_top_k_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in (batch.sort_by("vec_id") for batch in batches):
            scores = query_vectors @ padded(batch["embedding"], dimension, 0).T
            top_idx = np.argsort(-scores, kind="stable")[:, : results + 1]
            yield {
                "query_id": np.repeat(query_ids, top_idx.shape[1]),
                "vec_id": batch["vec_id"].take(top_idx.ravel()),
                "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
            }

    candidates = map_batches(
        filter_valid_vectors(vectors),
        select_top_k_per_batch,
        "query_id long, vec_id long, score double",
    )
    ground_truth = _best(candidates, "query_id", results).groupBy("query_id")
    ground_truth = ground_truth.agg(
        F.count("*").alias("due"), F.min("score").alias("last")
    )
    hits = expr(
        f"least(due, count_if(score >= last OR last - score <= {_SCORE_TOLERANCE} * abs(last))) AS hits"
    )
    joined = ground_truth.join(
        matches.where(col("query_id").isin(query_ids.tolist())), "query_id", "left"
    )
    recall = (
        joined.groupBy("query_id", "due")
        .agg(hits)
        .agg(F.sum("hits") / F.sum("due"))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, results: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    vectors = read_embeddings(spark, data_dir)
    graph = build_neighbour_graph(vectors, ids_per_node=results + 1)
    return search_to_recall(
        graph, vectors.where(col("vec_id") % query_every == 0), results
    )


def _iter_requested_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their `wanted` nodes in bounded-size chunks."""
    lengths = pc.list_value_length(batch["wanted"]).to_numpy()
    for chunk in split_by_size(lengths, _PAIRS_AT_ONCE):
        yield chunk.start + lengths_to_run_ids(lengths[chunk]), batch["wanted"][
            chunk
        ].flatten().to_numpy()


def _with_entry_nodes(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Assign each query a unique id and entry nodes: random nodes plus the node with an identical vector, if any."""
    node_signatures = graph.nodes.select(
        xxhash64("embedding").alias("signature"), col("node").alias("home")
    )
    queries = queries.where(lit(graph.size > 0)).withColumn(
        "signature", xxhash64("embedding")
    )
    queries = skew_join(
        queries,
        node_signatures.groupBy("signature").agg(F.min("home").alias("home")),
        ["signature"],
        "left",
    )
    random_nodes_sql = f"transform(sequence(1, {_ENTRY_NODES}), draw -> pmod(xxhash64(signature, draw), {graph.size or 1}))"
    entry_nodes_sql = (
        f"sort_array(array_compact(array_union({random_nodes_sql}, array(home))))"
    )
    return queries.selectExpr(
        "monotonically_increasing_id() AS query",
        "vec_id",
        "embedding",
        f"{entry_nodes_sql} AS wanted",
    )


def _rank_candidates(
    shortlisted: DataFrame, queries: DataFrame, nodes: DataFrame, results: int
) -> DataFrame:
    query_vectors = queries.selectExpr(
        "query", "vec_id AS query_id", "embedding AS asked"
    )
    inner_product_sql = "aggregate(zip_with(asked, embedding, (a, b) -> coalesce(a * b, 0)), 0D, (sum, term) -> sum + term)"
    scored = (
        shortlisted.join(nodes, "node")
        .join(query_vectors, "query")
        .withColumn("score", expr(inner_product_sql))
    )
    candidates = scored.select(
        "query", "query_id", "score", explode("vec_ids").alias("vec_id")
    )
    return _best(candidates, "query", results).select(
        "query_id", "rank", "vec_id", "score"
    )


def _best(candidates: DataFrame, query_column: str, results: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(query_column).orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.where("vec_id <> query_id")
        .withColumn("rank", rank)
        .where(col("rank") <= results)
    )
