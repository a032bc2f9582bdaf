"""Build a maximum inner product k-NN graph with NN-descent (Dong, Charikar and Li, WWW 2011).

The graph is initialised with candidate edges from `cells`. A neighbour's neighbour is likely to be a neighbour, so
each iteration gathers the vectors of every node's neighbours and a sample of its reverse neighbours. These are compared
pairwise in a local join, and every node keeps its top candidates, until few neighbour lists change.

Identical vectors are deduplicated into one node. A node gathers at most twice the graph's degree, regardless of its
in-degree. These vector copies dominate the shuffle, so they are sent once to each shard that needs them, quantised to
16 bits with a per-vector scale. Quantised dot products are exact, so a pair scores the same wherever it is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, sort_array

from tallyhouse.llm.arrays import (
    pack_binaries,
    iter_cache_sized_slices,
    unpack_binaries,
    group_into_lists,
    mix64,
    factorize,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    index_within_run,
    concat_ranges,
    runs,
    stable_argsort,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    rematerialize,
    materialize_rows,
)
from tallyhouse.llm.cells import EDGE_DTYPE, propose_initial_edges
from tallyhouse.llm.shards import (
    PACKETS_SCHEMA,
    as_records,
    cogroup_shards,
    build_packets,
    iter_single_rows,
)
from tallyhouse.operators.running import (
    RANGE_SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
)

NO_NODE = -1

# Larger shards reuse more of the vectors they receive. Shard size grows with the graph, capped by task memory.
_LEAST_SHARD = 2048
_SHARDS = 32
_SHARD_COMPONENTS = 1 << 20
_HUBS_AT_ONCE, _HUBS_IN_CACHE = 256, 16
_CODE_DTYPE = np.dtype("<i2")
_EDGES_PER_BATCH = 1 << 17
# A node's `edges` are sorted by descending score, and are flagged as fresh if the last iteration added them.
_NEIGHBOUR_LISTS_SCHEMA = (
    "shard long, node long, card binary, edges binary, n_fresh long"
)
_HUBS_SCHEMA = "shard long, hub long, members array<long>, n_fresh long"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph of `size` nodes, numbered from 0 in order of their smallest vector id, in shards of `nodes_per_shard`.

    `nodes` holds each `node` with its `embedding` and its smallest `vec_ids`. `links` holds, by `shard`, each node's
    `vector` of `dimension` 32-bit floats and up to `width` outgoing `links`: its neighbours, its top reverse
    neighbours, and the next node, which keeps the graph connected.
    """

    nodes: DataFrame
    links: DataFrame
    size: int
    dimension: int
    width: int
    nodes_per_shard: int
    ids_per_node: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct (`vec_id`, `embedding`) rows with a non-null id and a finite, non-zero embedding."""
    vectors = vectors.selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>)"
    )
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    ).distinct()


def build_neighbour_graph(
    vectors: DataFrame,
    degree: int = 32,
    tolerance: float = 0.05,
    max_iterations: int = 20,
    ids_per_node: int = 101,
    nodes_per_shard: int | None = None,
) -> NeighbourGraph:
    """Build a k-NN graph over the vectors that pass `filter_valid_vectors`. Shorter vectors are zero-padded.

    Each node gets `degree` neighbours. Iteration stops once the fraction of neighbours replaced is at most
    `tolerance`. A node stores its `ids_per_node` smallest ids, which supports searches for fewer results than that.
    By default, `nodes_per_shard` is derived from the number and dimension of the vectors.
    """
    nodes = _assign_node_ids(filter_valid_vectors(vectors), ids_per_node)
    size, dimension = nodes.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    max_shard_size = _SHARD_COMPONENTS // max(dimension, 2 * degree)
    nodes_per_shard = nodes_per_shard or max(
        1, min(max_shard_size, max(_LEAST_SHARD, size // _SHARDS + 1))
    )
    descent = _NNDescent(size, dimension, degree, nodes_per_shard)
    embeddings = nodes.select("node", "embedding")
    node_records = materialize_rows(
        map_batches(embeddings, descent.cards, "shard long, node long, card binary")
    )
    candidates = propose_initial_edges(
        node_records.rows, descent.card_type, size, degree, nodes_per_shard
    )
    state = rematerialize(
        node_records,
        cogroup_shards(
            node_records.rows,
            candidates,
            descent.first_lists,
            _NEIGHBOUR_LISTS_SCHEMA,
            descent.shards,
        ),
    )
    for iteration in range(max_iterations):
        # Skip neighbourhoods with no fresh member, as they have no new pairs to compare.
        neighbourhoods = materialize_rows(
            _build_adjacency(state.rows, descent, iteration).where("n_fresh > 0")
        )
        candidates = _propose_edges(state.rows, neighbourhoods.rows, descent)
        state = rematerialize(
            state,
            cogroup_shards(
                state.rows,
                candidates,
                descent.accept,
                _NEIGHBOUR_LISTS_SCHEMA,
                descent.shards,
            ),
        )
        neighbourhoods.release()
        n_replaced = state.rows.agg(F.sum("n_fresh")).first()[0] or 0
        if n_replaced <= tolerance * degree * size:
            break
    packed = map_batches(embeddings, descent.packed, "node long, vector binary")
    links = rematerialize(
        state, _build_search_links(state.rows, descent).join(packed, "node")
    ).rows
    return NeighbourGraph(
        nodes, links, size, dimension, 2 * degree + 1, nodes_per_shard, ids_per_node
    )


def padded(
    values: pa.Array | pa.ChunkedArray, width: int, fill_value: float
) -> np.ndarray:
    """Convert lists to the rows of a matrix, truncating or padding each to `width`."""
    lengths = pc.list_value_length(values).to_numpy()
    row = lengths_to_run_ids(lengths)
    column = concat_ranges(0, lengths)
    flat = pc.list_flatten(values).to_numpy()
    matrix = np.full((len(values), width), fill_value, flat.dtype)
    matrix[row[column < width], column[column < width]] = flat[column < width]
    return matrix


def pack_vectors(embeddings: pa.Array, dimension: int) -> pa.Array:
    return _pack_matrix_rows(_pad_and_clip(embeddings, dimension).astype("<f4"))


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return (
        unpack_binaries(vectors, np.dtype("<f4"))
        .reshape(-1, dimension)
        .astype(np.float64)
    )


def top_k_per_group(
    group: np.ndarray, node: np.ndarray, score: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices of each group's top `k` nodes, by group and descending score. Duplicates keep the first row."""
    group_idx = factorize(group)[0].astype(np.int64)
    pair_key = group_idx * (node.max(initial=0) + 1) + node
    rows = stable_argsort(pair_key)
    rows = rows[is_run_start(pair_key[rows])]
    _, score_rank = np.unique(-score[rows], return_inverse=True)
    rows = rows[stable_argsort(group_idx[rows] * len(rows) + score_rank)]
    return rows[index_within_run(group[rows]) < k]


def _assign_node_ids(vectors: DataFrame, ids_per_node: int) -> DataFrame:
    # Spark also applies this limit before the shuffle, so a heavily duplicated vector shuffles few rows.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    smallest_ids = vectors.withColumn("place", row_number).where(
        col("place") <= ids_per_node
    )
    nodes = smallest_ids.groupBy("embedding").agg(
        sort_array(collect_list("vec_id")).alias("vec_ids")
    )
    sort_keys = ["least_id", "embedding"]
    sliced = with_range_slices(
        nodes.withColumn("least_id", col("vec_ids")[0]), sort_keys
    )
    numbered = with_running_sums(
        sliced, [], sort_keys, col(RANGE_SLICE_COLUMN), {"node": lit(1)}
    )
    return materialize_rows(
        numbered.selectExpr("node - 1 AS node", "embedding", "vec_ids")
    ).rows


def _build_adjacency(
    state: DataFrame, descent: _NNDescent, seed: int | None
) -> DataFrame:
    """Return each node (`hub`) with its neighbourhood (`members`): itself, its neighbours and some reverse neighbours.

    Reverse neighbours are sampled using `seed`, or by top score if it is None. The first `n_fresh` members are fresh.
    """
    edges = state.select("shard", "node", "edges")
    reverse_edges = map_batches(
        edges.select("edges"), partial(descent.turn, seed), PACKETS_SCHEMA
    )
    return cogroup_shards(
        edges, reverse_edges, descent.gather, _HUBS_SCHEMA, descent.shards
    )


def _propose_edges(
    state: DataFrame, neighbourhoods: DataFrame, descent: _NNDescent
) -> DataFrame:
    """Fetch the node records (`card`) for each shard's `neighbourhoods` and run local joins to find candidate edges."""
    requests = map_groups(
        neighbourhoods.select("shard", "members"), "shard", descent.ask, PACKETS_SCHEMA
    )
    node_records = cogroup_shards(
        state.select("shard", "node", "card"),
        requests,
        descent.hand_out,
        PACKETS_SCHEMA,
        descent.shards,
    )
    return cogroup_shards(
        neighbourhoods,
        node_records,
        descent.local_joins,
        PACKETS_SCHEMA,
        descent.shards,
    )


def _build_search_links(state: DataFrame, descent: _NNDescent) -> DataFrame:
    links = f"array_remove(array_union(members, array((hub + 1) % {descent.size or 1})), hub) AS links"
    return _build_adjacency(state, descent, None).selectExpr(
        "shard", "hub AS node", links
    )


def _pad_and_clip(embeddings: pa.Array, dimension: int) -> np.ndarray:
    float32_max = np.finfo(np.float32).max
    return np.clip(padded(embeddings, dimension, 0), -float32_max, float32_max)


def _pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return pack_binaries(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class _NNDescent:
    """The per-task steps of NN-descent, which operate on a shard's neighbour lists or neighbourhoods."""

    size: int
    dimension: int
    degree: int
    nodes_per_shard: int

    @property
    def shards(self) -> int:
        return ceil(self.size / self.nodes_per_shard)

    @property
    def card_type(self) -> np.dtype:
        """The node record dtype: a quantised vector (`scale` times `code`) and a candidate score threshold (`floor`)."""
        return np.dtype(
            [
                ("node", "<i8"),
                ("floor", "<f8"),
                ("scale", "<f8"),
                ("code", _CODE_DTYPE, (self.dimension,)),
            ]
        )

    def packed(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "node": batch["node"],
                "vector": pack_vectors(batch["embedding"], self.dimension),
            }

    def cards(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            node = batch["node"].to_numpy()
            vectors = _pad_and_clip(batch["embedding"], self.dimension)
            scale = (
                np.abs(vectors).max(axis=1, initial=np.finfo(np.float32).tiny)
                / np.iinfo(_CODE_DTYPE).max
            )
            records = as_records(
                self.card_type,
                node=node,
                scale=scale,
                code=np.rint(vectors / scale[:, None]),
            )
            yield {
                "shard": node // self.nodes_per_shard,
                "node": node,
                "card": _pack_matrix_rows(records[:, None]),
            }

    def first_lists(
        self, shard: int, state: pa.Table, candidates: Batches
    ) -> Iterator[Columns]:
        """Initialise neighbour lists from the top candidates, padding short lists with random, unscored neighbours."""
        records = unpack_binaries(state.sort_by("node")["card"], self.card_type).copy()
        edges = self._merged(np.empty(0, EDGE_DTYPE), candidates)
        underfilled = records["node"][
            np.bincount(edges["node"] % self.nodes_per_shard, minlength=len(records))
            < self.degree
        ]
        slot_ids = concat_ranges(
            underfilled * self.degree, np.full(len(underfilled), self.degree)
        )
        random_edges = {
            "node": slot_ids // self.degree,
            "neighbour": mix64(slot_ids) % np.uint64(self.size),
        }
        edges = self._best(
            np.append(
                edges,
                as_records(EDGE_DTYPE, **random_edges, score=-np.inf, is_fresh=True),
            )
        )
        yield self._lists(records, edges, edges["node"] % self.nodes_per_shard)

    def turn(self, seed: int | None, batches: Batches) -> Iterator[Columns]:
        """Reverse edges and route them to their original targets, emitting at most `degree` per node and batch."""
        for batch in batches:
            edges = unpack_binaries(batch["edges"], EDGE_DTYPE)
            reverse_edges = edges.copy()
            reverse_edges["node"], reverse_edges["neighbour"] = (
                edges["neighbour"],
                edges["node"],
            )
            if seed is not None:
                reverse_edges["score"] = mix64(
                    mix64(edges["node"] * self.size + edges["neighbour"])
                    + np.uint64(seed)
                )
            yield self._to_nodes(self._best(reverse_edges))

    def gather(
        self, shard: int, state: pa.Table, reverse_edges: Batches
    ) -> Iterator[Columns]:
        """Union the forward and reverse edges of each node in a shard, deduplicating mutual neighbours."""
        nodes = np.sort(state["node"].to_numpy())
        self_loops = as_records(EDGE_DTYPE, node=nodes, neighbour=nodes)
        edges = np.concatenate(
            [
                self_loops,
                unpack_binaries(state["edges"], EDGE_DTYPE),
                self._merged(self_loops[:0], reverse_edges),
            ]
        )
        node_idx = edges["node"] - nodes[0]
        member = edges["neighbour"]
        is_fresh = edges["is_fresh"]
        pair_key = node_idx * self.size + member
        rows = stable_argsort(2 * pair_key + ~is_fresh)
        rows = rows[is_run_start(pair_key[rows])]
        rows = rows[stable_argsort(2 * node_idx[rows] + ~is_fresh[rows])]
        yield {
            "shard": np.full(len(nodes), shard),
            "hub": nodes,
            "members": group_into_lists(member[rows], node_idx[rows], len(nodes)),
            "n_fresh": np.bincount(
                node_idx[rows[is_fresh[rows]]], minlength=len(nodes)
            ),
        }

    def ask(self, shard: int, neighbourhoods: Batches) -> Iterator[Columns]:
        """Request the node record of each distinct member of a shard's neighbourhoods."""
        members = np.sort(
            np.concatenate(
                [batch["members"].flatten().to_numpy() for batch in neighbourhoods]
            )
        )
        members = members[is_run_start(members)]
        yield build_packets(members, members // self.nodes_per_shard, shard)

    def hand_out(
        self, shard: int, state: pa.Table, requests: Batches
    ) -> Iterator[Columns]:
        records = unpack_binaries(state.sort_by("node")["card"], self.card_type)
        for request in iter_single_rows(requests):
            requested = records.take(
                unpack_binaries(request["records"], np.dtype("<i8"))
                % self.nodes_per_shard
            )
            yield {
                "shard": request["sender"],
                "sender": [shard],
                "records": _pack_matrix_rows(requested[None]),
            }

    def local_joins(
        self, shard: int, neighbourhoods: pa.Table, responses: Batches
    ) -> Iterator[Columns]:
        """Emit candidate edges within each neighbourhood where either end is fresh and the score exceeds the threshold."""
        sizes = pc.list_value_length(neighbourhoods["members"]).to_numpy()
        n_fresh = neighbourhoods["n_fresh"].to_numpy()
        member_idx, members = factorize(
            pc.list_flatten(neighbourhoods["members"]).to_numpy()
        )
        # Responses arrive in shard order, so they are already sorted by node.
        member_records = np.empty(len(members), self.card_type)
        offset = 0
        for records in (
            unpack_binaries(batch["records"], self.card_type) for batch in responses
        ):
            member_records[offset : offset + len(records)] = records
            offset += len(records)
        starts = lengths_to_offsets(sizes)[:-1]
        for chunk in iter_cache_sized_slices(len(sizes), _HUBS_AT_ONCE):
            group_ids = lengths_to_run_ids(sizes[chunk])
            records = member_records.take(
                member_idx[concat_ranges(starts[chunk], sizes[chunk])]
            )
            is_fresh = concat_ranges(0, sizes[chunk]) < n_fresh[chunk][group_ids]
            src, dst, score = map(
                np.concatenate,
                zip(*_find_improving_pairs(group_ids, records), strict=True),
            )
            is_new = is_fresh[src] | is_fresh[dst]
            node = records["node"].copy()
            pairs = {
                "node": node[src[is_new]],
                "neighbour": node[dst[is_new]],
                "score": score[is_new],
            }
            yield self._to_nodes(as_records(EDGE_DTYPE, **pairs, is_fresh=True))

    def accept(
        self, shard: int, state: pa.Table, candidates: Batches
    ) -> Iterator[Columns]:
        """Merge a stream of candidate edges into one shard's neighbour lists."""
        state = state.sort_by("node")
        records = unpack_binaries(state["card"], self.card_type).copy()
        edges = unpack_binaries(state["edges"], EDGE_DTYPE)
        edges = edges.compress(edges["score"] > -np.inf)
        edges["is_fresh"] = False
        edges = self._merged(edges, candidates)
        yield self._lists(records, edges, edges["node"] % self.nodes_per_shard)

    def _merged(self, edges: np.ndarray, candidates: Batches) -> np.ndarray:
        """Return each node's top edges among `edges` and `candidates`. Each merge raises the thresholds for the next."""
        thresholds = np.full(self.nodes_per_shard, -np.inf)
        pending = []
        for incoming in (
            unpack_binaries(batch["records"], EDGE_DTYPE) for batch in candidates
        ):
            pending.append(
                incoming.compress(
                    incoming["score"]
                    >= thresholds[incoming["node"] % self.nodes_per_shard]
                )
            )
            if sum(map(len, pending)) >= max(len(edges) // 2, _EDGES_PER_BATCH):
                edges = self._best(np.concatenate([edges, *pending]))
                pending = []
                worst = edges.compress(
                    index_within_run(edges["node"]) == self.degree - 1
                )
                thresholds[worst["node"] % self.nodes_per_shard] = worst["score"]
        return self._best(np.concatenate([edges, *pending])) if pending else edges

    def _best(self, edges: np.ndarray) -> np.ndarray:
        return edges.take(
            top_k_per_group(
                edges["node"], edges["neighbour"], edges["score"], self.degree
            )
        )

    def _to_nodes(self, edges: np.ndarray) -> Columns:
        return build_packets(edges, edges["node"] // self.nodes_per_shard)

    def _lists(
        self, records: np.ndarray, edges: np.ndarray, node_idx: np.ndarray
    ) -> Columns:
        """Build `_NEIGHBOUR_LISTS_SCHEMA` rows, where `node_idx` maps each edge to its node record.

        A node with a full neighbour list uses its lowest score as the threshold for new candidates.
        """
        is_last = index_within_run(node_idx) == self.degree - 1
        records["floor"] = -np.inf
        records["floor"][node_idx[is_last]] = edges["score"][is_last]
        return {
            "shard": records["node"] // self.nodes_per_shard,
            "node": records["node"].copy(),
            "card": _pack_matrix_rows(records[:, None]),
            "edges": pack_binaries(
                edges, np.searchsorted(node_idx, np.arange(len(records) + 1))
            ),
            "n_fresh": np.bincount(node_idx[edges["is_fresh"]], minlength=len(records)),
        }


def _find_improving_pairs(
    group_ids: np.ndarray, records: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (source rows, target rows, scores) for pairs in a neighbourhood that exceed the source's threshold."""
    code = records["code"]
    scale = records["scale"].copy()
    thresholds = records["floor"] / records["scale"]
    starts, sizes = runs(group_ids)
    by_size = np.argsort(sizes)
    for groups in (
        by_size[chunk] for chunk in iter_cache_sized_slices(len(sizes), _HUBS_IN_CACHE)
    ):
        slots = np.arange(sizes[groups].max())
        is_padding = slots >= sizes[groups, None]
        row = np.where(is_padding, 0, starts[groups, None] + slots)
        vectors = code[row].astype(np.float64)
        # The source's scale does not affect how its candidates rank, so apply it only to pairs above the threshold.
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores *= scale[row][:, None]
        scores[:, slots, slots] = scores[is_padding] = scores.transpose(0, 2, 1)[
            is_padding
        ] = -np.inf
        group, src, dst = np.unravel_index(
            np.flatnonzero(scores > thresholds[row][:, :, None]), scores.shape
        )
        yield row[group, src], row[group, dst], scores[group, src, dst] * scale[
            row[group, src]
        ]
