"""Initialise NN-descent with candidate neighbours from an IVF-style search over cells of similar direction.

With random initialisation, NN-descent needs more iterations and yields a worse graph as the dataset grows. Here
each vector is assigned to the cell of its nearest centre and probes a bounded number of nearby cells. Cells are
distributed to tasks in groups (`districts`), so a vector is shuffled once per cell group, not once per probed cell.

The centres are a sample of the vectors, capped at about a million components. Nothing else is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    iter_cache_sized_slices,
    unpack_binaries,
    mix64,
    lengths_to_offsets,
    runs,
)
from tallyhouse.llm.batches import Batches, Columns, map_batches, columns_to_numpy
from tallyhouse.llm.shards import (
    PACKETS_SCHEMA,
    as_records,
    cogroup_shards,
    build_packets,
)

EDGE_DTYPE = np.dtype(
    [("node", "<i8"), ("neighbour", "<i8"), ("score", "<f8"), ("is_fresh", bool)]
)

_CELL_SIZE, _FEWEST_CELLS = 256, 32
_CENTRE_COMPONENTS = 1 << 20
# Each vector probes enough cells for about this many comparisons, capped at this fraction of all cells.
_COMPARISONS, _VISITED_SHARE = 1 << 17, 0.25
_SCORES_AT_ONCE = 1 << 21
_VISITORS_AT_ONCE = 1 << 12


def propose_initial_edges(
    nodes_df: DataFrame,
    card_type: np.dtype,
    n_nodes: int,
    degree: int,
    nodes_per_shard: int,
) -> DataFrame:
    """Return `PACKETS_SCHEMA` rows with a small multiple of `degree` edges per node, routed to the node's shard.

    `nodes_df` has `n_nodes` rows, each with a zero-based `node` id and a `card`: a packed record of `node`, `scale`
    and `code`.
    """
    n_components = n_nodes * card_type["code"].shape[0]
    cell_size = max(
        1,
        min(_CELL_SIZE, n_nodes // _FEWEST_CELLS),
        ceil(n_components / _CENTRE_COMPONENTS),
    )
    sample = nodes_df.where(
        f"node % {cell_size} = pmod(xxhash64(node DIV {cell_size}), {cell_size})"
    ).toArrow()
    centres = unpack_binaries(sample.sort_by("node")["card"], card_type)["code"].astype(
        np.float32
    )
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1)

    assignments_df = map_batches(
        nodes_df, partial(_assign_nearest_centres, card_type, centres), "centre long"
    )
    centre_ids, counts = columns_to_numpy(
        assignments_df.groupBy("centre").count().toArrow().sort_by("centre"),
        "centre",
        "count",
    )
    kernels = _CellKernels(
        card_type=card_type,
        centres=centres[centre_ids],
        first_cell=lengths_to_offsets(np.maximum(1, counts // (2 * cell_size))),
        per_district=max(1, 2 * nodes_per_shard // max(cell_size, _CELL_SIZE)),
        visits=ceil(min(_VISITED_SHARE * len(centre_ids), _COMPARISONS / cell_size)),
        degree=degree,
        nodes_per_shard=nodes_per_shard,
    )
    members_df = map_batches(nodes_df, kernels.settle, PACKETS_SCHEMA).drop("sender")
    return cogroup_shards(
        members_df,
        map_batches(nodes_df, kernels.visit, PACKETS_SCHEMA),
        kernels.propose,
        PACKETS_SCHEMA,
        kernels.districts,
    )


@dataclass(frozen=True)
class _CellKernels:
    """Per-task kernels for cell assignment (`settle`), query routing (`visit`) and neighbour search (`propose`).

    A large cluster is split into several cells: centre `i` owns `range(first_cell[i], first_cell[i + 1])`.
    """

    card_type: np.dtype
    centres: np.ndarray
    first_cell: np.ndarray
    per_district: int
    visits: int
    degree: int
    nodes_per_shard: int

    @property
    def districts(self) -> int:
        return ceil(self.first_cell[-1] / self.per_district)

    @property
    def resident_type(self) -> np.dtype:
        return np.dtype([("card", self.card_type), ("cell", "<i8")])

    @property
    def visitor_type(self) -> np.dtype:
        """The dtype of a query record. `cells` is a bitmask of the cells to probe within the cell group."""
        return np.dtype(
            [
                ("card", self.card_type),
                ("cells", np.uint8, (ceil(self.per_district / 8),)),
            ]
        )

    def settle(self, batches: Batches) -> Iterator[Columns]:
        for records, similarities in _iter_centre_similarities(
            self.card_type, self.centres, batches
        ):
            cell_group, cell = np.divmod(
                self._cell(similarities.argmax(axis=1), records["node"]),
                self.per_district,
            )
            yield build_packets(
                as_records(self.resident_type, card=records, cell=cell), cell_group
            )

    def visit(self, batches: Batches) -> Iterator[Columns]:
        for records, similarities in _iter_centre_similarities(
            self.card_type, self.centres, batches
        ):
            nearest = np.argpartition(similarities, -self.visits)[:, -self.visits :]
            is_probed = np.zeros(
                (len(records), self.districts * self.per_district), bool
            )
            # Use a different salt than for cell assignment, so the cells of a split cluster are linked to each other.
            np.put_along_axis(
                is_probed, self._cell(nearest, ~records["node"][:, None]), True, axis=1
            )
            cell_masks = np.packbits(
                is_probed.reshape(len(records), self.districts, -1), axis=2
            )
            row, cell_group = np.nonzero(cell_masks.any(axis=2))
            yield build_packets(
                as_records(
                    self.visitor_type,
                    card=records.take(row),
                    cells=cell_masks[row, cell_group],
                ),
                cell_group,
            )

    def propose(
        self, cell_group: int, member_table: pa.Table, query_batches: Batches
    ) -> Iterator[Columns]:
        """Select candidates for each query in single precision, then compute the exact scores that NN-descent uses."""
        members = unpack_binaries(member_table["records"], self.resident_type)
        members = members.take(np.lexsort((members["card"]["node"], members["cell"])))
        candidates = members["card"].copy()
        cell = members["cell"]
        vectors = (
            candidates["code"]
            * (candidates["scale"] / candidates["scale"].max(initial=0)).astype(
                np.float32
            )[:, None]
        )
        node_index = pd.Index(candidates["node"])
        for query_batch in (
            unpack_binaries(batch["records"], self.visitor_type)
            for batch in query_batches
        ):
            for queries in (
                query_batch[chunk]
                for chunk in iter_cache_sized_slices(
                    len(query_batch), _VISITORS_AT_ONCE
                )
            ):
                query_idx, candidate_idx = self._chosen(
                    queries,
                    node_index.get_indexer(queries["card"]["node"]),
                    vectors,
                    cell,
                )
                src = queries["card"].take(query_idx)
                dst = candidates.take(candidate_idx)
                score = (
                    np.vecdot(src["code"], dst["code"], dtype=np.float64)
                    * dst["scale"]
                    * src["scale"]
                )
                edges = as_records(
                    EDGE_DTYPE,
                    node=src["node"],
                    neighbour=dst["node"],
                    score=score,
                    is_fresh=True,
                )
                yield build_packets(edges, edges["node"] // self.nodes_per_shard)

    def _chosen(
        self,
        queries: np.ndarray,
        self_idx: np.ndarray,
        vectors: np.ndarray,
        cell: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of `queries` and their best matches in `vectors`, chosen from each probed cell's top k."""
        k_per_cell = min(self.degree, max(2, ceil(4 * self.degree / self.visits)))
        k_per_group = min(
            self.degree, ceil(3 * self.degree / min(self.districts, self.visits))
        )
        query_codes = queries["card"]["code"].astype(np.float32)
        is_probed = np.unpackbits(queries["cells"], axis=1).view(bool)
        scores = np.full(
            (len(queries), self.per_district * k_per_cell), -np.inf, np.float32
        )
        candidate_idx = np.zeros(scores.shape, np.int32)
        for start, size in zip(*runs(cell), strict=True):
            rows = np.flatnonzero(is_probed[:, cell[start]])
            dot_products = (
                query_codes.take(rows, axis=0) @ vectors[start : start + size].T
            )
            self_offset = self_idx[rows] - start
            in_cell = (self_offset >= 0) & (self_offset < size)
            dot_products[in_cell, self_offset[in_cell]] = -np.inf
            for column, (best_idx, score) in enumerate(
                _pop_top_k(dot_products, k_per_cell), cell[start] * k_per_cell
            ):
                candidate_idx[rows, column], scores[rows, column] = (
                    start + best_idx,
                    score,
                )
        best_idx, score = map(
            np.column_stack, zip(*_pop_top_k(scores, k_per_group), strict=True)
        )
        query_idx, rank = np.nonzero(score > -np.inf)
        return query_idx, candidate_idx[query_idx, best_idx[query_idx, rank]]

    def _cell(self, centre: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (
            self.first_cell[centre]
            + mix64(salt).view(np.int64) % np.diff(self.first_cell)[centre]
        )


def _assign_nearest_centres(
    card_type: np.dtype, centres: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for _, similarities in _iter_centre_similarities(card_type, centres, batches):
        yield {"centre": similarities.argmax(axis=1)}


def _iter_centre_similarities(
    card_type: np.dtype, centres: np.ndarray, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield size-bounded chunks of vector records and their dot products with all centres."""
    for records in (unpack_binaries(batch["card"], card_type) for batch in batches):
        for chunk in iter_cache_sized_slices(
            len(records), min(_VISITORS_AT_ONCE, ceil(_SCORES_AT_ONCE / len(centres)))
        ):
            yield records[chunk], records["code"][chunk].astype(np.float32) @ centres.T


def _pop_top_k(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's argmax and maximum `k` times, masking them in place. Faster than sorting for small `k`."""
    rows = np.arange(len(scores))
    for _ in range(k):
        best_idx = scores.argmax(axis=1)
        yield best_idx, scores[rows, best_idx]
        scores[rows, best_idx] = -np.inf
