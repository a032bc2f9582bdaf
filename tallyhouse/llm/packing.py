"""Pack documents into training sequences of several context sizes (Yao et al., Hierarchical Balance Packing).

Each document is split into windows of the largest context size, and each piece is assigned to the smallest tier it
fits. Tiers are packed from largest to smallest using best fit, and leftover capacity is filled from the smaller
tiers. Sequences in the same tier with similar attention cost are then grouped into a step to avoid straggler ranks.

A single shuffle rebalances pieces across tasks regardless of their source, and they are packed in fixed-size pools.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    pack_binaries,
    copy_byte_ranges,
    is_run_start,
    lengths_to_run_ids,
    index_within_run,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.batches import Batches, Columns, split_by_text_size, map_batches
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.tokenizer import DEFAULT_VOCABULARY, BroadcastTokenizer

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WINDOWS_SCHEMA = "doc_id long, doc_tokens long, start long, ids binary"
_PIECES_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier long,
    step_id long, rank long"""


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes, the number of data-parallel `ranks`, and how many pieces a task packs at once.

    With `cut_to_fill`, if no pending piece fits the remaining capacity, the shortest one is split to fill it, and only
    the last sequence of a pool is padded. Without it, documents that fit the largest tier are never split.
    """

    tiers: Sequence[int] = (128, 256, 512, 1024)
    ranks: int = 8
    cut_to_fill: bool = True
    pool_size: int = 8192

    def fill(self, lengths: np.ndarray) -> np.ndarray:
        """Bin-pack pieces. The result rows are: piece, offset in piece, length, sequence, offset in sequence, tier."""
        pending = sorted(
            (length, piece, 0) for piece, length in enumerate(lengths.tolist())
        )
        tiers = sorted(self.tiers, reverse=True)
        placements = []
        sequence = 0
        for tier, next_tier in zip(tiers, [*tiers[1:], 0], strict=True):
            while pending and pending[-1][0] > next_tier:
                offset = 0
                while selected := self._best_fit(pending, tier - offset):
                    length, piece, piece_offset = selected
                    placements.append(
                        (piece, piece_offset, length, sequence, offset, tier)
                    )
                    offset += length
                sequence += 1
        return np.array(placements).T

    def _best_fit(
        self, pending: list[tuple[int, int, int]], capacity: int
    ) -> tuple[int, int, int] | None:
        """Pop the longest pending piece that fits `capacity`, using a smaller tier if none in the current tier fits."""
        if n_fitting := bisect_right(pending, (capacity, math.inf)):
            return pending.pop(n_fitting - 1)
        if not (capacity and pending and self.cut_to_fill):
            return None
        length, piece, piece_offset = pending.pop(0)
        insort(pending, (length - capacity, piece, piece_offset + capacity))
        return capacity, piece, piece_offset

    def balance(
        self, tier: np.ndarray, cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each sequence a step and rank in snake order by cost. Every tier has the same token budget per rank."""
        order = np.lexsort((-cost, tier))
        step_in_tier, index_in_step = np.divmod(
            index_within_run(tier[order]), self.ranks * (max(self.tiers) // tier[order])
        )
        round_idx, slot = np.divmod(index_in_step, self.ranks)
        step, rank = np.empty((2, len(order)), np.int64)
        step[order] = np.cumsum(is_run_start(tier[order], step_in_tier)) - 1
        rank[order] = np.where(round_idx % 2, self.ranks - 1 - slot, slot)
        return step, rank


DEFAULT_PACKING = PackingConfig()


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = DEFAULT_PACKING,
    vocabulary: str = DEFAULT_VOCABULARY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign every token to exactly one piece of one sequence.

    A piece has `doc_id`, `doc_tokens`, its `start` in the document, `length`, and `ids` as little-endian 32-bit
    integers. It starts at `offset` in `sequence_id`, whose context size is `tier` and which `rank` trains on in
    `step_id`. The last step of a tier in a pool may have fewer sequences than the others.

    A null text is treated as empty and produces only `end_id`. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_into_windows,
        BroadcastTokenizer(docs.sparkSession, vocabulary),
        end_id,
        max(packing.tiers),
    )
    windows = map_batches(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")),
        tokenize,
        _WINDOWS_SCHEMA,
    )
    # Sorting by hash randomises each pool and keeps sequence ids deterministic across task retries.
    rebalanced = windows.hint("rebalance").sortWithinPartitions(
        xxhash64("doc_id", "start"), *windows.columns
    )
    return map_batches(rebalanced, partial(_pack_pieces, packing), _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded `ids` and the piece `lengths` needed for the attention mask."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    group_keys = ["step_id", "rank", "sequence_id", "tier"]
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    grouped = pieces.groupBy(*group_keys).agg(parts)
    return grouped.select(
        *group_keys, ids.alias("ids"), col("parts.length").alias("lengths")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Pack all documents into sequences of up to 1024 tokens, and list the pieces with a checksum of their ids."""
    return with_checksums(
        pack_documents(read_documents(spark, data_dir), vocabulary=vocabulary)
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column at the position of `ids`, and move `ids` to the end."""
    columns = (
        crc32(name).alias("ids_crc32") if name == "ids" else name
        for name in pieces.columns
    )
    return pieces.select(*columns, "ids")


def _tokenize_into_windows(
    tokenizer: BroadcastTokenizer, end_id: int, longest: int, batches: Batches
) -> Iterator[Columns]:
    encoder = tokenizer.load()
    for batch in split_by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
        doc_tokens = np.diff(offsets) + 1
        n_windows = (doc_tokens - 1) // longest + 1
        doc_idx = lengths_to_run_ids(n_windows)
        start = concat_ranges(0, n_windows) * longest
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": start,
            "ids": pack_binaries(
                ids, np.append(offsets[doc_idx] + doc_idx + start, len(ids))
            ),
        }


def _iter_pools(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Yield pools of `size` pieces. A remainder of up to half that size is merged into the last pool."""
    pending = []
    for batch in batches:
        remaining = pa.concat_tables([*pending, pa.table(batch)])
        while len(remaining) > 1.5 * size:
            yield remaining[:size]
            remaining = remaining[size:]
        pending = [remaining]
    yield from pending


def _pack_pieces(packing: PackingConfig, batches: Batches) -> Iterator[Columns]:
    next_sequence = next_step = TaskContext.get().partitionId() << 32
    for pool in _iter_pools(batches, packing.pool_size):
        data, offsets = to_byte_buffer(pool["ids"])
        piece, piece_offset, length, sequence, offset, tier = packing.fill(
            np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize
        )
        step, rank = packing.balance(
            tier[offset == 0], np.bincount(sequence, np.square(length))
        )
        first_byte = offsets[piece] + piece_offset * _TOKEN_ID_DTYPE.itemsize
        yield {
            **{name: pool[name].take(piece) for name in ("doc_id", "doc_tokens")},
            "start": pool["start"].to_numpy()[piece] + piece_offset,
            "length": length,
            "ids": copy_byte_ranges(
                data, first_byte, first_byte + length * _TOKEN_ID_DTYPE.itemsize
            ),
            "sequence_id": next_sequence + sequence,
            "offset": offset,
            "tier": tier,
            "step_id": next_step + step[sequence],
            "rank": rank[sequence],
        }
        next_sequence = next_sequence + len(step)
        next_step = next_step + int(step.max()) + 1
