"""Group near-duplicate documents by SimHash fingerprints (Charikar, STOC 2002).

Similar fingerprints are found by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012). Two fingerprints within
`d` bits differ by at most `d // 2` bits in one of their halves. Each fingerprint is therefore indexed in one table per
half and probes a small Hamming ball around each half. Candidate pairs are then verified on all 64 bits.

To avoid pairwise comparison in oversized buckets, they are recursively reindexed on the bits not yet in their key,
which loses no matches. Identical fingerprints are deduplicated first, and tasks emit a spanning forest of their
matches, so the edge count scales with the number of documents rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    first,
    isnull,
    lit,
    lpad,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    is_run_start,
    lengths_to_run_ids,
    split_by_size,
    concat_ranges,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    columns_to_numpy,
    materialize_rows,
    with_text_columns,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.words import Words
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.joins import skew_join, union_by_name

HASH_SEED = 42

# A bucket holds the fingerprints where `fingerprint & mask == key`, plus probes from fingerprints with nearby keys.
_BUCKET_KEYS = ["mask", "key"]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PAIRS_PER_BATCH = 1 << 20


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace `fingerprint`, setting each bit that is set in over half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. Text
    shorter than a shingle is treated as one shingle. Null text and text without words get fingerprint 0.
    """
    return with_text_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all pairs of distinct fingerprints within `max_distance`.

    Buckets with more than `max_bucket_size` rows before probing are split further, which never changes the components.
    """
    rows = fingerprints.select(
        "fingerprint", *(lit(0).cast("long").alias(name) for name in _BUCKET_KEYS)
    )
    masks, edge_dfs = [0], []
    while True:
        rows, masks = _extend_bucket_keys(rows, masks), [
            mask | half for mask in masks for half in _split_free_bits(mask)
        ]
        add_probes = partial(
            _expand_probes,
            segment_bits=64 - masks[0].bit_count(),
            max_distance=max_distance,
        )
        can_overflow = 2 ** (64 - masks[0].bit_count()) > max(max_bucket_size, 4)
        bucket_counts = rows.groupBy(*_BUCKET_KEYS, "segment", "spent").count()
        oversized = materialize_rows(
            add_probes(
                bucket_counts.where(
                    lit(can_overflow) & (col("count") > max_bucket_size)
                )
            ).select(*_BUCKET_KEYS)
        )
        if oversized.rows.isEmpty():
            return union_by_name(
                *edge_dfs, _find_verified_edges(add_probes(rows), max_distance)
            )
        flagged = skew_join(
            add_probes(rows),
            oversized.rows.distinct().withColumn("is_crowded", lit(True)),
            _BUCKET_KEYS,
            "left",
        )
        edge_dfs.append(
            _find_verified_edges(flagged.where("is_crowded IS NULL"), max_distance)
        )
        rows = materialize_rows(
            flagged.where("is_crowded").select("fingerprint", *_BUCKET_KEYS)
        ).rows


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if they differ by at most `max_distance` bits. Texts without words and rows with null
    ids are matched like any others. A component containing only null ids has a null `component_id`.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`, with its columns unchanged.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash, and arbitrarily among rows
    with the same id and text.
    """
    # A plain column as the join key lets the deduplication and the join share one shuffle of the texts.
    join_key = concat_ws(":", "doc_id", "text_hash").alias("key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .where(_document_key() == col("leader"))
        .select(join_key)
    )
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    ).select("row", join_key)
    return (
        rows.groupBy("key")
        .agg(first("row").alias("row"))
        .join(canonical_keys.distinct(), "key")
        .select("row.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _document_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and `leader`, its component's minimum document key."""
    hashed = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    rows = materialize_rows(
        hashed.select("doc_id", xxhash64("text").alias("text_hash"), "fingerprint")
    ).rows
    distinct = materialize_rows(
        rows.groupBy("fingerprint").agg(F.min(_document_key()).alias("first"))
    ).rows
    labelled = with_component(
        distinct,
        "fingerprint",
        connected_components(find_near_duplicate_edges(distinct, max_distance)),
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return skew_join(
        rows,
        skew_join(labelled, canonical_keys, ["component"]).select(
            "fingerprint", "leader"
        ),
        ["fingerprint"],
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        words = Words(batch["text"], fold_case=True)
        shingle_lengths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        doc_idx, starts, data = (
            lengths_to_run_ids(n_shingles),
            concat_ranges(words.first[:-1], n_shingles),
            words.data.tobytes(),
        )
        bounds = zip(
            memoryview(words.starts[starts]),
            memoryview(words.starts[starts + shingle_lengths[doc_idx]] - 1),
            strict=True,
        )
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(data[start:end], HASH_SEED) for start, end in bounds),
            "<u8",
            len(starts),
        )

        hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(doc_idx * 256 + byte, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            for byte in hash_bytes
        )
        bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
        yield {
            "fingerprint": np.packbits(
                2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        }


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _split_free_bits(mask: int) -> tuple[int, int]:
    """Split the bits outside `mask`, which are always contiguous, into lower and upper halves."""
    free_bits = ~mask % 2**64
    lower = free_bits & (free_bits >> free_bits.bit_count() // 2)
    return lower, free_bits ^ lower


def _extend_bucket_keys(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Emit each row twice, extending its key with each half of the free bits. `spent` counts bits already flipped."""
    halves = create_map(
        *chain(
            *(
                (
                    _signed_long_literal(mask),
                    array(*map(_signed_long_literal, _split_free_bits(mask))),
                )
                for mask in masks
            )
        )
    )
    return rows.select("*", explode(halves[col("mask")]).alias("segment")).selectExpr(
        "fingerprint",
        "segment",
        "bit_count((fingerprint & mask) ^ key) AS spent",
        "mask | segment AS mask",
        "key | (fingerprint & segment) AS key",
    )


def _expand_probes(rows: DataFrame, segment_bits: int, max_distance: int) -> DataFrame:
    """Explode each row over the Hamming ball of its latest `segment`, within its remaining distance budget."""
    hamming_ball = chain(
        *(
            combinations(range(segment_bits), radius)
            for radius in range(max_distance // 2 + 1)
        )
    )
    flip_masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in hamming_ball)
    # A segment is contiguous, so its offset is the popcount of (lowest set bit - 1).
    segment_offset = "bit_count((segment & ~shiftleft(segment, 1)) - 1)"
    probes = rows.select("*", expr(f"explode(array({flip_masks})) AS flip")).where(
        f"spent + 2 * bit_count(flip) <= {max_distance}"
    )
    # If neither row of a pair has flipped a bit yet, only the one with the larger segment value needs to probe.
    segment_value = f"shiftrightunsigned(key & segment, {segment_offset})"
    probes = probes.where(f"spent > 0 OR ({segment_value} ^ flip) <= {segment_value}")
    return probes.withColumn("key", expr(f"key ^ shiftleft(flip, {segment_offset})"))


def _find_verified_edges(rows: DataFrame, max_distance: int) -> DataFrame:
    rows = rows.selectExpr(
        *_BUCKET_KEYS,
        "CAST((fingerprint & mask) <> key AS long) AS is_probe",
        "fingerprint",
    )
    buckets = rows.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        "key", "mask", "is_probe"
    )
    return map_batches(
        buckets, partial(_verify_candidates, max_distance), "a long, b long"
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Compare each row with the preceding index entries in its bucket. Entries sort first, and probes are streamed."""
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                columns_to_numpy(batch, *_BUCKET_KEYS, "is_probe", "fingerprint"),
            ]
        )
        mask, key, is_probe, fingerprint = rows
        is_bucket_start = is_run_start(mask, key)
        row_idx = np.arange(rows.shape[1])
        bucket = np.cumsum(is_bucket_start) - 1
        bucket_start = row_idx[is_bucket_start][bucket]
        n_candidates = np.minimum(
            row_idx - bucket_start,
            np.bincount(bucket[is_probe == 0], minlength=len(row_idx))[bucket],
        )
        n_candidates[: carryover.shape[1]] = 0
        root = row_idx.copy()
        for chunk in split_by_size(n_candidates, _PAIRS_PER_BATCH):
            a = np.repeat(row_idx[chunk], n_candidates[chunk])
            b = concat_ranges(bucket_start[chunk], n_candidates[chunk])
            is_match = (
                np.bitwise_count((fingerprint[a] ^ fingerprint[b]).view(np.uint64))
                <= max_distance
            )
            root = _union_components(root, a[is_match], b[is_match])
        yield {
            "a": fingerprint[root != row_idx],
            "b": fingerprint[root[root != row_idx]],
        }
        carryover = rows[:, (bucket == bucket[-1]) & (is_probe == 0)]


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
