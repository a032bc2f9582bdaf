"""Compute exact token counts, distributing very large documents across tasks.

Long texts are split into overlapping chunks that are encoded independently with byte offsets. Adjacent chunks are
merged at a shared token (same id and span) that is far enough from both chunk edges for pre-tokenization to match
that of the full text. The result is exact: a token sequence is the BPE encoding of its text if and only if every
adjacent token pair is the encoding of its own text (Berglund and van der Merwe, NCMA 2023), and every adjacent pair
in the merged sequence appears in one of the two encodings. If adjacent chunks share no such token, the text is
retried with a larger overlap, eventually falling back to a single chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    sha2,
    unhex,
    when,
)

from tallyhouse.llm.arrays import (
    copy_byte_ranges,
    lengths_to_run_ids,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_by_text_size,
    map_batches,
    columns_to_numpy,
    materialize_rows,
    with_text_columns,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.tokenizer import DEFAULT_VOCABULARY, BroadcastTokenizer
from tallyhouse.operators.joins import skew_join, union_by_name

_WIDENING_FACTOR = 8
_CHUNKS_SCHEMA = (
    "text_digest binary, chunks long, chunk_no long, offset long, text string"
)
# Seam `n` is the boundary after chunk `n`. At a shared token, the left chunk adds its count of preceding tokens and
# the right chunk subtracts its own. The end of the text is a final boundary that needs no matching right chunk.
_BOUNDARY_TOKENS_SCHEMA = "text_digest binary, chunks long, seam long, start long, end long, id long, sides long, tokens long"


@dataclass(frozen=True)
class _Chunker:
    size: int
    overlap: int

    def widened(self) -> _Chunker:
        return _Chunker(
            max(self.size, 2 * _WIDENING_FACTOR * self.overlap),
            _WIDENING_FACTOR * self.overlap,
        )

    def cut(self, batches: Batches) -> Iterator[Columns]:
        for batch in split_by_text_size(batches):
            data, offsets = to_byte_buffer(batch["text"])
            chunk_counts = np.array(
                [
                    max(1, math.ceil((size - self.overlap) / self.size))
                    for size in np.diff(offsets)
                ]
            )
            doc_idx = lengths_to_run_ids(chunk_counts)
            chunk_no = concat_ranges(0, chunk_counts)
            base_starts = offsets[doc_idx] + chunk_no * self.size
            starts = _align_to_character_start(
                data, np.maximum(base_starts - self.overlap, offsets[doc_idx])
            )
            ends = _align_to_character_start(
                data,
                np.minimum(
                    base_starts + self.size + self.overlap, offsets[doc_idx + 1]
                ),
            )
            yield {
                "text_digest": batch["text_digest"].take(doc_idx),
                "chunks": chunk_counts[doc_idx],
                "chunk_no": chunk_no,
                "offset": starts - offsets[doc_idx],
                "text": copy_byte_ranges(data, starts, ends),
            }

    def seam_tokens(
        self, tokenizer: BroadcastTokenizer, batches: Batches
    ) -> Iterator[Columns]:
        """Encode chunks and yield the candidate tokens for merging at each chunk boundary."""
        encoder = tokenizer.load()
        search_radius = self.overlap - encoder.context_bytes - 3
        for batch in split_by_text_size(batches):
            candidates = []
            chunk_positions = zip(
                *columns_to_numpy(batch, "chunks", "chunk_no", "offset"), strict=True
            )
            encodings = zip(
                chunk_positions, encoder.encode_with_spans(batch["text"]), strict=True
            )
            for row_idx, (
                (num_chunks, chunk_no, offset),
                (ids, starts, ends),
            ) in enumerate(encodings):
                starts, ends, is_last = (
                    starts + offset,
                    ends + offset,
                    chunk_no == num_chunks - 1,
                )
                for boundary_no, sign in [(chunk_no - 1, -1)] * bool(chunk_no) + [
                    (chunk_no, 1)
                ] * (not is_last):
                    boundary_offset = (boundary_no + 1) * self.size
                    stable_indices = _distinct_tokens_within(
                        starts,
                        ends,
                        boundary_offset - search_radius,
                        boundary_offset + search_radius,
                    )
                    candidates += [
                        (row_idx, boundary_no, starts[i], ends[i], ids[i], 1, sign * i)
                        for i in stable_indices
                    ]
                if is_last:
                    candidates.append((row_idx, chunk_no, 0, 0, 0, 2, len(ids)))
            row_idx, *columns = np.array(candidates, np.int64).reshape(-1, 7).T
            yield {
                **{
                    name: batch[name].take(row_idx)
                    for name in ("text_digest", "chunks")
                },
                **dict(
                    zip(
                        ("seam", "start", "end", "id", "sides", "tokens"),
                        columns,
                        strict=True,
                    )
                ),
            }


def count_tokens(
    docs: DataFrame,
    vocabulary: str = DEFAULT_VOCABULARY,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full text of each row in `docs`.

    Null text is treated as empty, ids may be null or duplicated, and other columns are ignored. Texts of up to
    `chunk_bytes` are tokenized in their current partition. Longer texts are split into chunks that extend
    `overlap_bytes` into each adjacent chunk, then shuffled and deduplicated before encoding. Neither parameter
    affects the result, provided the vocabulary is BPE and pre-tokenization depends only on nearby characters
    (unlike, for example, grouping digits from the start of a number).
    """
    if not 0 < 2 * overlap_bytes <= chunk_bytes:
        raise ValueError(
            "overlap_bytes must be positive and at most half of chunk_bytes."
        )
    tokenizer = BroadcastTokenizer(docs.sparkSession, vocabulary)
    is_long = col("n_bytes") > chunk_bytes
    docs = (
        docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        .withColumn("n_bytes", octet_length("text").cast("long"))
        .withColumn("text_digest", when(is_long, unhex(sha2("text", 256))))
    )
    long_text_counts = _count_long_text_tokens(
        docs.where(is_long), tokenizer, _Chunker(chunk_bytes, overlap_bytes)
    )
    with_short_counts = with_text_columns(
        docs,
        partial(_count_batch_tokens, tokenizer),
        "n_tokens long",
        text=when(~is_long, col("text")),
    )
    joined = skew_join(
        with_short_counts.drop("text"), long_text_counts, ["text_digest"], "left"
    )
    return joined.select(
        "doc_id", "n_bytes", coalesce("tokens", "n_tokens").alias("n_tokens")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = DEFAULT_VOCABULARY,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a context length of `limit` tokens."""
    return count_tokens(read_documents(spark, data_dir), vocabulary).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def _count_long_text_tokens(
    docs: DataFrame, tokenizer: BroadcastTokenizer, chunker: _Chunker
) -> DataFrame:
    """Return the token count (`tokens`) for each distinct `text_digest`."""
    texts = docs.select("text_digest", "text")
    pending, results = texts, []
    while True:
        chunks = map_batches(pending, chunker.cut, _CHUNKS_SCHEMA).distinct()
        merged_counts = materialize_rows(
            _splice(
                map_batches(
                    chunks,
                    partial(chunker.seam_tokens, tokenizer),
                    _BOUNDARY_TOKENS_SCHEMA,
                )
            )
        ).rows
        results.append(
            merged_counts.where("is_aligned").select("text_digest", "tokens")
        )
        unaligned = merged_counts.where("NOT is_aligned").select("text_digest")
        if unaligned.isEmpty():
            return union_by_name(*results)
        pending = skew_join(texts, unaligned, ["text_digest"], "semi")
        chunker = chunker.widened()


def _splice(seam_tokens: DataFrame) -> DataFrame:
    text_keys = ["text_digest", "chunks"]
    return (
        seam_tokens.repartition(*text_keys, "seam")
        .groupBy(*text_keys, "seam", "start", "end", "id")
        .agg(F.sum("sides").alias("sides"), F.sum("tokens").alias("tokens"))
        .where("sides = 2")
        .groupBy(*text_keys, "seam")
        .agg(min_by("tokens", "start").alias("tokens"))
        .groupBy(*text_keys)
        .agg(
            F.sum("tokens").alias("tokens"),
            (count("*") == col("chunks")).alias("is_aligned"),
        )
    )


def _count_batch_tokens(
    tokenizer: BroadcastTokenizer, batches: Batches
) -> Iterator[Columns]:
    encoder = tokenizer.load()
    for batch in batches:
        yield {"n_tokens": np.diff(encoder.encode(batch["text"])[1])}


def _align_to_character_start(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Move each byte offset back to the start of its UTF-8 character."""
    for _ in range(3):
        at = at - ((at < len(data)) & (data.take(at, mode="clip") & 0xC0 == 0x80))
    return at


def _distinct_tokens_within(
    starts: np.ndarray, ends: np.ndarray, min_offset: int, max_offset: int
) -> np.ndarray:
    """Return the indices of tokens in a byte range, skipping tokens that share a character (ambiguous spans)."""
    is_candidate = (starts >= min_offset) & (ends <= max_offset) & (starts < ends)
    is_disjoint = ends[:-1] <= starts[1:]
    is_candidate[1:] &= is_disjoint
    is_candidate[:-1] &= is_disjoint
    return np.flatnonzero(is_candidate)
