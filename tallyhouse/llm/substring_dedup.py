"""Remove passages that repeat anywhere in a corpus, keeping the first occurrence of each.

Word windows are counted with a k-mer counting method from genomics (Li et al., VLDB 2013; Deorowicz et al., KMC 2).
A window's minimiser is the smallest hash among its short word n-grams. Identical windows share a minimiser, as do
most adjacent windows. A run of consecutive windows with the same minimiser (a super-k-mer) is sent to that
minimiser's bucket as one string, so each word is shuffled about three times instead of twenty. Within a bucket,
windows are sorted by their bytes, so the result is exact.

Three optimisations keep buckets small: tasks deduplicate super-k-mers before the shuffle, windows with a hot
minimiser are partitioned by their own hash, and buckets are streamed with only first occurrences kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    merge_spans,
    mix64,
    is_run_start,
    lengths_to_run_ids,
    index_within_run,
    runs,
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
from tallyhouse.llm.words import SPANS_TYPE, WindowHashes, Words
from tallyhouse.operators.joins import skew_join, union_by_name

# Sort keys for documents. Windows are sorted by these keys and then by `start`.
_DOCUMENT_KEYS = ["doc_order", "text_hash"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_REPEATS_SCHEMA = "doc_order long, text_hash long, start long, windows long"
# A null `words` marks a super-k-mer that is already known to be a repeat.
_SUPER_KMERS_SCHEMA = f"{_REPEATS_SCHEMA}, bucket long, words binary"
_MAX_WINDOWS = 64
_SAMPLE_FRACTION = 0.02
# A hot minimiser must exceed this fraction of the sampled windows, which caps the hot key list at 8 MB.
_HOT_KEY_FRACTION = 1e-6


@dataclass(frozen=True)
class _SuperKmerSplitter:
    window: int
    minimiser_words: int
    hot_minimisers: np.ndarray = field(default_factory=partial(np.empty, 0, np.int64))

    def super_kmers(
        self, docs: pa.RecordBatch, pass_no: int = 0, passes: int = 1
    ) -> pa.Table:
        """Return the super-k-mers whose buckets are assigned to pass `pass_no`."""
        words = Words(docs["text"])
        hashes = WindowHashes(words.hashes())
        window_starts = words.window_starts(self.window)
        ngram_hashes = mix64(hashes.of(self.minimiser_words)).view(np.int64)
        bucket = _sliding_minimum(ngram_hashes, self.window - self.minimiser_words + 1)[
            window_starts
        ]
        if len(self.hot_minimisers):
            nearest = self.hot_minimisers.take(
                np.searchsorted(self.hot_minimisers, bucket), mode="clip"
            )
            is_hot = nearest == bucket
            bucket[is_hot] = mix64(hashes.of(self.window)[window_starts[is_hot]]).view(
                np.int64
            )

        doc_idx = lengths_to_run_ids(words.counts)[window_starts]
        run_starts, n_windows = runs(
            doc_idx, bucket, index_within_run(doc_idx, bucket) // _MAX_WINDOWS
        )
        in_current_pass = bucket[run_starts] % passes == pass_no
        run_starts, n_windows = run_starts[in_current_pass], n_windows[in_current_pass]
        return pa.table(
            {
                **{
                    name: docs[name].take(doc_idx[run_starts])
                    for name in _DOCUMENT_KEYS
                },
                "start": window_starts[run_starts] - words.first[doc_idx[run_starts]],
                "windows": n_windows,
                "bucket": bucket[run_starts],
                "words": words.windows(
                    window_starts[run_starts], n_windows + self.window - 1
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    keep_layout: bool = True,
    minimiser_words: int = 4,
    passes: int = 2,
    hot_windows: int = 50_000,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by `doc_id` and then by start
    position, and all windows are evaluated against the original input. Returns one row per input row, with `doc_id`,
    `n_words`, `n_removed`, the removed word `spans` and `kept_text`. If `keep_layout` is false, `kept_text` is the
    remaining words joined by single spaces. Other input columns are ignored.

    Null text is treated as empty and null ids sort last. Rows with the same id and text count as one document and
    get the same result. Different texts with the same id are ordered by their hash.

    The remaining parameters affect only performance. Each of the `passes` rereads the texts and needs `1 / passes` of
    the shuffle space. Minimisers with more than `hot_windows` windows are spread across buckets to reduce skew.
    """
    if min(window, minimiser_words, passes) < 1:
        raise ValueError("window, minimiser_words and passes must be positive.")
    docs = docs.select(
        "doc_id",
        col("text").cast("string"),
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
    )
    cutter = _SuperKmerSplitter(window, min(minimiser_words, window))
    cutter = replace(
        cutter, hot_minimisers=_find_hot_minimisers(docs, cutter, hot_windows)
    )

    repeat_dfs = []
    for pass_no in range(passes):
        super_kmers = map_batches(
            docs,
            partial(_emit_super_kmers, cutter, pass_no, passes),
            _SUPER_KMERS_SCHEMA,
        )
        buckets = super_kmers.repartition("bucket").sortWithinPartitions("bucket")
        repeat_dfs.append(
            materialize_rows(
                map_batches(buckets, partial(_find_repeats, window), _REPEATS_SCHEMA)
            ).rows
        )
    repeats = (
        union_by_name(*repeat_dfs)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("start", "windows")).alias("repeats"))
    )

    return with_text_columns(
        skew_join(docs, repeats, _DOCUMENT_KEYS, "left"),
        partial(_remove_repeats, window, keep_layout),
        f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string",
        repeats=col("repeats"),
    ).select("doc_id", "n_words", "n_removed", "spans", "kept_text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20 or more words and return each document's word counts and remaining-text hash."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_hot_minimisers(
    docs: DataFrame, cutter: _SuperKmerSplitter, hot_windows: int
) -> np.ndarray:
    """Sample the documents and return a sorted array of the minimisers that are too frequent for one bucket."""

    def emit_window_counts(batches: Batches) -> Iterator[Columns]:
        for super_kmers in map(cutter.super_kmers, split_by_text_size(batches)):
            yield {"bucket": super_kmers["bucket"], "windows": super_kmers["windows"]}

    sampled = map_batches(
        docs.sample(_SAMPLE_FRACTION, seed=0),
        emit_window_counts,
        "bucket long, windows long",
    )
    totals = materialize_rows(
        sampled.groupBy("bucket").agg(F.sum("windows").alias("windows"))
    )
    threshold = max(
        _SAMPLE_FRACTION * hot_windows,
        _HOT_KEY_FRACTION * (totals.rows.agg(F.sum("windows")).first()[0] or 0),
    )
    hot_minimisers = (
        totals.rows.where(col("windows") > threshold)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    )
    totals.release()
    return np.sort(hot_minimisers)


def _find_first_occurrences(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of the first occurrence of its `words` and whether its own position is later."""
    order = pc.sort_indices(
        passages, [(name, "ascending") for name in ("words", *_POSITION_KEYS)]
    ).to_numpy()
    words = passages["words"].take(order)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy()
    first_idx = np.empty(len(order), np.int64)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_idx, np.any(
        [
            column != column[first_idx]
            for column in columns_to_numpy(passages, *_POSITION_KEYS)
        ],
        axis=0,
    )


def _merge_adjacent_repeats(repeats: pa.Table) -> Columns:
    """Merge adjacent rows with consecutive windows into single `_REPEATS_SCHEMA` rows."""
    doc_order, text_hash, start, n_windows = columns_to_numpy(
        repeats, *_POSITION_KEYS, "windows"
    )
    run_starts, _ = runs(doc_order, text_hash, start + n_windows - np.cumsum(n_windows))
    return {
        **{name: repeats[name].take(run_starts) for name in _POSITION_KEYS},
        "windows": np.add.reduceat(n_windows, run_starts),
    }


def _emit_super_kmers(
    cutter: _SuperKmerSplitter, pass_no: int, passes: int, batches: Batches
) -> Iterator[Columns]:
    """Split texts into super-k-mers, caching those that keep recurring so that a task emits their words only once."""
    cached = []
    for batch in split_by_text_size(batches):
        super_kmers = pa.concat_tables(
            [*cached, cutter.super_kmers(batch, pass_no, passes)]
        )
        first_idx, is_repeat = _find_first_occurrences(super_kmers)
        row_idx = np.arange(len(super_kmers))
        new_super_kmers = super_kmers.filter(
            (first_idx == row_idx) & (row_idx >= sum(map(len, cached)))
        )
        yield dict(
            zip(new_super_kmers.column_names, new_super_kmers.columns, strict=True)
        )
        repeats = _merge_adjacent_repeats(super_kmers.filter(is_repeat))
        yield {
            **repeats,
            "bucket": pc.bit_wise_xor(repeats["doc_order"], repeats["text_hash"]),
        }
        cached = [super_kmers.take(np.unique(first_idx[first_idx != row_idx]))]


def _find_repeats(window: int, batches: Batches) -> Iterator[Columns]:
    """Find duplicate windows, excluding first occurrences, in a stream of super-k-mers sorted by bucket."""
    carryover = []
    for batch in batches:
        incoming = pa.table(batch)
        is_known_repeat = batch["words"].is_null()
        yield _merge_adjacent_repeats(incoming.filter(is_known_repeat))
        super_kmers = pa.concat_tables(
            [*carryover, incoming.filter(pc.invert(is_known_repeat))]
        )
        if not len(super_kmers):
            continue

        words = Words(super_kmers["words"].combine_chunks())
        window_starts = words.window_starts(window)
        hashes = WindowHashes(words.hashes()).of(window)[window_starts]
        order = np.argsort(hashes)
        is_group_start = is_run_start(hashes[order])
        window_starts = np.sort(
            window_starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
        )

        row_idx = words.text_of(window_starts)
        start, n_windows, bucket = columns_to_numpy(
            super_kmers, "start", "windows", "bucket"
        )
        candidates = pa.table(
            {
                **{name: super_kmers[name].take(row_idx) for name in _DOCUMENT_KEYS},
                "start": start[row_idx] + window_starts - words.first[row_idx],
                "windows": np.ones(len(window_starts), np.int64),
                "words": words.windows(window_starts, window),
            }
        )
        first_idx, is_repeat = _find_first_occurrences(candidates)
        yield _merge_adjacent_repeats(candidates.filter(is_repeat))
        has_first_occurrence = (
            np.bincount(
                row_idx[first_idx != np.arange(len(window_starts))],
                minlength=len(super_kmers),
            )
            < n_windows
        )
        carryover = [super_kmers.filter(has_first_occurrence & (bucket == bucket[-1]))]


def _remove_repeats(
    window: int, keep_layout: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        words = Words(batch["text"])
        doc_idx = lengths_to_run_ids(
            pc.list_value_length(batch["repeats"]).fill_null(0).to_numpy()
        )
        start, n_windows = (
            column.to_numpy() for column in batch["repeats"].flatten().flatten()
        )
        start = start + words.first[doc_idx]
        _, *spans = merge_spans(doc_idx, start, start + n_windows + window - 1)
        yield {
            "n_words": words.counts,
            "n_removed": words.covered(*spans),
            "spans": words.span_lists(*spans),
            "kept_text": (
                words.texts_without(*spans)
                if keep_layout
                else words.joined_without(*spans)
            ),
        }


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM passages
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
