"""Find and remove benchmark passages in training documents.

The benchmark's normalised word n-grams are broadcast as a set of hashes, so documents are scanned without a
shuffle. Each document n-gram is looked up by hash, and matches are compared byte for byte to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    group_into_lists,
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tallyhouse.llm.batches import Batches, Columns, materialize_rows, with_text_columns
from tallyhouse.llm.corpus import read_benchmark, read_documents
from tallyhouse.llm.words import SPANS_TYPE, WindowHashes, Words
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.running import (
    RANGE_SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
)

# The in-memory index is about fifteen times the size of the text.
BENCHMARK_BYTES_PER_SCAN = 4 << 20

_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "clean_text")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Flag the words in `docs_df` covered by an n-gram of `window` words that also occurs in a benchmark item.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A to Z lower-cased. An item shorter than
    `window` is a single n-gram; a null text has no words. All rows are preserved, with these columns added or replaced:
    `n_words`, `n_hit`, `spans` (matched word spans), `item_ids` (distinct matched ids, as sorted strings) and
    `clean_text` (the text without those spans). An item with a null id still matches but is omitted from `item_ids`.

    At most about `bytes_per_scan` of benchmark text is collected or broadcast at a time. A larger benchmark is split
    into chunks, each of which requires one scan of the documents.
    """
    scanned_df = _scan_documents(docs_df, benchmark_df, window, bytes_per_scan)
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in _RESULT_COLUMNS
    )
    return scanned_df.select(*passthrough_cols, *_RESULT_COLUMNS)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, with their columns unchanged."""
    return (
        _scan_documents(docs_df, benchmark_df, window, bytes_per_scan)
        .where("n_hit = 0")
        .select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, bytes_per_scan: int
) -> DataFrame:
    """Return each document as a `row` struct plus the result columns. The last scan merges in all earlier matches."""

    def scan_chunk(df: DataFrame, items_df: DataFrame) -> DataFrame:
        index = docs_df.sparkSession.sparkContext.broadcast(
            _build_window_index(items_df.toArrow(), window)
        )
        schema = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
        return with_text_columns(
            df, partial(_scan, index), schema, known=col("known_spans")
        )

    *earlier_chunks, last_chunk = _parts(benchmark_df, bytes_per_scan)
    df = docs_df.select(
        struct("*").alias("row"), "text", xxhash64("text").alias("text_hash")
    )
    empty_matches = {
        "known_spans": array().cast(SPANS_TYPE),
        "known_ids": array().cast("array<string>"),
    }
    if earlier_chunks:
        match_dfs = (
            scan_chunk(df.withColumns(empty_matches), chunk).where("n_hit > 0")
            for chunk in earlier_chunks
        )
        prior_matches_df = union_by_name(
            *(
                materialize_rows(match_df.select("text_hash", "spans", "item_ids")).rows
                for match_df in match_dfs
            )
        )
        prior_matches_df = prior_matches_df.groupBy("text_hash").agg(
            flatten(collect_set("spans")).alias("known_spans"),
            flatten(collect_set("item_ids")).alias("known_ids"),
        )
        df = skew_join(df, prior_matches_df, ["text_hash"], "left")
        df = df.withColumns(
            {name: coalesce(name, default) for name, default in empty_matches.items()}
        )
    else:
        df = df.withColumns(empty_matches)
    return scan_chunk(df, last_chunk).withColumn(
        "item_ids", sort_array(array_union("item_ids", "known_ids"))
    )


def _parts(benchmark_df: DataFrame, bytes_per_scan: int) -> list[DataFrame]:
    """Split the benchmark into chunks of about `bytes_per_scan`. A chunk may exceed that by less than one item."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).where("text <> ''")
    item_size = octet_length(concat_ws(" ", "item_id", "text"))
    if (items_df.agg(F.sum(item_size)).first()[0] or 0) <= bytes_per_scan:
        return [items_df]
    sort_cols = items_df.columns
    cumulative_df = with_running_sums(
        with_range_slices(items_df.distinct(), sort_cols),
        [],
        sort_cols,
        col(RANGE_SLICE_COLUMN),
        {"end": item_size},
    )
    chunked_df = materialize_rows(
        cumulative_df.withColumn("part", expr(f"(end - 1) DIV {bytes_per_scan}"))
    ).rows
    chunk_ids = sorted(
        row.part for row in chunked_df.select("part").distinct().collect()
    )
    return [
        chunked_df.where(col("part") == chunk_id).select(*sort_cols)
        for chunk_id in chunk_ids
    ]


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build an inverted index from distinct n-grams to items, sorted by hash, with a bitmap to reject most misses."""
    words = Words(items["text"].combine_chunks(), _NOT_ALPHANUMERIC, fold_case=True)
    lengths = np.minimum(words.counts, window)
    ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = lengths_to_run_ids(ngram_counts)
    starts = concat_ranges(words.first[:-1], ngram_counts)
    hashes = np.empty(len(starts), np.uint64)
    window_hashes = WindowHashes(words.hashes())
    for length in np.unique(lengths[item_idx]):
        hashes[lengths[item_idx] == length] = window_hashes.of(length)[
            starts[lengths[item_idx] == length]
        ]

    order = np.argsort(hashes)
    item_idx = item_idx[order]
    starts = starts[order]
    hashes = hashes[order]
    encoded_ngrams = words.windows(starts, lengths[item_idx]).dictionary_encode()
    ngram_idx = encoded_ngrams.indices.to_numpy()
    bitmap = np.zeros(1 << max(16, (16 * len(hashes)).bit_length()), bool)
    bitmap[_bitmap_slot(hashes, bitmap)] = True
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    return {
        "lengths": np.unique(lengths[item_idx]),
        "bitmap": bitmap,
        "hashes": hashes[np.unique(ngram_idx, return_index=True)[1]],
        "windows": encoded_ngrams.dictionary,
        "item_offsets": lengths_to_offsets(np.bincount(ngram_idx)),
        "items": encoded_ids.indices.to_numpy()[item_idx[np.argsort(ngram_idx)]],
        "item_ids": encoded_ids.dictionary,
    }


def _bitmap_slot(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(bitmap).bit_length())).view(np.int64)


def _find_occurrences(index: dict, words: Words) -> np.ndarray:
    """Return the verified matches as a three-row array: start word, end word (exclusive) and n-gram index."""
    matches = [np.empty((3, 0), np.int64)]
    window_hashes = WindowHashes(words.hashes())
    for length in index["lengths"]:
        hashes = window_hashes.of(length)
        starts = np.flatnonzero(
            index["bitmap"].take(_bitmap_slot(hashes, index["bitmap"]))
        )
        lower, upper = (
            np.searchsorted(index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_idx = np.repeat(starts, upper - lower), concat_ranges(
            lower, upper - lower
        )
        is_equal = pc.equal(
            words.windows(starts, length), index["windows"].take(ngram_idx)
        ).to_numpy(zero_copy_only=False)
        within_doc = starts + length <= words.first[words.text_of(starts) + 1]
        matches.append(
            np.array([starts, starts + length, ngram_idx])[:, is_equal & within_doc]
        )
    return np.hstack(matches)


def _scan(shared_index: Broadcast, batches: Batches) -> Iterator[Columns]:
    index = shared_index.value
    for batch in batches:
        words = Words(batch["text"], _NOT_ALPHANUMERIC, fold_case=True)
        starts, ends, ngram_idx = _find_occurrences(index, words)

        doc_idx, ngram_idx = np.unique([words.text_of(starts), ngram_idx], axis=1)
        item_counts = (
            index["item_offsets"][ngram_idx + 1] - index["item_offsets"][ngram_idx]
        )
        item_idx = index["items"][
            concat_ranges(index["item_offsets"][ngram_idx], item_counts)
        ]
        doc_idx, item_idx = np.unique(
            [np.repeat(doc_idx, item_counts), item_idx], axis=1
        )
        item_ids = index["item_ids"].take(item_idx)

        doc_offsets = words.first[
            lengths_to_run_ids(pc.list_value_length(batch["known"]).to_numpy())
        ]
        prior_starts, prior_ends = (
            doc_offsets + column.to_numpy()
            for column in batch["known"].flatten().flatten()
        )
        starts = np.append(starts, prior_starts)
        ends = np.append(ends, prior_ends)
        _, *spans = merge_spans(words.text_of(starts), starts, ends)
        yield {
            "n_words": words.counts,
            "n_hit": words.covered(*spans),
            "spans": words.span_lists(*spans),
            "item_ids": group_into_lists(
                item_ids.drop_null(),
                doc_idx[item_ids.is_valid().to_numpy(False)],
                len(batch),
            ),
            "clean_text": words.texts_without(*spans),
        }


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""
