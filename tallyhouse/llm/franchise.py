"""Gibbs sampler for the seating arrangement of a hierarchical Pitman-Yor language model (Teh, ACL 2006).

In the Chinese restaurant franchise representation, each context word has a restaurant whose customers are the
tokens that follow it. Each table contributes one customer to a shared parent restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word.

A sweep can run in parallel because dishes are conditionally independent given an auxiliary gamma variable per
restaurant and the parent's word probabilities. Word pairs (bigrams) are therefore sharded by pair hash, which avoids
skew from frequent contexts, and words by word hash. A pair seen only once (a singleton) always has one table and is
excluded from the sweeps. No data that grows with the corpus is broadcast or collected. Shards are stored in bucketed
tables, so a sweep shuffles only the messages between them.

Words and pairs are identified by 64-bit hashes. Expect roughly one collision among four billion distinct words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyhouse.llm.arrays import unpack_binaries, mix64, factorize, runs
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_by_text_size,
    map_batches,
    materialize_rows,
    materialize_bucketed,
)
from tallyhouse.llm.seating import TableSampler, strength_log_likelihood
from tallyhouse.llm.shards import (
    PACKETS_SCHEMA,
    LookupFn,
    sum_by_key,
    as_records,
    dictionary,
    union_bucketed,
    restore_request_order,
    deserialize_arrays,
    look_up,
    cogroup_shards,
    build_packets,
    iter_single_rows,
    serialize_arrays,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.reuse import MaterializedFrame

BLOCK_BYTES = 10 << 20

# The end-of-text token also serves as the context of a text's first token.
_END_TOKEN = np.uint64(0)
_PARENT_STRENGTH = 1.0
_STRENGTH_GRID = np.geomspace(0.01, 100_000, 43)
_CACHED_BYTES = 512 << 10

# Each task processes one bucket. Group shards to amortize task startup, especially the smaller word shards.
_PAIR_SHARDS_PER_BUCKET = 2
_WORD_SHARDS_PER_BUCKET = 8
# Spark ignores bucketing with a single bucket. The maximum is Spark's default limit.
_MIN_BUCKETS, _MAX_BUCKETS = 2, 100_000

_PAIR_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<u4")])
# Each table counts towards `tables` for its context word and the parent's `customers` for its predicted word.
_FIRST_TABLES_DTYPE = np.dtype(
    [("word", "<u8"), ("count", "<i8"), ("tables", "<u4"), ("customers", "<u4")]
)
_EXTRA_TABLES_DTYPE = np.dtype(
    [("word", "<u8"), ("tables", "<i8"), ("customers", "<i8")]
)
_DRAW_DTYPE = np.dtype([("auxiliary", "<f4"), ("probability", "<f4")])

# Arrays stored in a pair shard. For each entry in `dishes`, `context` and `word` are indices into `vocabulary`.
_PAIR_ARRAYS = ("singles", "dishes", "vocabulary", "context", "word", "count")
_WORD_ARRAYS = ("words", "count", "first_tables", "first_customers")
_SEATING_ARRAYS = ("tables", "customers", "parent_tables")
_TOTAL_COLUMNS = ("n_tokens", "n_words", "n_customers", "n_parent_tables")


@dataclass(frozen=True)
class Sample:
    """Summary of one Gibbs sample: token count, vocabulary size, parent customers and tables, and context strength."""

    tokens: int
    vocabulary: int
    customers: int
    parent_tables: int
    strength: float

    def in_parent(self, seated_weight: np.ndarray, discount: float) -> np.ndarray:
        """Return word probabilities in the parent restaurant, given each word's total table weight there."""
        new_table_weight = (_PARENT_STRENGTH + discount * self.parent_tables) / (
            self.vocabulary + 1
        )
        return (seated_weight + new_table_weight) / (_PARENT_STRENGTH + self.customers)


@dataclass(frozen=True)
class Franchise:
    """A model's sharding scheme and per-shard training operations."""

    shards: int
    discount: float
    seed: int

    @property
    def pair_buckets(self) -> int:
        return _bucket_count(self.shards, _PAIR_SHARDS_PER_BUCKET)

    @property
    def word_buckets(self) -> int:
        return _bucket_count(self.shards, _WORD_SHARDS_PER_BUCKET)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.shards)).astype(np.int32)

    def ask(self, keys: np.ndarray, requester: pa.RecordBatch) -> Columns:
        return build_packets(keys, self.shard_of(keys), requester["shard"][0].as_py())

    def received(
        self,
        responses: list[pa.RecordBatch],
        column: str,
        dtype: np.dtype,
        keys: np.ndarray,
    ) -> np.ndarray:
        records = unpack_binaries(
            pa.chunked_array([batch[column] for batch in responses], pa.binary()), dtype
        )
        return restore_request_order(records, self.shard_of(keys))

    def random(self, purpose: bytes, sweep: int, shard: int = 0) -> np.random.Generator:
        """Return a generator seeded per purpose, sweep and shard, so task retries are deterministic."""
        return np.random.default_rng([self.seed, sweep, shard, *purpose])

    def send_pairs(
        self, pass_idx: int, passes: int, batches: Batches
    ) -> Iterator[Columns]:
        is_in_pass = np.arange(self.shards) % passes == pass_idx

        def extract_pairs(docs: pa.RecordBatch) -> np.ndarray:
            tokens, _ = hash_tokens(docs)
            keys = pair_key(np.roll(tokens, 1), tokens)
            indices = np.flatnonzero(is_in_pass[self.shard_of(keys)])
            return as_records(
                _PAIR_DTYPE, context=tokens[indices - 1], word=tokens[indices], count=1
            )

        for batch in split_by_text_size(batches, BLOCK_BYTES):
            pairs = _aggregate_pair_counts(
                np.concatenate(
                    [
                        extract_pairs(chunk)
                        for chunk in split_by_text_size([batch], _CACHED_BYTES)
                    ]
                )
            )
            yield build_packets(pairs, self.shard_of(_get_pair_keys(pairs)))

    def count_pairs(
        self, shard: int, _: pa.Table, messages: Batches
    ) -> Iterator[Columns]:
        """Aggregate a shard's pair counts and send token counts and initial table counts to the word shards."""
        pairs = sum_by_key(messages, _PAIR_DTYPE, _get_pair_keys, "count")
        keys = _get_pair_keys(pairs)
        count = pairs["count"]
        indices, words = factorize(np.append(pairs["context"], pairs["word"]))
        indices = indices.reshape(2, -1)
        yield self._tell_words(
            _FIRST_TABLES_DTYPE, words, indices, tables=np.ones(len(keys)), count=count
        )

        indices, vocabulary = factorize(words[indices[:, count > 1].ravel()])
        arrays = (
            keys[count == 1],
            keys[count > 1],
            vocabulary,
            *indices.reshape(2, -1),
            count[count > 1],
        )
        yield serialize_arrays(shard, **dict(zip(_PAIR_ARRAYS, arrays, strict=True)))

    def count_words(
        self, shard: int, _: pa.Table, messages: Batches
    ) -> Iterator[Columns]:
        """Aggregate a shard's word counts and initialize the seating with one table per dish."""
        words, count, tables, customers = _sum_by_word(
            messages, _FIRST_TABLES_DTYPE
        ).values()
        initial_counts = serialize_arrays(
            shard, count=count, first_tables=tables, first_customers=customers
        )
        yield initial_counts | self._seating(
            shard, words, count, tables, customers, np.minimum(customers, 1)
        )

    def ask_for_draws(self, pair_shards: Batches) -> Iterator[Columns]:
        return (
            self.ask(*deserialize_arrays(row, "vocabulary"), row)
            for row in iter_single_rows(pair_shards)
        )

    def draws(
        self, last_sample: Sample, sweep: int, shard: int, seating: pa.Table
    ) -> LookupFn:
        """Sample each restaurant's auxiliary variable, and each word's probability from the parent's posterior.

        The parent's new-table mass and the normalizing constant are approximated by their means.
        """
        words, tables, customers, parent_tables = deserialize_arrays(
            seating, "words", *_SEATING_ARRAYS
        )
        gamma = self.random(b"draws", sweep, shard).standard_gamma
        auxiliary = gamma(last_sample.strength / self.discount + tables)
        probability = last_sample.in_parent(
            gamma(customers - self.discount * parent_tables), self.discount
        )
        return dictionary(
            words, as_records(_DRAW_DTYPE, auxiliary=auxiliary, probability=probability)
        )

    def reseat(
        self, sweep: int, shard: int, pairs: pa.Table, responses: Batches
    ) -> Iterator[Columns]:
        words, context_idx, word_idx, count = deserialize_arrays(
            pairs, "vocabulary", "context", "word", "count"
        )
        draws = self.received(list(responses), "records", _DRAW_DTYPE, words)
        rate = (
            self.discount
            * draws["auxiliary"][context_idx].astype(np.float64)
            * draws["probability"][word_idx]
        )
        tables = TableSampler(self.discount).draw(
            count, rate, self.random(b"dishes", sweep, shard)
        )
        yield serialize_arrays(shard, tables=tables)
        yield self._tell_words(
            _EXTRA_TABLES_DTYPE, words, (context_idx, word_idx), tables=tables - 1
        )

    def reseat_parent(
        self,
        last_sample: Sample,
        sweep: int,
        shard: int,
        initial_counts: pa.Table,
        messages: Batches,
    ) -> Iterator[Columns]:
        words, count, tables, customers = deserialize_arrays(
            initial_counts, *_WORD_ARRAYS
        )
        deltas = _sum_by_word(messages, _EXTRA_TABLES_DTYPE)
        word_idx = np.searchsorted(words, deltas["word"])
        tables[word_idx] += deltas["tables"]
        customers[word_idx] += deltas["customers"]
        auxiliary = self.random(b"auxiliary", sweep).gamma(
            _PARENT_STRENGTH / self.discount + last_sample.parent_tables
        )
        rate = self.discount * auxiliary / (last_sample.vocabulary + 1)
        parent_tables = TableSampler(self.discount).draw(
            customers, rate, self.random(b"parent", sweep, shard)
        )
        yield self._seating(shard, words, count, tables, customers, parent_tables)

    def _tell_words(
        self,
        dtype: np.dtype,
        words: np.ndarray,
        indices: tuple,
        tables: np.ndarray,
        **dish_counts: np.ndarray,
    ) -> Columns:
        context_idx, word_idx = indices
        updates = as_records(
            dtype, word=words, tables=np.bincount(context_idx, tables, len(words))
        )
        for name, counts in {"customers": tables, **dish_counts}.items():
            updates[name] = np.bincount(word_idx, counts, len(words))
        updates = updates.compress((updates["tables"] | updates["customers"]) > 0)
        return build_packets(updates, self.shard_of(updates["word"]))

    def _seating(
        self, shard: int, words: np.ndarray, count: np.ndarray, *seating: np.ndarray
    ) -> Columns:
        tables, customers, parent_tables = seating
        totals = (count.sum(), len(words), customers.sum(), parent_tables.sum())
        return {
            **serialize_arrays(
                shard, words=words, **dict(zip(_SEATING_ARRAYS, seating, strict=True))
            ),
            **{
                name: [total]
                for name, total in zip(_TOTAL_COLUMNS, totals, strict=True)
            },
            "evidence": [
                strength_log_likelihood(count, tables, self.discount, _STRENGTH_GRID)
            ],
        }


def sample_seatings(
    texts: DataFrame, franchise: Franchise, burn_in: int, samples: int, passes: int
) -> tuple[tuple[Sample, ...], DataFrame, DataFrame]:
    """Count `text` in `passes` passes and return totals, word shards and pair shards for `samples` sweeps after `burn_in`.

    Each word shard has one row with `words` and their `count`, plus one row per `sample` with the `tables` in each
    word's restaurant and its `customers` and `parent_tables` in the parent. Each pair shard has one row with
    singletons (`singles`), repeated pairs (`dishes`) and the latter's `count`, plus one row of `tables` per `sample`.
    """
    pair_buckets = franchise.pair_buckets
    word_buckets = franchise.word_buckets
    pairs, words = _build_count_shards(texts, franchise, passes)
    requests = map_batches(
        pairs.rows.select("shard", "vocabulary"),
        franchise.ask_for_draws,
        PACKETS_SCHEMA,
    )
    bucketed_requests = _materialize_union(word_buckets, requests)
    pair_counts = pairs.rows.drop("singles", "dishes")
    initial_counts = words.rows.select("shard", *_WORD_ARRAYS)
    seating = words.rows
    last_sample = _summarize_seating(words.rows, franchise, 0)
    retained_samples = []
    for sweep in range(1, burn_in + samples + 1):
        draw_fn = partial(franchise.draws, last_sample, sweep)
        draws = look_up(
            seating.select("shard", "words", *_SEATING_ARRAYS),
            bucketed_requests.rows,
            draw_fn,
            word_buckets,
        )
        resample_pairs = partial(franchise.reseat, sweep)
        pair_seating = materialize_rows(
            cogroup_shards(
                pair_counts,
                draws,
                resample_pairs,
                f"{PACKETS_SCHEMA}, tables binary",
                buckets=pair_buckets,
            )
        )
        resample_parent = partial(franchise.reseat_parent, last_sample, sweep)
        parent_rows = cogroup_shards(
            initial_counts,
            _select_messages(pair_seating),
            resample_parent,
            _word_schema("words"),
            buckets=word_buckets,
        )
        word_seating = materialize_bucketed(parent_rows, "shard", word_buckets)
        seating = word_seating.rows
        last_sample = _summarize_seating(word_seating.rows, franchise, sweep)
        retained_samples.append((last_sample, word_seating, pair_seating))
        if len(retained_samples) > samples:
            for stale_seating in retained_samples.pop(0)[1:]:
                stale_seating.release()
    bucketed_requests.release()

    totals, word_seatings, pair_seatings = zip(*retained_samples, strict=True)
    return (
        totals,
        _merge_counts_and_samples(
            words, ["words", "count"], word_seatings, _SEATING_ARRAYS, word_buckets
        ),
        _merge_counts_and_samples(
            pairs,
            ["singles", "dishes", "count"],
            pair_seatings,
            ["tables"],
            pair_buckets,
        ),
    )


def hash_tokens(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count per text. A token's context is its predecessor, wrapping around."""
    tokens, lengths = [], []
    for chunk in split_by_text_size([docs], _CACHED_BYTES):
        words = Words(chunk["text"], fold_case=True)
        tokens.append(np.insert(words.hashes(), words.first[1:], _END_TOKEN))
        lengths.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _get_pair_keys(pairs: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
    return pair_key(pairs["context"], pairs["word"])


def _aggregate_pair_counts(occurrences: np.ndarray) -> np.ndarray:
    keys = _get_pair_keys(occurrences)
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    pairs = occurrences.take(order[starts])
    pairs["count"] = counts
    return pairs


def _build_count_shards(
    texts: DataFrame, franchise: Franchise, passes: int
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Build the pair shards and word shards. The word shards include the initial seating."""
    empty_shards = texts.sparkSession.range(0).toDF("shard")
    schema = f"{PACKETS_SCHEMA}, {_binary_columns(*_PAIR_ARRAYS)}"
    packets_by_pass = (
        map_batches(
            texts, partial(franchise.send_pairs, pass_idx, passes), PACKETS_SCHEMA
        )
        for pass_idx in range(passes)
    )
    counts_by_pass = [
        materialize_rows(
            cogroup_shards(empty_shards, pairs, franchise.count_pairs, schema)
        )
        for pairs in packets_by_pass
    ]
    word_shards = cogroup_shards(
        empty_shards,
        union_by_name(*map(_select_messages, counts_by_pass)),
        franchise.count_words,
        _word_schema(*_WORD_ARRAYS),
    )
    words = _materialize_union(franchise.word_buckets, word_shards)
    pair_shards = (
        union_by_name(*(frame.rows for frame in counts_by_pass))
        .where("sender IS NULL")
        .select("shard", *_PAIR_ARRAYS)
    )
    pairs = materialize_bucketed(pair_shards, "shard", franchise.pair_buckets)
    for frame in counts_by_pass:
        frame.release()
    return pairs, words


def _merge_counts_and_samples(
    counts: MaterializedFrame,
    count_columns: Sequence[str],
    seatings: Sequence[MaterializedFrame],
    sample_columns: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Materialize the arrays needed for scoring as one table and release the intermediate results."""
    sample_dfs = [
        seating.rows.select("shard", lit(i).alias("sample"), *sample_columns)
        for i, seating in enumerate(seatings)
    ]
    merged = _materialize_union(
        buckets,
        counts.rows.select("shard", *count_columns),
        *(df.dropna() for df in sample_dfs),
    )
    for source in (counts, *seatings):
        source.release()
    return merged.rows


def _bucket_count(shards: int, shards_per_bucket: int) -> int:
    return min(max(math.ceil(shards / shards_per_bucket), _MIN_BUCKETS), _MAX_BUCKETS)


def _materialize_union(buckets: int, *dfs: DataFrame) -> MaterializedFrame:
    """Materialize the union of the DataFrames as a bucketed table with one file per bucket."""
    return materialize_bucketed(union_bucketed(buckets, *dfs), "shard", buckets)


def _binary_columns(*names: str) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _word_schema(*array_columns: str) -> str:
    totals = ", ".join(f"{name} long" for name in _TOTAL_COLUMNS)
    return f"shard long, {_binary_columns(*array_columns, *_SEATING_ARRAYS)}, {totals}, evidence array<double>"


def _select_messages(pair_shards: MaterializedFrame) -> DataFrame:
    return pair_shards.rows.where("sender IS NOT NULL").select(
        "shard", "sender", "records"
    )


def _sum_by_word(messages: Batches, dtype: np.dtype) -> dict[str, np.ndarray]:
    return sum_by_key(messages, dtype, itemgetter("word"), *dtype.names[1:])


def _summarize_seating(seating: DataFrame, franchise: Franchise, sweep: int) -> Sample:
    """Aggregate seating totals in two stages and sample the strength from its posterior on a log-spaced grid."""
    zeros = f"array_repeat(0D, {len(_STRENGTH_GRID)})"
    evidence = f"aggregate(collect_list(evidence), {zeros}, (sum, more) -> zip_with(sum, more, (a, b) -> a + b))"
    agg_exprs = [
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _TOTAL_COLUMNS),
        expr(evidence).alias("evidence"),
    ]
    *totals, evidence = (
        seating.groupBy(col("shard") % math.isqrt(franchise.shards))
        .agg(*agg_exprs)
        .agg(*agg_exprs)
        .first()
    )
    noise = franchise.random(b"strength", sweep).gumbel(size=len(_STRENGTH_GRID))
    return Sample(*totals, float(_STRENGTH_GRID[np.argmax(evidence + noise)]))
