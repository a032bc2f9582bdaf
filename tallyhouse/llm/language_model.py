"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

A token's probability given the previous token is averaged over several Gibbs samples. The model is too large to
broadcast, so documents are encoded in blocks, and each block looks up its distinct words and word pairs in the
model's shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    iter_cache_sized_slices,
    factorize,
    lengths_to_offsets,
    split_by_size,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_by_text_size,
    map_batches,
    rematerialize,
    materialize_rows,
)
from tallyhouse.llm.corpus import in_fold, read_documents
from tallyhouse.llm.franchise import (
    BLOCK_BYTES,
    Franchise,
    Sample,
    pair_key,
    sample_seatings,
    hash_tokens,
)
from tallyhouse.llm.shards import (
    PACKETS_SCHEMA,
    LookupFn,
    as_records,
    dictionary,
    deserialize_arrays,
    look_up,
    cogroup_shards,
    iter_single_rows,
    serialize_arrays,
)
from tallyhouse.operators.joins import union_by_name

_MIN_SHARDS = 8
_TOKENS_PER_BATCH = 1 << 17
_BLOCKS_SCHEMA = "doc_ids array<long>, lengths binary, vocabulary binary, tokens binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class _Scorer:
    """Scoring operations for model shards and document blocks. Weights are `customers - discount * tables`."""

    franchise: Franchise
    samples: tuple[Sample, ...]

    @property
    def word_type(self) -> np.dtype:
        return np.dtype(
            [
                ("count", "<i8"),
                ("tables", "<f4", (len(self.samples),)),
                *self.pair_type.descr,
            ]
        )

    @property
    def pair_type(self) -> np.dtype:
        return np.dtype([("weight", "<f4", (len(self.samples),))])

    def ask_about_words(self, blocks: Batches) -> Iterator[Columns]:
        return (
            self.franchise.ask(*deserialize_arrays(block, "vocabulary"), block)
            for block in iter_single_rows(blocks)
        )

    def ask_about_pairs(self, blocks: Batches) -> Iterator[Columns]:
        return (
            self.franchise.ask(_Block(block).pair_keys(), block)
            for block in iter_single_rows(blocks)
        )

    def word_facts(self, _: int, shard: pa.Table) -> LookupFn:
        if not len(shard):
            return lambda keys: np.zeros(len(keys), self.word_type)
        words, count = deserialize_arrays(shard, "words", "count")
        weight = _load_sample_matrix(
            shard, "customers"
        ) - self.franchise.discount * _load_sample_matrix(shard, "parent_tables")
        stats = as_records(
            self.word_type,
            count=count,
            tables=_load_sample_matrix(shard, "tables"),
            weight=weight,
        )
        return dictionary(words, stats)

    def pair_facts(self, _: int, shard: pa.Table) -> LookupFn:
        if not len(shard):
            return lambda keys: np.zeros(len(keys), self.pair_type)
        singleton_keys, repeated_keys, count = deserialize_arrays(
            shard, "singles", "dishes", "count"
        )
        stats = np.empty(len(singleton_keys) + len(repeated_keys), self.pair_type)
        stats["weight"][: len(singleton_keys)] = 1 - self.franchise.discount
        stats["weight"][len(singleton_keys) :] = count[
            :, None
        ] - self.franchise.discount * _load_sample_matrix(shard, "tables")
        return dictionary(np.append(singleton_keys, repeated_keys), stats)

    def score(self, _: int, row: pa.Table, responses: Batches) -> Iterator[Columns]:
        block = _Block(row)
        counts, pair_probs = self._predicted(block, list(responses))
        unigram_log_probs = np.log10(
            (counts + 1) / (self.samples[0].tokens + self.samples[0].vocabulary + 1)
        )
        (lengths,) = deserialize_arrays(row, "lengths")
        offsets = lengths_to_offsets(lengths)
        doc_ids = row["doc_ids"].combine_chunks().flatten()
        for chunk in split_by_size(lengths, _TOKENS_PER_BATCH):
            pair_idx = block.pair_of_token[offsets[chunk.start] : offsets[chunk.stop]]
            (_, word_idx), starts = (
                block.words_of(pair_idx),
                offsets[chunk] - offsets[chunk.start],
            )
            yield {
                "doc_id": doc_ids[chunk],
                "n_tokens": lengths[chunk],
                "n_known": np.add.reduceat(
                    counts[word_idx] > 0, starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(unigram_log_probs[word_idx], starts),
                "score": np.add.reduceat(np.log10(pair_probs[pair_idx]), starts),
            }

    def _predicted(
        self, block: _Block, responses: list[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of each word and the mean probability of each pair in a block."""
        stats = self.franchise.received(
            responses, "word_facts", self.word_type, block.words
        )
        weights = self.franchise.received(
            responses, "pair_facts", self.pair_type, block.pair_keys()
        )["weight"]
        discount = self.franchise.discount
        pair_probs = np.zeros(len(weights))
        for chunk in iter_cache_sized_slices(len(weights)):
            context_stats, word_stats = map(stats.take, block.words_of(chunk))
            for i, sample in enumerate(self.samples):
                new_table_weight = sample.strength + discount * context_stats["tables"][
                    :, i
                ].astype(np.float64)
                parent_probs = sample.in_parent(
                    word_stats["weight"][:, i].astype(np.float64), discount
                )
                normalizer = sample.strength + context_stats["count"]
                pair_probs[chunk] += (
                    weights[chunk, i] + new_table_weight * parent_probs
                ) / (normalizer * len(self.samples))
        return stats["count"], pair_probs


class _Block:
    """A decoded document block, holding its distinct `words` and the index of the pair ending at each token."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.words, pair_codes = deserialize_arrays(row, "vocabulary", "tokens")
        pair_codes += np.roll(pair_codes, 1) * len(self.words)
        self.pair_of_token, self._pairs = factorize(pair_codes)

    def words_of(self, pair_idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and word indices into `words` for the selected pairs."""
        context_idx = self._pairs[pair_idx] // len(self.words)
        return context_idx, self._pairs[pair_idx] - context_idx * len(self.words)

    def pair_keys(self) -> np.ndarray:
        keys = np.empty(len(self._pairs), np.uint64)
        for chunk in iter_cache_sized_slices(len(keys)):
            keys[chunk] = pair_key(*map(self.words.take, self.words_of(chunk)))
        return keys


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its shards are stored in the cluster's shared directory for the lifetime of the application."""

    franchise: Franchise
    samples: tuple[Sample, ...]
    words: DataFrame
    pairs: DataFrame

    def score(self, docs: DataFrame, passes: int = 4) -> DataFrame:
        """Return one scored row per input row, with `doc_id`, `n_tokens` and `n_known` (in-vocabulary token count).

        `score` is the log10 probability of the whole text and `perplexity` is its per-token perplexity. `base_score`
        is the log10 probability under a unigram model with add-one smoothing. Null text is treated as empty and has
        only the end token. Ids may be null or duplicated, and other columns are ignored.

        Scoring runs in `passes` passes, each using 1/`passes` of the shuffle space.
        """
        docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        assigned_pass = pmod(xxhash64("doc_id"), lit(passes))
        scores = union_by_name(
            *(
                self._score_at_once(docs.where(assigned_pass == pass_idx))
                for pass_idx in range(passes)
            )
        )
        return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _score_at_once(self, docs: DataFrame) -> DataFrame:
        scorer = _Scorer(self.franchise, self.samples)
        blocks = materialize_rows(
            map_batches(docs, _encode_blocks, _BLOCKS_SCHEMA).withColumn(
                "shard", monotonically_increasing_id()
            )
        )
        word_requests = map_batches(
            blocks.rows.select("shard", "vocabulary"),
            scorer.ask_about_words,
            PACKETS_SCHEMA,
        )
        pair_requests = map_batches(
            blocks.rows.select("shard", "vocabulary", "tokens"),
            scorer.ask_about_pairs,
            PACKETS_SCHEMA,
        )
        word_stats = look_up(
            self.words, word_requests, scorer.word_facts, self.franchise.word_buckets
        )
        pair_stats = look_up(
            self.pairs, pair_requests, scorer.pair_facts, self.franchise.pair_buckets
        )
        responses = union_by_name(
            word_stats.withColumnRenamed("records", "word_facts"),
            pair_stats.withColumnRenamed("records", "pair_facts"),
        )
        return rematerialize(
            blocks, cogroup_shards(blocks.rows, responses, scorer.score, _SCORES_SCHEMA)
        ).rows


def fit_language_model(
    docs: DataFrame,
    discount: float = 0.8,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    passes: int = 2,
    bytes_per_shard: int = 8 << 20,
) -> LanguageModel:
    """Fit a model on all of `docs`, discarding the first `burn_in` Gibbs sweeps and keeping the next `samples`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per row. The strength
    parameter shared by all contexts is sampled along with the seating. Pairs are counted in `passes` passes, each
    using 1/`passes` of the shuffle space, with one shard per `bytes_per_shard` of text. A model fitted on empty input
    contains only the unknown word and assigns probability 1 to every text.
    """
    if not 0 < discount < 1 or samples < 1 or burn_in < 0:
        raise ValueError(
            "The discount must lie between 0 and 1, and at least one sample must be kept."
        )
    texts = docs.select(col("text").cast("string"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    franchise = Franchise(
        max(_MIN_SHARDS, math.ceil(total_bytes / bytes_per_shard)), discount, seed
    )
    return LanguageModel(
        franchise, *sample_seatings(texts, franchise, burn_in, samples, passes)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language model on six of seven document folds and return the log probability of every document."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = fit_language_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.samples[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _load_sample_matrix(shard: pa.Table, column: str) -> np.ndarray:
    return np.column_stack(
        deserialize_arrays(shard.select(["sample", column]).sort_by("sample"), column)
    )


def _encode_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_text_size(batches, BLOCK_BYTES):
        hashes, lengths = hash_tokens(batch)
        tokens, vocabulary = factorize(hashes)
        arrays = serialize_arrays(lengths=lengths, vocabulary=vocabulary, tokens=tokens)
        yield {"doc_ids": [batch["doc_id"].to_pylist()], **arrays}
