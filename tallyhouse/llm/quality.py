"""Classify text quality with a factorisation machine (Rendle, ICDM 2010).

A document is a sparse vector of hashed words, structural statistics, and metadata. Every feature has a weight
and a short vector of latent factors, and each pair of features adds the dot product of their factors to the logit. The
sum over all pairs equals half of (the square of the sum minus the sum of the squares), so it takes linear time.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010): tasks run stochastic gradient descent on
their partition of the examples, and Spark averages their updates. The model has a fixed size, so scoring is one scan.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    pack_binaries,
    unpack_binaries,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    materialize_rows,
    with_text_columns,
)
from tallyhouse.llm.corpus import in_fold, read_documents, read_labels
from tallyhouse.llm.words import WindowHashes, Words

MIN_QUALITY_SCORE = 0.3

_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:?'\"()-",
    bytes(range(128, 256)),
)
# Bytes outside the listed classes, mostly symbols, map to class 0.
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_NUM_RAMPS = 8
_MAX_GRADIENT = 0.5
_ENTRIES_PER_TASK = 2_000_000
_MIN_TASKS = 4
_MIN_STEPS = 60
_EXAMPLES_PER_STEP = 32


@dataclass(frozen=True)
class QualityModel:
    """`parameters` has a row per feature: its weight, then its factors. `metadata` lists the metadata input columns."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(
        self, entries: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's logit and factor sums. `offsets` marks where each document's entries start."""
        terms = (
            self.parameters.take(entries["feature"], axis=0) * entries["value"][:, None]
        )
        sums = np.add.reduceat(terms, offsets[:-1])
        squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets[:-1]
        )
        return (
            sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2,
            sums[:, 1:],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the full `text` is high quality. Null is treated as empty."""
        return with_text_columns(
            docs, self._score, "score double", metadata=_hash_metadata(self.metadata)
        )

    def keep_good(
        self, docs: DataFrame, keep_from: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least `keep_from`, leaving their columns unchanged."""
        inputs = docs.select(
            struct("*").alias("row"),
            "text",
            _hash_metadata(self.metadata).alias("metadata"),
        )
        scored = with_text_columns(
            inputs, self._score, "score double", metadata=col("metadata")
        )
        return scored.where(col("score") >= keep_from).select("row.*")

    def _score(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "score": _sigmoid(
                    self.logits(*_extract_features(batch, len(self.parameters)))[
                        0
                    ].astype(np.float64)
                )
            }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    features: int = 1 << 16,
    factors: int = 7,
    epochs: int = 4,
    learning_rate: float = 0.3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from text and categorical `metadata`, joined on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash. Labels with a null in either column are ignored,
    multiple labels for one id are averaged, and documents are deduplicated to one per id. With no training
    examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    ).join(broadcast(sampled_labels), "doc_id")
    encoded = with_text_columns(
        labelled,
        partial(_encode_features, features),
        "entries binary",
        metadata=col("metadata"),
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("entries"))
    examples = materialize_rows(
        encoded.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .select("doc_id", "label", "entries")
    )

    model = QualityModel(np.zeros((features, 1 + factors), np.float32), tuple(metadata))
    if total_bytes := examples.rows.agg(F.sum(F.length("entries"))).first()[0]:
        model.parameters[:, 1:] = np.random.default_rng(seed).normal(
            0, 0.05, (features, factors)
        )
        n_partitions = max(
            _MIN_TASKS,
            math.ceil(total_bytes / _ENTRY_DTYPE.itemsize / _ENTRIES_PER_TASK),
        )
        partitioned = examples.rows.repartition(n_partitions).sortWithinPartitions(
            "doc_id"
        )
        for epoch in range(epochs):
            run_sgd = partial(
                _run_gradient_descent,
                model,
                learning_rate / math.sqrt(1 + epoch),
                penalty,
                (seed, epoch),
            )
            model = _apply_mean_update(
                model,
                map_batches(partitioned, run_sgd, "feature int, change array<float>"),
            )
    examples.release()
    return model


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on 80% of the corpus labels, holding out the rest for evaluation."""
    return fit_quality_model(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).where(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text alone, and flag whether it meets the quality threshold."""
    scored = fit_corpus_quality_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    """Hash the metadata columns into an array that always includes the text's size bucket."""
    size_bucket = floor(
        log2(coalesce(octet_length(col("text").cast("string")), lit(0)) + 1)
    )
    return array(
        xxhash64(size_bucket), *(xxhash64(lit(name), name) for name in metadata)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics in [0, 1]: byte class and short word ratios, word length, and n-gram repetition."""
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    n_docs = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_idx = lengths_to_run_ids(sizes) * n_classes + np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    byte_ratios = (
        np.bincount(flat_idx, minlength=n_docs * n_classes).reshape(n_docs, n_classes)
        / np.maximum(sizes, 1)[:, None]
    )

    doc_idx = lengths_to_run_ids(words.counts)
    lengths = np.diff(words.starts) - 1
    totals = [
        np.bincount(doc_idx, lengths <= 3, n_docs),
        np.bincount(doc_idx, np.minimum(lengths / 16, 1), n_docs),
    ]
    window_hashes = WindowHashes(hashes)
    for length in (1, 3):
        starts = words.window_starts(length)
        ngrams = doc_idx[starts] << 32 | (
            window_hashes.of(length)[starts] >> np.uint64(32)
        ).astype(np.int64)
        ngrams, counts = np.unique(ngrams, return_counts=True)
        max_counts = np.zeros(n_docs, np.int64)
        np.maximum.at(max_counts, ngrams >> 32, counts)
        totals += [np.bincount(ngrams >> 32, counts - 1, n_docs), max_counts]
    return np.column_stack(
        [byte_ratios, np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]]
    )


def _extract_features(
    batch: pa.RecordBatch, features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature entries and each document's offset into them. Feature 0 is the bias term."""
    words = Words(batch["text"], fold_case=True)
    n_docs = len(batch)
    hashes = words.hashes()
    # Encode each statistic as piecewise-linear ramps, so the model can fit non-linearities and close values stay similar.
    raw_ramps = np.sqrt(_compute_text_statistics(batch["text"], words, hashes))[
        :, :, None
    ] * _NUM_RAMPS - np.arange(_NUM_RAMPS)
    ramps = np.clip(raw_ramps, 0, 1).reshape(n_docs, -1)
    metadata = batch["metadata"].flatten().to_numpy().reshape(n_docs, -1)
    dense = np.ones((n_docs, 1 + ramps.shape[1] + metadata.shape[1]), _ENTRY_DTYPE)
    first_hashed = 1 + ramps.shape[1]
    dense["feature"][:, :first_hashed], dense["value"][:, 1:first_hashed] = (
        np.arange(first_hashed),
        ramps,
    )

    def hash_to_feature(hashes: np.ndarray) -> np.ndarray:
        return first_hashed + (hashes % np.uint64(features - first_hashed)).astype(
            np.int64
        )

    dense["feature"][:, first_hashed:] = hash_to_feature(mix64(metadata))
    flat_idx, counts = np.unique(
        lengths_to_run_ids(words.counts) * features + hash_to_feature(hashes),
        return_counts=True,
    )
    doc_idx, word_feature = np.divmod(flat_idx, features)
    offsets = lengths_to_offsets(
        np.bincount(doc_idx, minlength=n_docs) + dense.shape[1]
    )
    entries = np.empty(offsets[-1], _ENTRY_DTYPE)
    entries[offsets[:-1, None] + np.arange(dense.shape[1])] = dense
    sparse_idx = np.arange(len(doc_idx)) + (doc_idx + 1) * dense.shape[1]
    entries["feature"][sparse_idx], entries["value"][sparse_idx] = (
        word_feature,
        np.sqrt(counts / words.counts[doc_idx]),
    )
    return entries, offsets


def _encode_features(features: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield {"entries": pack_binaries(*_extract_features(batch, features))}


def _run_gradient_descent(
    model: QualityModel,
    learning_rate: float,
    penalty: float,
    seed: tuple[int, int],
    batches: Batches,
) -> Iterator[Columns]:
    """Minimise log loss with mini-batch SGD for at least one pass over a partition, and yield the parameter deltas."""
    if not (batches := list(batches)):
        return
    examples = pa.Table.from_batches(batches)
    entries = unpack_binaries(examples["entries"], _ENTRY_DTYPE)
    labels = examples["label"].to_numpy().astype(np.float32)
    offsets = to_byte_buffer(examples["entries"])[1] // _ENTRY_DTYPE.itemsize
    n_steps = max(_MIN_STEPS, math.ceil(len(examples) / _EXAMPLES_PER_STEP))
    local_model = replace(model, parameters=model.parameters.copy())

    for minibatch in np.resize(
        np.random.default_rng(seed).permutation(len(examples)),
        (n_steps, _EXAMPLES_PER_STEP),
    ):
        lengths = offsets[minibatch + 1] - offsets[minibatch]
        step_entries = entries[concat_ranges(offsets[minibatch], lengths)]
        doc_idx = lengths_to_run_ids(lengths)
        logits, factor_sums = local_model.logits(
            step_entries, lengths_to_offsets(lengths)
        )
        params = local_model.parameters[step_entries["feature"]]
        value = step_entries["value"][:, None]
        logit_gradient = value * np.column_stack(
            [np.ones_like(value), factor_sums[doc_idx] - params[:, 1:] * value]
        )
        gradient = (_sigmoid(logits) - labels[minibatch])[
            doc_idx, None
        ] * logit_gradient + penalty * params
        active_features, inverse = np.unique(
            step_entries["feature"], return_inverse=True
        )
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in gradient.T]
        ) / len(minibatch)
        # Clip the gradient norm: factors multiply each other, so one large step could cause exploding gradients.
        local_model.parameters[active_features] -= (
            learning_rate * gradient / max(1, np.linalg.norm(gradient) / _MAX_GRADIENT)
        )

    updated_features = np.unique(entries["feature"])
    delta = (
        local_model.parameters[updated_features] - model.parameters[updated_features]
    )
    yield {
        "feature": updated_features,
        "change": pa.FixedSizeListArray.from_arrays(delta.ravel(), delta.shape[1]),
    }


def _apply_mean_update(model: QualityModel, deltas: DataFrame) -> QualityModel:
    """Apply the mean of the tasks' deltas. Every non-empty task updates the bias, so its count is the task count."""
    sums = (F.sum(col("change")[column]) for column in range(model.parameters.shape[1]))
    per_feature = deltas.groupBy("feature").agg(count("*"), *sums).toArrow()
    feature, task_counts, *totals = (
        column.to_numpy() for column in per_feature.columns
    )
    parameters = model.parameters.copy()
    parameters[feature] += np.column_stack(totals) / task_counts.max()
    return replace(model, parameters=parameters)
