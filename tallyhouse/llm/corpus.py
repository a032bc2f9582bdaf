"""Corpus table readers. As in all jobs, `data_dir` is a directory of `<table>.parquet` or `catalog:<database>`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.sources.feeds import read_with_inferred_schema


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text` and metadata columns such as `lang`, `source` and `n_chars`."""
    return read_with_inferred_schema(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (1 for good text, 0 for junk)."""
    return read_with_inferred_schema(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: `item_id` and `text`."""
    return read_with_inferred_schema(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: `page_id`, `url` and `html`."""
    return read_with_inferred_schema(spark, data_dir, "pages")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: `vec_id` and `embedding` (a numeric array)."""
    return read_with_inferred_schema(spark, data_dir, "embeddings")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, out of `n_folds` deterministic folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def vocabulary_path(name: str) -> str:
    """Return the path of a tokenizer file. Relative names are resolved against `TOKENIZER_DIR`, if it is set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
