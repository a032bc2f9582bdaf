"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
`sf_dir` is the corpus directory, which also holds the quality labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import rematerialize, materialize_rows
from tallyhouse.llm.corpus import read_benchmark, read_documents
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.packing import pack_documents, with_checksums
from tallyhouse.llm.quality import fit_corpus_quality_model
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus quality classifier. Null text is treated as an empty string."""
    return fit_corpus_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest document id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and those without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence segments with their token ids. Every row has at least its end token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    materialized = materialize_rows(
        first_stage(spark, read_documents(spark, sf_dir), sf_dir)
    )
    for _, stage in remaining_stages:
        materialized = rematerialize(
            materialized, stage(spark, materialized.rows, sf_dir)
        )
    return materialized.rows
