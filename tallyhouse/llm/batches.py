"""Helpers for running Python kernels on size-bounded Arrow batches and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import split_by_size
from tallyhouse.operators.reuse import BucketedFrame, MaterializedFrame
from tallyhouse.session import session_settings

TEXT_BYTES_PER_BATCH = 2 << 20

Batches = Iterator[pa.RecordBatch]
# An output batch, keyed by column name. Omitted schema columns are filled with nulls.
Columns = dict[str, pa.Array | np.ndarray | Sequence]
Kernel = Callable[[Batches], Iterable[Columns]]
GroupKernel = Callable[[int, Batches], Iterable[Columns]]

_STAGING_SETTINGS = {
    # Once a step's output is in shared storage, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_BUCKETING_SETTINGS = {
    # By default, Spark skips the bucketed scan when a query only copies rows.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # A task that writes a single bucket skips the sort. A task that copies several sorts only a small split.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows can be megabytes each, so check buffer sizes often. Dictionaries and statistics don't help for such values.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def materialize_rows(df: DataFrame) -> MaterializedFrame:
    """Materialise `df` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _STAGING_SETTINGS):
        return MaterializedFrame(df, **_STAGING_OPTIONS)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> MaterializedFrame:
    """Materialise `df` like `materialize_rows`, bucketed for reuse by later steps that group by `key`."""
    with session_settings(df.sparkSession, _STAGING_SETTINGS | _BUCKETING_SETTINGS):
        return BucketedFrame(df, key, n_buckets, **_STAGING_OPTIONS)


def rematerialize(previous: MaterializedFrame, df: DataFrame) -> MaterializedFrame:
    """Materialise the next state of an iteration, then release the previous state."""
    next_state = materialize_rows(df)
    previous.release()
    return next_state


def split_by_text_size(
    batches: Batches, max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Batches:
    """Split batches so that each has at most `max_bytes` of `text`. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run `mapInArrow` with a kernel that yields `Columns`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(output, arrow_schema) for output in kernel(batches)
        ),
        spark_schema,
    )


def map_groups(df: DataFrame, key: str, kernel: GroupKernel, schema: str) -> DataFrame:
    """Run `applyInArrow` with a kernel that streams each group. Empty tasks never start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(keys: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        return (
            _to_record_batch(output, arrow_schema)
            for output in kernel(keys[0].as_py(), iter(batches))
        )

    return df.groupBy(key).applyInArrow(apply_kernel, spark_schema)


def with_text_columns(
    df: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add or replace the columns in `schema`, which `kernel` computes for each row from `text` and `inputs`.

    Only `text` and `inputs` are sent to Python, batched with `split_by_text_size`. Other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for output in kernel(
            split_by_text_size(map(pa.RecordBatch.from_struct_array, struct_arrays))
        ):
            yield _to_record_batch(output, arrow_schema).to_struct_array()

    inputs = {"text": col("text").cast("string"), **inputs}
    result = compute(struct(*(column.alias(name) for name, column in inputs.items())))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [
            _to_arrow_array(columns.get(field.name, nulls), field.type)
            for field in schema
        ],
        schema=schema,
    )


def _to_arrow_array(
    values: pa.Array | pa.ChunkedArray | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
