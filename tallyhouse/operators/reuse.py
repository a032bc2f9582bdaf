"""Materialization and caching helpers for reusing intermediate results. All tolerate executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.sources.folders import ScratchDirectory, get_qualified_path

Result = TypeVar("Result")


class MaterializedFrame:
    """A DataFrame written to shared scratch storage with the given Parquet writer options, then read back.

    This truncates the lineage, snapshots the data and gives the planner accurate size statistics, so it
    broadcasts the DataFrame only if it is actually small.
    """

    def __init__(self, rows: DataFrame, **options: str) -> None:
        spark = rows.sparkSession
        self._folder = ScratchDirectory(spark)
        rows.write.options(**options).mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the scratch files. Call only when the DataFrame will not be read again."""
        self._folder.remove()


class BucketedFrame(MaterializedFrame):
    """A `MaterializedFrame` bucketed by `key`, so grouping by that key needs no shuffle.

    Spark reads bucketing metadata only from the catalog, so a table is registered until `rows` resolves its files.
    """

    def __init__(self, rows: DataFrame, key: str, buckets: int, **options: str) -> None:
        spark = rows.sparkSession
        table_name = f"tallyhouse_{uuid.uuid4().hex}"
        self._folder = ScratchDirectory(spark)
        # The catalog would resolve a relative path against the warehouse directory.
        path = unquote(get_qualified_path(spark, self._folder.path))
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=path, **options
        )
        try:
            self.rows = spark.table(table_name).toDF(*rows.columns)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `MaterializedFrame`, for callers that need the result until their job ends."""
    return MaterializedFrame(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the context. Lost partitions are recomputed."""
    # Without this setting, small shuffle partitions of a cached result are not coalesced.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disks within the context, using no storage memory regardless of size."""
    # PySpark already compresses the blocks it writes, so per-column compression only adds overhead.
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to keep the cluster busy, and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
