"""Parquet table types used as job outputs.

Each supports a single writer at a time. Writes are idempotent: retrying or repeating one does not duplicate rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.operators.joins import repeat_rows, union_by_name
from tallyhouse.sources.folders import (
    ManagedDirectory,
    get_directory_size,
    glob_paths,
    resolve_output_dir,
    path_exists,
)

_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
# Mode prefix for partial compactions: a `since<N>` commit supersedes the commits between commit N and itself.
_SINCE = "since"
_WRITE_NO = "_write_no"


class _Commit(NamedTuple):
    number: int
    mode: str
    label: str
    path: str


def _get_reader(
    spark: SparkSession, schema: StructType | str | None
) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)


class Table:
    """A versioned Parquet table with atomic writes.

    Spark's overwrite mode deletes the directory before computing the new rows, so a crash loses the data and a job
    cannot overwrite its own input. Instead, each write gets its own directory, `<number>-<mode>-<label>`, and is
    committed only once Spark writes the `_SUCCESS` marker. The current snapshot consists of the latest replace commit
    and the commits after it. If `schema` is provided, the table reads as empty before its first write.

    When the snapshot reaches `MAX_WRITES` commits, the newest are compacted into one. An older commit is included
    only if it is at most twice the combined size of the newer ones, so small changes never rewrite a large base.

    Versions written by this instance are deleted once they have been superseded for `RETENTION`, which bounds storage
    for long-running jobs. Versions from earlier runs are never deleted; see `superseded_folders`.
    """

    MAX_WRITES = 32
    RETENTION = timedelta(hours=1)

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._own_folders: dict[int, ManagedDirectory] = {}
        self._superseded_at: dict[int, float] = {}

    def replace(self, df: DataFrame, label: str = "load") -> None:
        """Overwrite the table with `df`, even if `df` is empty."""
        self._write(df, _REPLACE, label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`. If the latest commit is an append with the same label, treat this as a retry and replace it."""
        self._write(df, _APPEND, label)

    def append_missing(self, df: DataFrame) -> None:
        """Idempotently append the rows of `df` that are not already in the table.

        Duplicates are counted and then expanded across tasks. `exceptAll` would write all copies of a row in one task.
        """
        if self.exists():
            combined = union_by_name(
                df.withColumn("_copies", lit(1)),
                self.read().withColumn("_copies", lit(-1)),
            )
            missing = (
                combined.groupBy(*df.columns)
                .agg(F.sum("_copies").alias("_copies"))
                .where("_copies > 0")
            )
            df = repeat_rows(missing, "_copies").select(df.columns)
        self.append(df, uuid.uuid4().hex)

    def label(self) -> str | None:
        """Return the label of the latest successful commit, or None if there is none."""
        return next((commit.label for commit in self._current_writes()), None)

    def exists(self) -> bool:
        return self.label() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders())

    def folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return [commit.path for commit in self._current_writes()]

    def superseded_folders(self) -> list[str]:
        """Return the directories of old versions and failed writes. They can be archived while no job is writing."""
        return sorted(
            {commit.path for commit in self._all_writes()}.difference(self.folders())
        )

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit so that readers scan only one directory."""
        self.replace(self.read(), self.label())

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths and self._schema is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return _get_reader(self.spark, self._schema).parquet(*paths)

    def _current_writes(self) -> Iterator[_Commit]:
        """Yield the commits in the current snapshot, newest first."""
        newer_label, compacted_since = None, float("inf")
        for commit in self._all_writes():
            was_retried = commit.mode == _APPEND and commit.label == newer_label
            if (
                was_retried
                or commit.number > compacted_since
                or not path_exists(self.spark, f"{commit.path}/_SUCCESS")
            ):
                continue
            yield commit
            if commit.mode == _REPLACE:
                return
            newer_label = commit.label
            if commit.mode.startswith(_SINCE):
                newer_label = None
                compacted_since = int(commit.mode.removeprefix(_SINCE))

    def _all_writes(self) -> list[_Commit]:
        commits = []
        for path in glob_paths(self.spark, f"{self.path}/[0-9]*-*-*"):
            version, mode, label = path.rpartition("/")[2].split("-", 2)
            commits.append(_Commit(int(version), mode, label, path))
        return sorted(commits, reverse=True)

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        commits = list(self._current_writes())
        self._expire(commits)
        if len(commits) >= self.MAX_WRITES and (
            mode == _MERGE or mode == _APPEND and label != commits[0].label
        ):
            self._fold(commits)
        self._store(df, mode, label)

    def _fold(self, commits: list[_Commit]) -> None:
        sizes, count = [
            get_directory_size(self.spark, commit.path) for commit in commits
        ], 2
        while count < len(commits) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        if count == len(commits):
            self._store(self.read().hint("rebalance"), _REPLACE, commits[0].label)
        else:
            df = self._net_effect([commit.path for commit in commits[:count]])
            self._store(
                df.hint("rebalance"),
                f"{_SINCE}{commits[count].number}",
                commits[0].label,
            )

    def _expire(self, active_commits: list[_Commit]) -> None:
        now = time.monotonic()
        for version in self._own_folders.keys() - {
            commit.number for commit in active_commits
        }:
            if (
                now - self._superseded_at.setdefault(version, now)
                >= self.RETENTION.total_seconds()
            ):
                self._own_folders.pop(version).remove()
                del self._superseded_at[version]

    def _store(self, df: DataFrame, mode: str, label: str) -> None:
        version = 1 + max((commit.number for commit in self._all_writes()), default=0)
        folder = self._own_folders[version] = ManagedDirectory(
            self.spark, f"{self.path}/{version:08d}-{mode}-{label}"
        )
        df = self._stored_form(df, version)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder.path, "append")
        self._schema = df.schema

    def _net_effect(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths)

    def _stored_form(self, df: DataFrame, version: int) -> DataFrame:
        return df


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only affected rows; reads return the latest per key.

    Each stored row carries its commit version. A negative version marks a tombstone for a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(
            spark,
            path,
            schema and StructType([*schema, StructField(_WRITE_NO, IntegerType())]),
        )
        self.key = list(key)

    def upsert(
        self, df: DataFrame, label: str = "load", instead_of: DataFrame | None = None
    ) -> None:
        """Update existing keys and insert new ones. Keys must be unique in `df`.

        Keys that are in `instead_of` but not in `df` are deleted.
        """
        if instead_of is not None:
            deleted_keys = instead_of.select(*self.key).subtract(df.select(*self.key))
            df = union_by_name(df, deleted_keys.withColumn(_WRITE_NO, lit(-1)))
        self._write(df, _MERGE, label)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally semi-joined to `keys` on the key columns it contains."""
        return (
            self._net_effect(self.folders(), keys)
            .where(col(_WRITE_NO) > 0)
            .drop(_WRITE_NO)
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union `df` with the stored rows for the same keys, giving the full input for a merge."""
        return df.unionByName(self.read(keys=df)) if self.exists() else df

    def _net_effect(
        self, paths: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        versions = self._scan(paths)
        if keys is not None:
            join_keys = [name for name in self.key if name in keys.columns]
            versions = versions.join(
                keys.select(*join_keys).distinct(), join_keys, "semi"
            )
        if len(paths) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(
                F.abs(_WRITE_NO).desc()
            )
            versions = versions.withColumn(
                "_age", row_number().over(newest_first)
            ).where("_age = 1")
        return versions.drop("_age")

    def _stored_form(self, df: DataFrame, version: int) -> DataFrame:
        is_tombstone = col(_WRITE_NO) < 0 if _WRITE_NO in df.columns else lit(False)
        return df.withColumn(_WRITE_NO, when(is_tombstone, -version).otherwise(version))


class DailyTable:
    """A table partitioned by `recon_date` and written with dynamic partition overwrite."""

    DAY = "recon_date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        partition_dirs = glob_paths(self.spark, f"{self.path}/{self.DAY}=*")
        return [
            date.fromisoformat(partition_dir.rpartition("=")[2])
            for partition_dir in partition_dirs
        ]

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `days`.

        Rows are rebalanced by date first, so a small partition gets one file and a large one is written by many tasks.
        """
        previous_files = {day: self._files(day) for day in days}
        writer = df.hint("rebalance", self.DAY).write.partitionBy(self.DAY)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        self._schema = df.schema
        for day, files in previous_files.items():
            if files and files == self._files(day):
                df.drop(self.DAY).limit(0).write.mode("overwrite").parquet(
                    self._folder(day)
                )

    def read(self) -> DataFrame:
        df = _get_reader(self.spark, self._schema).parquet(self.path)
        return df.select(self.DAY, *df.drop(self.DAY).columns)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.DAY}={day}"

    def _files(self, day: date) -> list[str]:
        return glob_paths(self.spark, f"{self._folder(day)}/*.parquet")


def publish(
    df: DataFrame, output_dir: str | None, table_name: str, label: str = "load"
) -> DataFrame:
    """Overwrite `table_name` in `output_dir` with `df` and return the new snapshot."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/{table_name}")
    table.replace(df, label)
    return table.read()
