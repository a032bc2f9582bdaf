"""Path and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no file system API of its own."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
        if paths
        else ""
    )
    return sorted(listing.splitlines())


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    file_system, _ = _get_fs_and_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so other programs can resolve it without knowing the default file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is shared by all executors and survives executor loss.

    On a cluster it must be set in `spark.checkpoint.dir`. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class ManagedDirectory:
    """A directory created and owned by this object. Existing paths are rejected, so they are never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class ScratchDirectory(ManagedDirectory):
    """A temporary directory for intermediate results, deleted when its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
        )
        if scope := _scratch_scope.get(None):
            scope.callback(self.remove)
        else:
            self._file_system.deleteOnExit(self._location)


def create_scratch_dir(spark: SparkSession) -> str:
    return ScratchDirectory(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's tables: `output_dir` if given, otherwise a scratch directory for a trial run."""
    return output_dir.rstrip("/") if output_dir else create_scratch_dir(spark)
