"""Readers for the bank's CSV statement files in their landing directory.

Files can be at any depth under `<root>/YYYY/MM/DD/`. The readers return the same rows as the `statement_lines` table,
so every statement job works with either source. Files are read as text, not with the CSV reader, because malformed
records must be preserved verbatim with their line numbers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from tallyhouse.config import DEFAULT_SETTINGS, STATEMENT_FOLDER, ReportSettings
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import SCHEMAS, STATEMENT_LINES, read_statement_lines
from tallyhouse.sources.folders import get_absolute_path, escape_glob, glob_paths

_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[Cc][Ss][Vv]"}


class MissingStatementError(FileNotFoundError):
    """Raised when a required statement has not been delivered."""


class TableStatementSource:
    """Statement source backed by a table of lines. `files` lists each file with its latest delivery time."""

    def __init__(self, lines: DataFrame) -> None:
        self.sparkSession = lines.sparkSession
        self._lines = lines
        self.files = materialize(
            lines.groupBy("file_path").agg(F.max("delivered_at").alias("delivered_at"))
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the lines of the given files, pushing a path range filter down to the scan."""
        in_range = col("file_path").between(
            *files.agg(F.min("file_path"), F.max("file_path")).first()
        )
        return skew_join(
            self._lines.where(in_range),
            files.select("file_path"),
            ["file_path"],
            "semi",
        )


class FileStatementSource:
    """Statement source backed by a directory. `files` comes from the listing; only requested files are opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.sparkSession, self._root = spark, root
        listing = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(root)
        self.files = _with_file_metadata(
            listing.withColumn("value", lit("")), root
        ).select("file_path", "delivered_at")

    def lines_of(self, files: DataFrame) -> DataFrame:
        paths = [
            f"{self._root}/{escape_glob(row.file_path)}"
            for row in files.select("file_path").collect()
        ]
        return _read_numbered_lines(files.sparkSession, self._root, paths)


StatementSource = TableStatementSource | FileStatementSource


def get_statement_source(
    spark: SparkSession, data_dir: str, statement_dir: str | None = None
) -> StatementSource:
    """Return a source for the CSV files under `statement_dir` if given, otherwise for the `statement_lines` table."""
    if statement_dir:
        return FileStatementSource(spark, statement_dir)
    return TableStatementSource(read_statement_lines(spark, data_dir))


def get_day_dir(day: date) -> str:
    """Return the `YYYY/MM/DD/` directory relative to the root, with all three components taken from `day`."""
    return f"{day:%Y/%m/%d}/"


def file_day() -> Column:
    """Parse the date from the `YYYY/MM/DD/` prefix of `file_path`, or return null if it is missing or invalid."""
    return expr("""CASE WHEN file_path RLIKE '^(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}/'
           THEN try_cast(replace(left(file_path, 10), '/', '-') AS date) END""")


def filter_lines_by_date_range(
    lines: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return lines whose path sorts within an inclusive range of date directories. None leaves that end unbounded."""
    if start_date is not None:
        lines = lines.where(col("file_path") >= get_day_dir(start_date))
    if end_date is not None:
        lines = lines.where(
            col("file_path") < get_day_dir(end_date + timedelta(days=1))
        )
    return lines


def get_statement_path(day: date, settings: ReportSettings = DEFAULT_SETTINGS) -> str:
    """Return a day's expected statement path relative to the root: an account's file, or a directory ending in `/`."""
    if settings.bank_account:
        file_stem = f"BS_{day:%Y%m%d}_{settings.bank_account}"
        return f"{get_day_dir(day)}{settings.statement_folder or STATEMENT_FOLDER}/{file_stem}/{file_stem}.CSV"
    return get_day_dir(day) + (
        f"{settings.statement_folder}/" if settings.statement_folder else ""
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    statement_dir: str | None = None,
    day: date | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read lines for one day or all days, from CSV files under `statement_dir` if given, else from `statement_lines`.

    For a single day, `settings` can select a directory or bank account, and can require the statement to be present.
    """
    path = "" if day is None else get_statement_path(day, settings)
    if statement_dir:
        lines = read_statement_files(spark, statement_dir, day, settings)
    elif day is None:
        return read_statement_lines(spark, data_dir)
    else:
        matches_path = (
            col("file_path").startswith(path)
            if path.endswith("/")
            else col("file_path") == path
        )
        lines = read_statement_lines(spark, data_dir).where(matches_path)
    if settings.require_statement and lines.isEmpty():
        raise MissingStatementError(
            f"No statement at {path} in {statement_dir or STATEMENT_LINES}."
        )
    return lines


def read_statement_files(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read numbered lines from one day's files or from all files. The result is empty for a day with no files."""
    path = (
        root
        if day is None
        else f"{root}/{escape_glob(get_statement_path(day, settings))}"
    )
    return _read_numbered_lines(spark, root, [path] if glob_paths(spark, path) else [])


def stream_statement_files(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream lines as files arrive. Streams cannot number rows, so call `add_batch_line_numbers` per micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**{**_READ_OPTIONS, **options}).text(root), root
    )


def add_batch_line_numbers(batch: DataFrame) -> DataFrame:
    """Add line numbers to a micro-batch. Its partitions are fixed, so the generated IDs are stable across scans."""
    return _with_line_numbers(_with_ids(batch))


def _read_numbered_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SCHEMAS[STATEMENT_LINES])
    raw_lines = _with_file_metadata(
        spark.read.options(**_READ_OPTIONS).text(paths), root
    )
    # Materialize the IDs, since a second scan may assign blocks to tasks differently.
    return _with_line_numbers(materialize(_with_ids(raw_lines)))


def _with_file_metadata(raw_lines: DataFrame, root: str) -> DataFrame:
    """Return text lines with their decoded file path relative to `root`, block offset and file modification time."""
    root_length = len(get_absolute_path(raw_lines.sparkSession, root).rstrip("/"))
    path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    return raw_lines.selectExpr(
        f"substr({path_expr}, {root_length + 2}) AS file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line",
        """TIMESTAMP_NTZ '1970-01-01' + unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND
           AS delivered_at""",
    )


def _with_ids(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.withColumn("id", monotonically_increasing_id())


def _with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Convert read-order IDs to per-file line numbers without shuffling a whole file into one partition.

    Large files are split into blocks across tasks. IDs are consecutive within a block, so a line's number is its
    1-based position in the block plus the number of lines in the file's earlier blocks.
    """
    block_stats = raw_lines.groupBy("file_path", "block_start").agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    line_offsets = materialize(
        block_stats.select(
            "file_path", "block_start", (last_line_no - col("last_id")).alias("shift")
        )
    )
    lines_with_offsets = skew_join(
        raw_lines, line_offsets, ["file_path", "block_start"]
    )
    return lines_with_offsets.selectExpr(
        "file_path", "id + shift AS line_no", "line", "delivered_at"
    )
