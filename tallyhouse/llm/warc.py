"""Read and write WARC 1.1 archives (ISO 28500) without loading whole records into memory.

The reader and writer both use a chunk table. A record's payload is split across rows that share its `record_id`,
with a zero-based `chunk_no` and `is_last` set on the final row. An empty payload is a single empty chunk. Every row
repeats the record's `headers` and `http_head` (the HTTP status line and headers preceding the payload). The reader
also adds the payload's cumulative size and SHA-1, so a record's last row has the values for the full payload.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    map_filter,
    map_values,
    regexp_replace,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from tallyhouse.llm.batches import Batches, Columns, map_batches
from tallyhouse.session import get_target_parallelism
from tallyhouse.sources.folders import (
    get_absolute_path,
    escape_glob,
    create_directory,
    path_exists,
    get_qualified_path,
)

CHUNK_BYTES = 16 << 10
CHUNK_SCHEMA = """
    record_id string, chunk_no long, is_last boolean, headers map<string, string>, http_head binary, data binary,
    bytes_so_far long, sha1_so_far string"""

_WRITTEN_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_MANIFEST = "_manifest"
_SEGMENT_SCHEMA = "file string, start long, end long, records long"
_BYTES_PER_BATCH = 4 << 20
_MAX_HEAD_BYTES = 16 << 20
_GZIP_WBITS = 31


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    segment_bytes: int = 8 << 20,
    level: int = 4,
) -> None:
    """Append the records in a chunk table to the archives in `folder`, one gzip member per record.

    Set `in_order` to skip the shuffle if each record's chunks are already consecutive and ordered within one
    partition. A record with a missing chunk or an incorrect Content-Length fails the job.

    Each task attempt writes its own file, and Spark commits a manifest of the successful attempts, so executor
    loss and task retries do not duplicate records. The manifest lists segments of about `segment_bytes`, which can
    be read in parallel.
    """
    spark = chunks.sparkSession
    chunks = chunks.select(*_WRITTEN_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    create_directory(spark, folder)
    write_partition = partial(
        _write_file, get_qualified_path(spark, folder), segment_bytes, level
    )
    map_batches(chunks, write_partition, _SEGMENT_SCHEMA).write.mode("append").parquet(
        f"{folder}/{_MANIFEST}/segments"
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the WARC records in `folder` into a DataFrame with `CHUNK_SCHEMA`.

    Uses the manifest if there is one. Otherwise reads all .warc and .warc.gz files recursively, since crawlers may
    write to subdirectories. Header names keep their case, and the values of a repeated header are joined with
    commas. A corrupt file fails the job with an error that names the file.
    """
    if path_exists(spark, f"{folder}/{_MANIFEST}"):
        segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(
            f"{escape_glob(folder)}/{_MANIFEST}/segments"
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        absolute_path = regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
        relative_path = substr(
            absolute_path, lit(len(get_absolute_path(spark, folder).rstrip("/")) + 2)
        )
        segments = reader.load(escape_glob(folder)).withColumn("file", relative_path)
        segments = segments.selectExpr("file", "0L AS start", "length AS end")
    segments = segments.select("file", "start", "end").repartition(
        min(get_target_parallelism(spark), segments.count()) or 1
    )
    return map_batches(
        segments,
        partial(_read_segments, get_qualified_path(spark, folder), chunk_bytes),
        CHUNK_SCHEMA,
    )


def split_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows with `headers`, `http_head` and a binary `payload` into ordered chunks ready for writing."""
    last_chunk_no = expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}")
    exploded = records.withColumn("last", last_chunk_no).withColumn(
        "chunk_no", expr("explode(sequence(0, last))")
    )
    return exploded.selectExpr(
        "headers['WARC-Record-ID'] AS record_id",
        "chunk_no",
        "chunk_no = last AS is_last",
        "headers",
        "http_head",
        f"substring(payload, CAST(chunk_no * {chunk_bytes} + 1 AS int), {chunk_bytes}) AS data",
    )


def header(name: str) -> Column:
    """Look up a chunk's header by case-insensitive name, returning null if it is missing."""
    return get(
        map_values(map_filter("headers", lambda key, _: lower(key) == name.lower())), 0
    )


def sha1_to_hex(digest: Column) -> Column:
    """Convert a labelled SHA-1 digest to unprefixed lowercase hex. Most crawlers write it in Base32 (RFC 4648)."""
    value = lower(substring_index(digest, ":", -1))
    digits = translate(
        value, "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuv"
    )
    hex_parts = (
        lpad(conv(substring(digits, start, 8), 32, 16), 10, "0")
        for start in range(1, 32, 8)
    )
    return when(length(value) == 32, lower(concat(*hex_parts))).otherwise(value)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _write_file(
    folder: str, segment_bytes: int, level: int, batches: Batches
) -> Iterator[Columns]:
    chunks = _iter_rows(batches)
    if (first_row := next(chunks, None)) is None:
        return
    file_system, path = FileSystem.from_uri(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    starts, record_counts = [0], [0]
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        for first_chunk in chain([first_row], chunks):
            if file.tell() - starts[-1] >= segment_bytes:
                starts.append(file.tell())
                record_counts.append(0)
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for part in _iter_record_bytes(first_chunk, chunks):
                file.write(compressor.compress(part))
            file.write(compressor.flush())
            record_counts[-1] += 1
        ends = [*starts[1:], file.tell()]
    yield {
        "file": [file_name] * len(starts),
        "start": starts,
        "end": ends,
        "records": record_counts,
    }


def _iter_record_bytes(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Serialize the record that starts at `first_chunk`, consuming its other chunks from `remaining_chunks`."""
    record_id = first_chunk["record_id"]
    headers = dict(first_chunk["headers"])
    http_head = first_chunk["http_head"] or b""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"A header of record {record_id} holds a line break.")
    yield "\r\n".join([*lines, "", ""]).encode() + http_head

    remaining_bytes = int(_lowercase_header_names(headers)["content-length"]) - len(
        http_head
    )
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, chunk_no):
            break
        remaining_bytes -= len(chunk["data"])
        yield chunk["data"]
        if chunk["is_last"] and not remaining_bytes:
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"The chunks of record {record_id} are incomplete or out of order."
    )


def _read_segments(
    folder: str, chunk_bytes: int, batches: Batches
) -> Iterator[Columns]:
    file_system, path = FileSystem.from_uri(folder)
    for segment in _iter_rows(batches):
        with file_system.open_input_file(f"{path}/{segment['file']}") as file:
            stream = file.get_stream(
                segment["start"], segment["end"] - segment["start"]
            )
            if segment["file"].endswith(".gz"):
                stream = pa.CompressedInputStream(stream, "gzip")
            try:
                yield from _batch_chunks(
                    _iter_chunks(io.BufferedReader(stream, 1 << 20), chunk_bytes)
                )
            except (OSError, ValueError, KeyError) as error:
                raise ValueError(f"Cannot read {segment['file']}: {error!r}") from error


def _batch_chunks(chunks: Iterator[dict]) -> Iterator[Columns]:
    for first_chunk in chunks:
        batch, batch_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            batch.append(chunk)
            batch_bytes += (
                len(chunk["data"])
                + len(chunk["http_head"])
                + 64 * len(chunk["headers"])
            )
            if batch_bytes >= _BYTES_PER_BATCH:
                break
        yield {name: [chunk[name] for chunk in batch] for name in first_chunk}


def _iter_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(64):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {line!r}.")
        headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
        normalized_headers = _lowercase_header_names(headers)
        size = int(normalized_headers["content-length"])
        is_http = normalized_headers.get("content-type", "").startswith(
            "application/http"
        )
        http_head = _read_head(stream, min(size, _MAX_HEAD_BYTES)) if is_http else b""

        size = size - len(http_head)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, size - bytes_read)
            data = stream.read(max(read_size, 0))
            if len(data) != read_size:
                raise ValueError("A record ends before its Content-Length.")
            digest.update(data)
            bytes_read += read_size
            yield {
                "record_id": normalized_headers["warc-record-id"],
                "chunk_no": chunk_no,
                "is_last": bytes_read == size,
                "headers": headers,
                "http_head": http_head,
                "data": data,
                "bytes_so_far": bytes_read,
                "sha1_so_far": digest.hexdigest(),
            }
            if bytes_read == size:
                break


def _lowercase_header_names(headers: dict[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers.items()}


def _read_head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, stopping after at most `max_bytes` bytes."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    headers = {}
    for line in head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").splitlines():
        name, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
