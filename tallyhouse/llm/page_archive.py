"""Archive web pages as WARC records, deduplicating large payloads, and list an archive's contents."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    format_string,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.batches import materialize_rows
from tallyhouse.llm.corpus import read_pages
from tallyhouse.llm.warc import (
    CHUNK_BYTES,
    header,
    read_archives,
    sha1_to_hex,
    split_payloads,
    write_archives,
)
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.sources.folders import resolve_output_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per row of `pages` to `output_dir`. The payload is `html` in UTF-8, or empty if null.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest `page_id` becomes a
    response record, and the others become revisit records with no payload. Null ids sort lowest, and rows tied for the
    highest id are all responses. Whitespace in `url` is percent-encoded, and a null URL becomes `about:blank`.
    Other columns are ignored.
    """
    date = lit(
        f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%S.%fZ}"
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        "page_id", _to_uri(col("url")).alias("uri"), payload.alias("payload")
    )
    pages = pages.withColumn("sha1", sha1("payload"))
    pages = skew_join(
        pages,
        _find_revisit_targets(pages.where(length("payload") >= min_revisit_bytes)),
        ["sha1"],
        "left",
    )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    original_id = when(col("original.rows") == 1, _uuid_from_name(concat("sha1", date)))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_headers = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _to_urn(original_id),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _to_urn(
            coalesce(when(~is_revisit, original_id), expr("uuid()"))
        ),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": length(http_header).cast("long") + length(stored_payload),
    }
    header_map = create_map(
        *chain(*((lit(name), value.cast("string")) for name, value in headers.items()))
    )
    records = pages.select(
        header_map.alias("headers"),
        http_header.alias("http_head"),
        stored_payload.alias("payload"),
    )
    write_archives(split_payloads(records, chunk_bytes), output_dir, in_order=True)


def parse_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    Size and SHA-1 are computed from the bytes read. A revisit gets these and `refers_to` by joining to the response
    on its declared digest (hex or Base32); they are null if no response matches.
    """
    records = materialize_rows(
        chunks.where("is_last").select(
            header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha1_so_far").alias("payload_digest"),
            header("WARC-Type").alias("record_type"),
            sha1_to_hex(header("WARC-Payload-Digest")).alias("named_digest"),
        )
    ).rows
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "named_digest"
    )
    originals = originals.withColumn("named_digest", col("payload_digest"))
    revisits = skew_join(revisits, originals, ["named_digest"], "left")
    return union_by_name(responses, revisits).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list each page's record."""
    archive_dir = resolve_output_dir(spark, output_dir)
    archive_pages(read_pages(spark, data_dir), archive_dir)
    return parse_archived_pages(read_archives(spark, archive_dir))


def _find_revisit_targets(pages: DataFrame) -> DataFrame:
    """For each `sha1` shared by multiple page ids, return the highest id, its URI and its row count as `original`."""
    per_id = pages.groupBy("sha1", "page_id").agg(
        count("*").alias("rows"), F.max("uri").alias("uri")
    )
    original = F.max(struct("page_id", "uri", "rows")).alias("original")
    return materialize_rows(
        per_id.groupBy("sha1")
        .agg(original, count("*").alias("ids"))
        .where("ids > 1")
        .drop("ids")
    ).rows


def _to_uri(url: Column) -> Column:
    uri = coalesce(nullif(url.cast("string"), lit("")), lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _uuid_from_name(name: Column) -> Column:
    """Derive a deterministic version 8 UUID from `name`."""
    return regexp_replace(
        sha2(name, 256), "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def _to_urn(uuid: Column) -> Column:
    return concat(lit("<urn:uuid:"), uuid, lit(">"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, nullif(CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END, page_id)
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM compared
"""
