"""Tests that archives are valid WARC files and payloads round-trip byte for byte in size-bounded chunks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallyhouse.llm.page_archive import (
    ARCHIVED_PAGES_SQL,
    archive_pages,
    parse_archived_pages,
    warc_round_trip,
)
from tallyhouse.llm.warc import read_archives, write_archives
from tests.llm.support import (
    assert_same_as_sql,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import to_row_multiset

SCHEMA = "page_id long, url string, html string"
LARGE = f"<p>é {generate_text(0, 30_000)}</p>"
AT_THE_LIMIT = "é" * 500
SMALL = "x" * 999
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
# Each entry is (page, expected record type, ID of the referenced page).
PAGES = [
    ((1, "http://example.org/1", LARGE), "revisit", 3),
    ((None, "http://example.org/a b\r\nWARC-Type: x", LARGE), "revisit", 3),
    ((3, None, LARGE), "response", None),
    ((4, "http://example.org/é", AT_THE_LIMIT), "revisit", 5),
    *[((5, "http://example.org/5", AT_THE_LIMIT), "response", None)] * 2,
    *(
        ((page_id, "", html), "response", None)
        for page_id, html in enumerate([SMALL, SMALL, None, "", FAKE_WARC_HEADER], 6)
    ),
]


def read_warc_records(archive_dir: Path) -> list[tuple[dict[str, str], bytes]]:
    """Parse each record's headers and payload independently of the reader under test."""
    records = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            block = remaining[: int(headers["Content-Length"])]
            remaining = remaining[int(headers["Content-Length"]) :]
            assert (
                version == "WARC/1.1"
                and block.startswith(b"HTTP/1.1 200")
                and remaining.startswith(b"\r\n\r\n")
            )
            records.append((headers, block.split(b"\r\n\r\n", 1)[1]))
            remaining = remaining[4:]
    return sorted(records, key=lambda record: record[0]["WARC-Record-ID"])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = with_clashing_columns(table(spark, SCHEMA, [page for page, *_ in PAGES]))
    archive_pages(pages_df, str(archive_dir), chunk_bytes=777)
    return archive_dir


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_as_sql(
        warc_round_trip(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )


def test_heavily_duplicated_pages_match_reference_sql(
    spark, large_data_plans, tmp_path
):
    pages = [
        (i, f"http://example.org/{i}", generate_text(i % 3 and i, 300))
        for i in range(600)
    ]
    table(spark, SCHEMA, pages).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_same_as_sql(
        warc_round_trip(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_edge_case_pages_report_full_payload_size_and_digest(spark, archive):
    expected = Counter(
        (
            page_id,
            len((html or "").encode()),
            hashlib.sha1((html or "").encode()).hexdigest(),
            record_type,
            original_id,
        )
        for (page_id, _, html), record_type, original_id in PAGES
    )
    assert (
        to_row_multiset(parse_archived_pages(read_archives(spark, str(archive))))
        == expected
    )


def test_writes_valid_warc_files_and_deduplicates_revisit_payloads(archive):
    records = read_warc_records(archive)
    payloads_by_id = {
        headers["WARC-Record-ID"]: payload for headers, payload in records
    }
    assert len(payloads_by_id) == len(PAGES) and all(
        re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in payloads_by_id
    )
    expected_payloads = [
        (html or "").encode() if record_type == "response" else b""
        for (*_, html), record_type, _ in PAGES
    ]
    assert Counter(payloads_by_id.values()) == Counter(expected_payloads)
    referenced_payloads = [
        payloads_by_id[headers["WARC-Refers-To"]]
        for headers, _ in records
        if "WARC-Refers-To" in headers
    ]
    assert referenced_payloads == [LARGE.encode()] * 2


def test_chunks_are_bounded_and_include_running_digests(spark, archive):
    payloads = defaultdict(bytes)
    for chunk in (
        read_archives(spark, str(archive), chunk_bytes=1000)
        .orderBy("chunk_no")
        .collect()
    ):
        assert (
            len(chunk.data) <= 1000
            and len(payloads[chunk.record_id]) == 1000 * chunk.chunk_no
        )
        payloads[chunk.record_id] += chunk.data
        prefix = payloads[chunk.record_id]
        assert (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(prefix),
            hashlib.sha1(prefix).hexdigest(),
        )
    assert payloads == {
        headers["WARC-Record-ID"]: payload
        for headers, payload in read_warc_records(archive)
    }


def test_shuffled_chunks_round_trip_and_orphaned_files_are_ignored(
    spark, archive, tmp_path
):
    write_archives(
        read_archives(spark, str(archive), 500).repartition(5),
        str(tmp_path),
        segment_bytes=1,
    )
    assert read_warc_records(tmp_path) == read_warc_records(archive)
    (tmp_path / "part-00000-abandoned.warc.gz").write_bytes(
        next(archive.glob("*.gz")).read_bytes()[:50]
    )
    assert read_archives(spark, str(tmp_path)).where("is_last").count() == len(PAGES)


def test_reads_third_party_archives_without_manifest(spark, archive, tmp_path):
    for file in archive.glob("*.warc.gz"):
        shutil.copy(file, tmp_path)
    raw_record = b"WARC/1.0\r\nwarc-record-id: <urn:x>\r\nNote: a\r\n b\r\nNote: c\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain file.warc").write_bytes(raw_record)
    last_chunks = {
        row.record_id: row
        for row in read_archives(spark, str(tmp_path)).where("is_last").collect()
    }
    assert len(last_chunks) == len(PAGES) + 1
    assert (last_chunks["<urn:x>"].data, last_chunks["<urn:x>"].headers["Note"]) == (
        b"hi",
        "a b, c",
    )


def test_reads_and_copies_crawl_with_subdirectories_and_base32_digests(spark, tmp_path):
    crawl_dir = tmp_path / "crawl [1]"
    digest = hashlib.sha1(b"hi")
    for record_type, payload in (("response", "hi"), ("revisit", "")):
        digest_header = (
            f"warc-payload-digest: sha1:{base64.b32encode(digest.digest()).decode()}"
        )
        header_lines = [
            "WARC/1.0",
            f"warc-type: {record_type}",
            f"warc-record-id: <urn:{record_type}>",
            digest_header,
        ]
        record = "\r\n".join(
            [*header_lines, f"content-length: {len(payload)}", "", payload, "", ""]
        )
        (crawl_dir / record_type).mkdir(parents=True)
        (crawl_dir / record_type / "0.warc.gz").write_bytes(
            gzip.compress(record.encode())
        )
    write_archives(read_archives(spark, str(crawl_dir)), f"{tmp_path}/copy")
    expected = Counter(
        (None, 2, digest.hexdigest(), record_type, None)
        for record_type in ("response", "revisit")
    )
    for archive_dir in (f"{crawl_dir}/", f"{tmp_path}/copy"):
        assert (
            to_row_multiset(parse_archived_pages(read_archives(spark, archive_dir)))
            == expected
        )


def test_raises_on_truncated_file_or_missing_chunk(spark, archive, tmp_path):
    # Synthetic file that is truncated mid-record.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 9\r\n\r\nhi"
    )
    with pytest.raises(Exception, match="Cannot read cut.warc"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_archives(
            read_archives(spark, str(archive)).where("chunk_no <> 1"),
            f"{tmp_path}/copy",
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive_pages(table(spark, SCHEMA, []), str(tmp_path))
    assert parse_archived_pages(read_archives(spark, str(tmp_path))).collect() == []
