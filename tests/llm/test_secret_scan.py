"""Test secret detection by pattern matching and token efficiency. All keys and passwords here are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

from tallyhouse.llm.secret_scan import find_secrets, redact_secrets, secret_findings
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import multiset, to_row_multiset

FAKE_API_KEY = "q7ZxK2vB9mWp4TfYc8LrJ3nH"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP" * 2
TEXTS = [
    f"🙂é Token = '{FAKE_HEX_TOKEN}' and {FAKE_AWS_ACCESS_KEY}, {FAKE_AWS_ACCESS_KEY[:-1]}",
    f'"API_KEY": "made.up-1", apikey=short passwd:secret=madeup12 {FAKE_HEX_TOKEN[1:]} {FAKE_HEX_TOKEN.upper()}',
    "token=token: madeup123 toKen=madeup123 ſecret=madeup123 password\t=madeup123",
    f"{generate_text(0, 30_000)} secret:{FAKE_API_KEY}",
]
BENIGN_TEXTS = [
    "internationalisation_of_donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean getHTTPResponseCodeAsUTF8 MAX_CONNECTION_POOL_SIZE_V2",
    "/usr/lib/x86_64-linux-gnu/libssl3 https://example.org/2022/08/07/some-long-article-title",
    "123e4567-e89b-42d3-a456-426614174000 request-123E4567-E89B-42D3-A456-426614174000 31415926535897932384626433",
    f"{hashlib.sha1(b'a').hexdigest().upper()} sha256-ypeBEsobvcr6wjGzmiPcTaeG7/gUfE5yuYB3ha/uSLs=",
    "this1is2a3sentence4with5numbers6between7words",
]


def scan_with_regex(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = {
        "assign": [
            m.span()
            for m in re.finditer(
                assignment_pattern, text or "", re.ASCII | re.IGNORECASE
            )
            if len(m[2]) >= 8
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 16
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32
        ],
    }
    sorted_spans = sorted(
        (start, priority, kind, end)
        for priority, kind in enumerate(spans)
        for start, end in spans[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted_spans
    )
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
        0,
    )


def test_sample_and_edge_case_spans_match_regex_reference(spark, sample_dir, tmp_path):
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *make_edge_case_documents(),
        *enumerate(TEXTS),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_row_multiset(secret_findings(spark, str(tmp_path))) == Counter(
        scan_with_regex(*row) for row in rows
    )


def test_reported_assignment_span_includes_keyword_but_only_value_is_redacted(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, f"🙂 Token = '{FAKE_HEX_TOKEN}'")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert secret_findings(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, spans, 0)
    ]
    assert find_secrets(docs_df).first().secrets == [
        ("assign", 11, 43),
        ("hex", 11, 43),
    ]
    assert redact_secrets(docs_df).first().text == "🙂 Token = '[SECRET]'"


def test_detects_random_strings_without_keyword(spark):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(24, 74)
    ]
    findings = find_secrets(
        documents(spark, [(len(key), f"é use {key}.") for key in keys])
    ).collect()
    assert sum(
        row.secrets == [("random", 6, 6 + row.doc_id)] for row in findings
    ) >= 0.97 * len(keys)


def test_does_not_flag_digests_identifiers_or_words(spark):
    assert [
        row.text
        for row in find_secrets(documents(spark, enumerate(BENIGN_TEXTS))).collect()
        if row.secrets
    ] == []


def test_redaction_masks_each_span_once_and_updates_length(spark):
    rows = [
        (TEXTS[0], 0),
        (f"{FAKE_API_KEY} {FAKE_API_KEY}==", 0),
        ("clean", 99),
        (None, None),
    ]
    expected_text = f"🙂é Token = '*' and *, {FAKE_AWS_ACCESS_KEY[:-1]}"
    redacted_df = redact_secrets(
        table(spark, "text string, n_chars long", rows), mark="*"
    )
    assert to_row_multiset(redacted_df) == multiset(
        (expected_text, len(expected_text)), ("* *", 3), ("clean", 99), (None, None)
    )


def test_redaction_preserves_rows_without_secrets(spark):
    docs_df = documents(spark, make_edge_case_documents())
    assert redact_secrets(docs_df).dtypes == docs_df.dtypes and to_row_multiset(
        redact_secrets(docs_df)
    ) == to_row_multiset(docs_df)
    assert redact_secrets(documents(spark, [])).collect() == []
