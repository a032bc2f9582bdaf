"""Find and redact credentials in text.

Three regexes match well-known credential formats, and a token-efficiency test detects keys in other formats. A
tokenizer trained on natural text encodes words and names as a few long tokens, but needs one token for every one
or two characters of a random string. Digests and identifiers are excluded before that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
)

from tallyhouse.llm.batches import Batches, Columns, with_text_columns
from tallyhouse.llm.corpus import read_documents, vocabulary_path

RANDOM_KIND = "random"
# Secret kind -> (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Formats that look random but are not secret: hex digests, integrity hashes, UUIDs and ULIDs.
_KNOWN_DIGEST_PATTERN = "|".join(
    [
        r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
        r"(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*",
        r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
        r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    ]
)
# One segment of an identifier or path: a word, an acronym or camel case, with an optional numeric suffix.
_NAME_PART_PATTERN = r"(?:[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,})*[A-Z]{0,4})[0-9]*"
# Pre-tokenization regex for the rank files, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHARS_PER_CALL = 1024
_SECRETS_TYPE = "array<struct<kind:string, start:long, end:long>>"


@dataclass(frozen=True)
class TokenEfficiencyTest:
    """Flag candidates of at least `min_length` characters that average under `max_ratio` characters per token.

    `ranks_file` is a tiktoken vocabulary and is read only on the driver.
    """

    ranks_file: str = "byte_bpe_50k.tiktoken"
    min_length: int = 20
    max_ratio: float = 2.0

    @property
    def candidates(self) -> str:
        return rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        stripped = re.sub(
            rf"(?<![A-Za-z0-9])(?:{_KNOWN_DIGEST_PATTERN})(?![A-Za-z0-9])",
            "",
            candidate,
        ).rstrip("=")
        if len(stripped) < self.min_length or all(
            re.fullmatch(_NAME_PART_PATTERN, part)
            for part in re.split("[+/_-]", stripped)
        ):
            return False
        # Encode in chunks because BPE merging is quadratic in the length of an unbroken string.
        chunks = (
            stripped[offset : offset + _CHARS_PER_CALL]
            for offset in range(0, len(stripped), _CHARS_PER_CALL)
        )
        return len(stripped) < self.max_ratio * sum(
            len(encoding.encode_ordinary(chunk)) for chunk in chunks
        )


DEFAULT_EFFICIENCY_TEST = TokenEfficiencyTest()


def find_secrets(
    docs: DataFrame,
    test: TokenEfficiencyTest = DEFAULT_EFFICIENCY_TEST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace `secrets`, an array with the `kind`, `start` and exclusive `end` of each secret in `text`.

    Each regex in `PATTERNS` contributes its leftmost non-overlapping matches that meet the minimum length. `test`
    adds `random` spans unless a regex span already covers them. Offsets are in code points. Spans are sorted by
    start, then by kind (`PATTERNS` order, then `random`). All rows are preserved, and null text has no secrets.

    An assignment's span covers only its value. With `whole_matches` it starts at the keyword, such as `password`.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path(test.ranks_file)).read_bytes()
    )
    return with_text_columns(
        docs, partial(_scan, test, ranks, whole_matches), f"secrets {_SECRETS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame,
    mark: str = "[SECRET]",
    test: TokenEfficiencyTest = DEFAULT_EFFICIENCY_TEST,
) -> DataFrame:
    """Replace each contiguous range of `text` flagged by `find_secrets` with `mark`, preserving all rows and columns.

    Null text and text without secrets are unchanged. If `n_chars` exists, it is recomputed for redacted rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path(test.ranks_file)).read_bytes()
    )
    rows = docs.select(struct("*").alias("row"), "text")
    rows = with_text_columns(
        rows, partial(_redact_batches, test, ranks, mark), "redacted string"
    )
    row = col("row").withField("text", coalesce("redacted", "text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans. Assignment spans include the keyword."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


class _Scanner:
    """Prefilter each batch with Arrow's regex engine, then extract spans from the few matching rows with `re`."""

    def __init__(self, test: TokenEfficiencyTest, ranks: Broadcast) -> None:
        self._test = test
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.value.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )

    def secrets(
        self, batch: pa.RecordBatch, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        spans_by_row = [[] for _ in range(len(batch))]
        for kind, (pattern, min_length) in PATTERNS.items():
            for row, match in self._matches(batch, pattern):
                if len(match[match.lastindex]) >= min_length:
                    spans_by_row[row].append(
                        (kind, *match.span(0 if whole_matches else match.lastindex))
                    )
        for row, match in self._matches(batch, self._test.candidates):
            if self._test.is_random(match[0], self._encoding):
                spans_by_row[row].append((RANDOM_KIND, *match.span()))
        return [
            list(_drop_covered_spans(sorted(spans, key=itemgetter(1))))
            for spans in spans_by_row
        ]

    @staticmethod
    def _matches(batch: pa.RecordBatch, pattern: str) -> Iterator[tuple[int, re.Match]]:
        texts = batch["text"]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                yield row, match


def _drop_covered_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in spans:
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _scan(
    test: TokenEfficiencyTest, ranks: Broadcast, whole_matches: bool, batches: Batches
) -> Iterator[Columns]:
    scanner = _Scanner(test, ranks)
    for batch in batches:
        yield {"secrets": scanner.secrets(batch, whole_matches)}


def _redact_batches(
    test: TokenEfficiencyTest, ranks: Broadcast, mark: str, batches: Batches
) -> Iterator[Columns]:
    scanner = _Scanner(test, ranks)
    for batch in batches:
        texts_with_spans = zip(batch["text"], scanner.secrets(batch), strict=True)
        yield {
            "redacted": [
                _redact_text(text.as_py(), spans, mark) if spans else None
                for text, spans in texts_with_spans
            ]
        }


def _redact_text(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    clean_parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not clean_parts:
            clean_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return mark.join([*clean_parts, text[max_end:]])
