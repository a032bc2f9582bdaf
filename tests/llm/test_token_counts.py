"""Tests that token counts and IDs match encoding each full text with the underlying tokenizer library."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import token_counts as module
from tallyhouse.llm.token_counts import count_tokens, token_counts
from tallyhouse.llm.tokenizer import DEFAULT_VOCABULARY, BroadcastTokenizer
from tests.llm.support import (
    documents,
    library_encoder,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_row_multiset

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
        "᠎",
    ),
    *(
        "the",
        "Word",
        "ing",
        "a",
        "é",
        "ß",
        "à",
        "日本",
        "ไทย",
        "🙂",
        "0",
        "2024",
        "'s",
        "'",
        "ll",
        "...",
        "=",
        "\x00",
    ),
    *("<|endoftext|>", "<|end", "<s>"),
]


def generate_random_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def count_tokens_unchunked(
    rows: list[tuple], vocabulary: str = DEFAULT_VOCABULARY
) -> Counter:
    encode = library_encoder(vocabulary)
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def test_per_word_encoding_matches_full_text_encoding(spark):
    encoder = BroadcastTokenizer(spark, DEFAULT_VOCABULARY).load()
    reference_encode = library_encoder(DEFAULT_VOCABULARY)
    batches = [
        [None, ""],
        [" "],
        *(
            [generate_random_text(500 * batch_index + i, i % 40) for i in range(500)]
            for batch_index in range(8)
        ),
    ]
    with patch("tallyhouse.llm.tokenizer._REMEMBERED_BYTES", 80_000):
        for texts in [*batches, batches[-1]]:
            ids, offsets = encoder.encode(pa.array(texts, pa.string()))
            assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
                map(reference_encode, texts)
            )


def test_sample_matches_unchunked_counts(spark, sample_dir):
    expected = count_tokens_unchunked(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_row_multiset(token_counts(spark, sample_dir)) == Counter(
        (*row, row[2] > 1024) for row in expected
    )


@pytest.mark.parametrize(
    "vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splicing_small_chunks_matches_unchunked_counts(spark, vocabulary):
    long_word = "".join(random.Random(0).choices("abcdeth", k=3000))
    rows = [
        *make_edge_case_documents(),
        *((i, generate_random_text(i, 40 + 7 * i)) for i in range(80)),
        (99, long_word),
        (98, "語日本" * 700),
    ]
    result = count_tokens(
        documents(spark, rows), vocabulary, chunk_bytes=151, overlap_bytes=64
    )
    assert to_row_multiset(result) == count_tokens_unchunked(rows, vocabulary)


@pytest.mark.parametrize(
    ("text", "is_widened"),
    [
        (generate_text(0, 2000), False),
        (f"{generate_text(0, 50)} {'=' * 1500} end", True),
    ],
)
def test_overlaps_widen_only_where_chunks_do_not_align(spark, text, is_widened):
    with patch.object(module, "_splice", wraps=module._splice) as splice_spy:
        result = count_tokens(
            documents(spark, [(1, text)]), chunk_bytes=301, overlap_bytes=64
        )
    assert to_row_multiset(result) == count_tokens_unchunked([(1, text)])
    assert (splice_spy.call_count > 1) == is_widened


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []
