"""Tests that the array helpers match pure-Python implementations on arbitrary text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    copy_byte_ranges,
    unpack_binaries,
    merge_spans,
    factorize,
    split_by_size,
)
from tallyhouse.llm.shards import restore_request_order, build_packets
from tallyhouse.llm.words import WindowHashes, Words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é日  \t\n", max_size=60), min_size=1, max_size=6
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


@fast_settings
@given(TEXTS, st.booleans())
def test_word_splitting_and_window_hashing(texts, fold_case):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=fold_case)
    expected = [words_of(text, fold_case) for text in texts]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.windows(np.arange(len(flat_words)), 1).to_pylist() == flat_words
    for length in (1, 2):
        starts = words.window_starts(length)
        hashes = WindowHashes(words.hashes()).of(length)[starts]
        windows = words.windows(starts, length).to_pylist()
        assert (
            len(set(hashes))
            == len(set(windows))
            == len(set(zip(hashes, windows, strict=True)))
        )


@fast_settings
@given(TEXTS, st.randoms())
def test_removes_spans_from_original_texts(texts, random):
    words = Words(pa.array(texts, pa.string()))
    removed_indices = np.array(
        [i for i in range(words.first[-1]) if random.random() < 0.5], np.int64
    )
    _, *spans = merge_spans(
        words.text_of(removed_indices), removed_indices, removed_indices + 1
    )
    results = (
        method(*spans).to_pylist()
        for method in (words.span_lists, words.texts_without, words.joined_without)
    )
    for text, word_offset, text_spans, kept_text, joined_text in zip(
        texts, words.first[:-1], *results, strict=True
    ):
        matches, expected = list(re.finditer(r"[^ \t\n]+", text or "")), text or ""
        for span in reversed(text_spans):
            expected = (
                expected[: matches[span["start"]].start()]
                + expected[matches[span["end"] - 1].end() :]
            )
        assert kept_text == expected
        assert joined_text == " ".join(
            match[0]
            for i, match in enumerate(matches, word_offset)
            if i not in removed_indices
        )


def test_copy_byte_ranges_supports_overlapping_and_unordered_ranges():
    data = np.frombuffer(b"abcdef", np.uint8)
    slices = copy_byte_ranges(data, np.array([4, 0, 1, 3]), np.array([6, 5, 3, 3]))
    assert slices.to_pylist() == [b"ef", b"abcde", b"bc", b""]


@fast_settings
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)),
    st.sampled_from([np.int64, np.uint64]),
)
def test_factorize_returns_codes_and_unique_values(values, dtype):
    codes, uniques = factorize(np.array(values, dtype))
    assert uniques[codes].tolist() == values and len(uniques) == len(set(values))


def test_split_by_size_puts_oversized_element_in_its_own_slice():
    assert list(split_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_restores_request_order_after_sharding():
    records = np.random.default_rng(0).permutation(1000)
    packets = build_packets(records, records % 300)
    assert packets["shard"].tolist() == list(range(300))
    assert (
        restore_request_order(
            unpack_binaries(packets["records"], records.dtype), records % 300
        )
        == records
    ).all()
