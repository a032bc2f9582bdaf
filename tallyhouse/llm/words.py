"""Split batches of texts into words, and hash the words and word windows (n-grams)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    copy_byte_ranges,
    group_into_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    remove_byte_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start:long, end:long>>"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """Texts split into words on the ASCII `separators`, indexed across the whole batch. Null texts have no words.

    `data` stores each word followed by one space, so any word window is a contiguous byte range. Word `i` starts
    at `starts[i]`, and text `t` has `counts[t]` words starting at index `first[t]`. `fold_case` lowercases A to Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ) -> None:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        self._texts = texts.cast(pa.large_binary()).fill_null(empty)
        space_terminated, offsets = to_byte_buffer(
            pc.binary_join_element_wise(self._texts, empty, space)
        )
        table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            space_terminated.tobytes().translate(table.lower() if fold_case else table),
            np.uint8,
        )

        is_extra_space = data == _SPACE
        is_extra_space[1:] &= is_extra_space[:-1]
        extra_space_offsets = np.flatnonzero(is_extra_space)
        self._surplus_at = extra_space_offsets - np.arange(len(extra_space_offsets))
        self.data = data[~is_extra_space] if len(extra_space_offsets) else data
        self.starts = np.append(0, np.flatnonzero(self.data == _SPACE) + 1)
        self.first = np.searchsorted(
            self.starts, offsets - np.searchsorted(extra_space_offsets, offsets)
        )
        self.counts = np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_idx, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(blocks ^ mix64(block_offsets)),
            lengths_to_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def windows(self, starts: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the windows starting at the given word indices, with words joined by a single space."""
        return copy_byte_ranges(
            self.data, self.starts[starts], self.starts[starts + length] - 1
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted word spans into one `SPANS_TYPE` list per text, indexed from that text's first word."""
        text_idx = self.text_of(starts)
        spans = pa.StructArray.from_arrays(
            [starts - self.first[text_idx], ends - self.first[text_idx]],
            ["start", "end"],
        )
        return group_into_lists(spans, text_idx, len(self.counts))

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words in each text that are covered by the disjoint spans."""
        return np.bincount(
            self.text_of(starts), ends - starts, len(self.counts)
        ).astype(np.int64)

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original texts with the byte ranges of the sorted, disjoint word spans removed."""
        text_idx = self.text_of(starts)
        byte_bounds = (self.starts[starts], self.starts[ends] - 1)
        source_bounds = (
            offsets + np.searchsorted(self._surplus_at, offsets, "right") - text_idx
            for offsets in byte_bounds
        )
        return remove_byte_ranges(*to_byte_buffer(self._texts), *source_bounds)

    def joined_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's words outside the sorted, disjoint spans, joined by a single space."""
        remaining = remove_byte_ranges(
            self.data, self.starts[self.first], self.starts[starts], self.starts[ends]
        )
        return pc.ascii_rtrim(remaining, " ")


class WindowHashes:
    """Polynomial rolling hashes (mod 2**64) of word windows. Hashes can collide, so verify matches by bytes."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        num_words = len(word_hashes)
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(
                word_hashes * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64))
            ),
        )
        self._to_origin = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, length: int) -> np.ndarray:
        """Return the hash of every window of `length` words in the batch, including those crossing text boundaries."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._to_origin[: len(window_sums)]
