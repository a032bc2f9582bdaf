"""Batch encoding with pretrained BPE tokenizers, without adding special tokens or truncating."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import (
    pack_binaries,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.corpus import vocabulary_path

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A pre-tokenization split depends on at most four characters on either side.
_SPLIT_CONTEXT_BYTES = 16
_BYTES_PER_CALL = 4096
_REMEMBERED_BYTES = 16 << 20


class BroadcastTokenizer:
    """A vocabulary file broadcast to the executors. `.model` files use `sentencepiece`; others use `tokenizers`."""

    def __init__(self, spark: SparkSession, vocabulary: str) -> None:
        path = Path(vocabulary_path(vocabulary))
        content = path.read_bytes()
        self._kind = (
            _SentencePieceEncoder
            if path.suffix == ".model"
            else _select_encoder_class(json.loads(content))
        )
        self._content = spark.sparkContext.broadcast(content)

    def load(self) -> Encoder:
        return self._kind(self._content.value)


class Encoder:
    """Base encoder. Splitting a text affects pre-tokenization only within `context_bytes` of the split point."""

    context_bytes = _SPLIT_CONTEXT_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. Null text is treated as empty."""
        return _flatten_with_offsets(map(self._ids, texts.fill_null("").to_pylist()))

    def encode_with_spans(
        self, texts: pa.Array
    ) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's token ids with their start (inclusive) and end (exclusive) byte offsets."""
        for text in texts.to_pylist():
            ids, spans = self._ids_and_spans(text)
            data = np.frombuffer(text.encode(), np.uint8)
            char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            yield np.array(ids, np.uint32), *char_to_byte[
                np.array(spans, np.int64).reshape(-1, 2).T
            ]

    def _ids(self, text: str) -> Sequence[int]:
        raise NotImplementedError

    def _ids_and_spans(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        raise NotImplementedError


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def _ids(self, text: str) -> Sequence[int]:
        return self._processor.encode(text)

    def _ids_and_spans(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        encoded = self._processor.encode(text, out_type="offset_mapping")
        return encoded["ids"], encoded["offsets"]


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        # Each Spark task has one core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_sizes = {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.context_bytes = _SPLIT_CONTEXT_BYTES + max(
            self._added_sizes.values(), default=0
        )

    def _ids(self, text: str) -> Sequence[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_and_spans(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return encoded.ids, encoded.offsets


class _ByteLevelEncoder(_JsonEncoder):
    """Encoder that produces the same ids as the library but caches them per distinct word.

    A byte-level tokenizer always splits before whitespace that follows non-whitespace, and encodes the two sides
    independently. A text's ids are therefore the concatenated ids of its words, each with its leading whitespace.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        } | self._added_sizes
        self._token_sizes = np.zeros(max(sizes) + 1, np.int64)
        self._token_sizes[list(sizes)] = list(sizes.values())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidate_offsets = np.flatnonzero(data <= ord(" "))
        is_boundary[candidate_offsets[_is_word_boundary(data, candidate_offsets)]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binaries(data, boundaries).dictionary_encode()
        cache_indices = self._numbers_of(words.dictionary).take(
            words.indices.to_numpy()
        )
        starts = self._id_offsets.take(cache_indices)
        counts = self._id_offsets[1:].take(cache_indices) - starts
        return (
            self._word_ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def encode_with_spans(
        self, texts: pa.Array
    ) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        all_ids, offsets = self.encode(texts)
        for ids in np.split(all_ids, offsets[1:-1]):
            bounds = lengths_to_offsets(self._token_sizes[ids])
            yield ids, bounds[:-1], bounds[1:]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids, self._id_offsets = _flatten_with_offsets([])

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, adding any that are not cached yet."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words, concatenating them into one call wherever the tokenizer will split them again."""
        data, offsets = to_byte_buffer(words)
        starts = offsets[:-1]
        call_offsets = np.append(
            starts[
                ~_is_word_boundary(data, starts)
                | is_run_start(starts // _BYTES_PER_CALL)
            ],
            len(data),
        )
        ids, _ = super().encode(
            pack_binaries(data, call_offsets).view(pa.large_string())
        )
        word_ends = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._id_offsets = np.append(self._id_offsets, len(self._word_ids) + word_ends)
        self._word_ids = np.append(self._word_ids, ids)


def _is_word_boundary(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Return whether each offset holds a space or newline preceded by a character known not to be whitespace."""
    current, prev1, prev2, prev3 = (
        data.take(at - lag, mode="clip") for lag in range(4)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev1 < 0x80)
        | (prev2 > 0xC2) & (prev2 < 0xE0)
        | (prev3 > 0xE3) & (prev3 < 0xEF)
    )
    return ((current == ord(" ")) | (current == ord("\n"))) & (
        follows_non_whitespace | (prev3 == 0xE0)
    )


def _select_encoder_class(config: dict) -> type[Encoder]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or model.get("dropout"):
        raise ValueError("Only deterministic BPE vocabularies can be encoded in parts.")
    is_plain_byte_level = (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
    return _ByteLevelEncoder if is_plain_byte_level else _JsonEncoder


def _flatten_with_offsets(
    id_lists: Iterable[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = list(id_lists)
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
