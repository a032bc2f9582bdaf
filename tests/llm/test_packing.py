"""Test that sequence packing keeps every token exactly once, limits padding and load-balances training steps."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd

from tallyhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from tallyhouse.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.support import (
    documents,
    library_encoder,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def encode_token_ids(text: str | None) -> bytes:
    return np.array([*library_encoder(DEFAULT_VOCABULARY)(text), 0], "<u4").tobytes()


def validate_and_get_padding(pieces: pd.DataFrame) -> pd.Series:
    """Assert that each sequence is contiguous and fits its tier, then return the padding per sequence."""
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert (
        sequences["length"].cumsum() - pieces["length"] - pieces["offset"] == 0
    ).all()
    assert (sequences[["tier", "step_id", "rank"]].nunique() == 1).all(axis=None)
    padding = sequences["tier"].first() - sequences["length"].sum()
    assert (padding >= 0).all() and (pieces["length"] > 0).all()
    return padding


def assert_covers(pieces: pd.DataFrame, texts: dict[int, str | None]) -> None:
    assert set(pieces["doc_id"]) == set(texts)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        token_bytes = encode_token_ids(texts[doc_id])
        token_offset = 0
        for piece in doc_pieces.itertuples():
            assert (piece.start, piece.doc_tokens) == (
                token_offset,
                len(token_bytes) // 4,
            )
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * token_offset : 4 * (token_offset + piece.length)]
            )
            token_offset += piece.length
        assert 4 * token_offset == len(token_bytes)


def test_sample_is_packed_losslessly_with_low_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    assert_covers(
        pieces, dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert (validate_and_get_padding(pieces) > 0).mean() < 0.01
    assert pieces["tier"].nunique() > 1 and pieces["tier"].max() == 1024
    assert (pieces.groupby("step_id")["tier"].nunique() == 1).all()


def test_edge_cases_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(200)),
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        PackingConfig(tiers=(16, 64, 256), ranks=2, pool_size=100),
    )
    pieces = packed_df.toPandas()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert set(validate_and_get_padding(pieces).index) == set(sequences)
    for piece in pieces.itertuples():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    token_counts = [
        Counter(np.frombuffer(b"".join(parts), "<u4"))
        for parts in (pieces["ids"], (encode_token_ids(text) for _, text in rows))
    ]
    assert token_counts[0] == token_counts[1]
    reassembled_docs = (
        pieces.sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    )
    assert all(
        reassembled_docs[doc_id] == encode_token_ids(text)
        for doc_id, text in rows
        if doc_id not in (None, 907, 908)
    )


def test_long_sequences_are_filled_from_shorter_tiers():
    placements = PackingConfig(tiers=(4, 16), cut_to_fill=False).fill(
        np.array([3, 11, 2, 4, 1, 2])
    )
    # Columns: piece index, tokens skipped, length, sequence index, offset in sequence, tier.
    assert placements.T.tolist() == [
        [1, 0, 11, 0, 0, 16],
        [3, 0, 4, 0, 11, 16],
        [4, 0, 1, 0, 15, 16],
        [0, 0, 3, 1, 0, 4],
        [5, 0, 2, 2, 0, 4],
        [2, 0, 2, 2, 2, 4],
    ]


def test_balances_tokens_and_cost_across_ranks_in_each_step():
    tier = np.tile([256, 1024], 640)
    cost = np.random.default_rng(0).uniform(0.2, 1, len(tier)) * tier**2
    step, rank = PackingConfig(tiers=(256, 1024), ranks=4).balance(tier, cost)
    loads = (
        pd.DataFrame({"step": step, "rank": rank, "tokens": tier, "cost": cost})
        .groupby(["step", "rank"])
        .sum()
    )
    costs_by_step = loads.groupby("step")["cost"]
    assert (loads["tokens"] == 1024).all() and (costs_by_step.size() == 4).all()
    assert (costs_by_step.max() / costs_by_step.min()).max() < 1.06


def test_handles_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []
