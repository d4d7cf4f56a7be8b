"""Tests that packed pieces reconstruct the original documents and fill their sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_rows, random_text, token_ids
from tests.support import records, collect_sorted
from tunetable.llm.packing import (
    TIERS,
    Piece,
    attention_cost,
    balance_steps,
    fill_windows,
    pack,
    assemble_sequences,
)


@given(st.lists(st.integers(1, 100), max_size=60))
@settings(deadline=None, database=None)
def test_places_each_token_once_with_at_most_one_padded_window(lengths):
    windows = fill_windows(lengths, (8, 16, 32))
    pieces = [
        piece
        for tier_windows in windows.values()
        for window in tier_windows
        for piece in window
    ]
    positions = [
        (piece.doc, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    ]
    assert sorted(positions) == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in window)
        for tier, tier_windows in windows.items()
        for window in tier_windows
    ]
    assert all(size >= 0 for size in padding) and sum(size > 0 for size in padding) <= 1


def test_long_windows_are_filled_from_shorter_tiers():
    assert fill_windows([20, 9, 7, 5, 3, 4], (8, 16)) == {
        16: [[Piece(16, 0, 0)], [Piece(9, 1, 0), Piece(7, 2, 0)]],
        8: [[Piece(5, 3, 0), Piece(3, 4, 0)], [Piece(4, 5, 0), Piece(4, 0, 16)]],
    }


def test_rarely_splits_short_documents_and_balances_load_across_ranks():
    lengths = np.random.default_rng(1).lognormal(6.2, 1, 5000).astype(int) + 1
    windows = fill_windows(lengths.tolist(), TIERS)
    piece_counts = Counter(
        piece.doc
        for tier_windows in windows.values()
        for window in tier_windows
        for piece in window
    )
    assert (
        all(windows.values())
        and np.mean([piece_counts[doc] > 1 for doc in np.flatnonzero(lengths <= 2048)])
        < 0.15
    )

    synchronized_cost = compute_cost = partial_steps = 0
    for step in balance_steps(windows, ranks=4):
        tiers, ranks, step_windows = zip(*step)
        costs = np.bincount(ranks, list(map(attention_cost, step_windows)), 4)
        assert len(set(tiers)) == 1
        partial_steps += np.bincount(ranks, tiers, 4).tolist() != [2048] * 4
        synchronized_cost = synchronized_cost + costs.max() * 4
        compute_cost = compute_cost + costs.sum()
    assert partial_steps <= len(TIERS) and synchronized_cost < 1.02 * compute_cost


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, int(rng.lognormvariate(4.5, 1.2))))
        for doc_id in range(400)
    ]
    pieces_df = pack(documents(spark, rows), pool_bytes=200_000)
    ids_by_doc = defaultdict(list)
    windows = defaultdict(bytes)
    for piece in sorted(records(pieces_df), key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]]) and 4 * piece[
            "length"
        ] == len(piece["ids"])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert ids_by_doc == {doc_id: token_ids(text) for doc_id, text in rows}

    for sequence_id, offset, content in collect_sorted(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(windows[sequence_id])
        windows[sequence_id] += content
    sequences = collect_sorted(
        assemble_sequences(pieces_df), "sequence_id", "ids", "tier"
    )
    assert {sequence_id: content for sequence_id, content, _ in sequences} == windows
    assert sum(len(content) != 4 * tier for _, content, tier in sequences) <= len(
        {sequence_id >> 32 for sequence_id in windows}
    )
    assert collect_sorted(
        pack(documents(spark, rows).repartition(7), pool_bytes=200_000)
    ) == collect_sorted(pieces_df)


def test_duplicate_rows_are_numbered_and_assigned_to_pools_round_robin(spark):
    rng = random.Random(3)
    duplicated_rows = [(doc_id, random_text(rng, 40)) for doc_id in range(100)]
    hot_row = (-1, random_text(rng, 10))
    pieces = records(
        pack(
            documents(spark, duplicated_rows * 2 + [hot_row] * 1000), pool_bytes=20_000
        )
    )
    token_counts = Counter()
    pool_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece["doc_id"], piece["copy"]] += piece["length"]
        pool_counts[piece["doc_id"]][piece["step"] >> 32] += piece["start"] == 0
    expected = [(row, copy) for row in duplicated_rows for copy in (0, 1)] + [
        (hot_row, copy) for copy in range(1000)
    ]
    assert token_counts == {
        (doc_id, copy): len(token_ids(text)) for (doc_id, text), copy in expected
    }
    assert all(len(pool_counts[doc_id]) == 2 for doc_id, _ in duplicated_rows)
    assert (
        len(pool_counts[-1]) > 3
        and max(pool_counts[-1].values()) - min(pool_counts[-1].values()) <= 1
    )


def test_packs_all_edge_case_rows_despite_pool_overflow(spark):
    rows = edge_case_rows() + [(7, "the same row")] * 300
    pieces = records(pack(documents(spark, rows), pool_bytes=10_000))
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected = [(row[0], token_ids(row[1])) for row in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )
    assert pack(documents(spark, [])).isEmpty()
