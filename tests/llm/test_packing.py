"""Test that sequence packing preserves tokens, fills context windows and balances worker load."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowcast.llm import packing
from rowcast.llm.packing import PackingConfig, pack_documents, explode_pieces
from tests.compare import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    fail_first_attempt,
    generate_text,
    make_dirty_corpus,
)

TIERS = PackingConfig((16, 32, 64), n_workers=2, worker_tokens=128)
TEXTS = EDGE_CASE_TEXTS | {
    seed: generate_text(seed, int(1.4 ** (seed % 11))) for seed in range(400)
}


def reassemble_documents(pieces) -> dict[int, list[int]]:
    """Return token IDs by document, asserting that pieces are contiguous in documents and sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        assert (
            piece.length > 0
            and sequence_lengths[piece.sequence_id] <= piece.context_size
        )
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(piece.token_ids),
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    return tokens_by_doc


def make_pieces(lengths) -> list:
    return [
        packing._Piece(n, doc_id, 0, n, np.zeros(n, "<u4"))
        for doc_id, n in enumerate(lengths)
    ]


def test_packs_every_token_exactly_once_and_fills_windows(spark, vocabulary, plain_ids):
    texts = TEXTS | {999: generate_text(0, 10_000)}
    pieces = explode_pieces(
        pack_documents(make_dirty_corpus(spark, texts), vocabulary, TIERS)
    ).collect()
    assert reassemble_documents(pieces) == {
        doc_id: [*plain_ids(text), 2] for doc_id, text in texts.items()
    }
    n_full = sum(piece.offset + piece.length == piece.context_size for piece in pieces)
    assert len({piece.sequence_id for piece in pieces}) - n_full <= 3


def test_packing_is_deterministic_on_task_retry_and_avoids_shuffle(spark, vocabulary):
    docs_df = make_corpus(spark, TEXTS)
    baseline_df = pack_documents(docs_df, vocabulary, TIERS)
    assert (
        pack_documents(fail_first_attempt(docs_df), vocabulary, TIERS).collect()
        == baseline_df.collect()
    )
    assert "Exchange" not in physical_plan(baseline_df)


@pytest.mark.parametrize(
    ("close_gaps", "expected"),
    [
        (False, [(64, [64]), (64, [40, 24]), (32, [20, 9]), (16, [7, 6])]),
        (True, [(64, [64]), (64, [40, 24]), (32, [20, 9, 3]), (16, [7, 3])]),
    ],
)
def test_long_windows_are_filled_from_shorter_tiers_first(close_gaps, expected):
    config = PackingConfig((16, 32, 64), close_gaps=close_gaps)
    windows = packing._windows(make_pieces([104, 24, 20, 9, 7, 6]), config)
    assert [
        (size, [piece.length for piece in window]) for size, window in windows
    ] == expected


def test_steps_are_filled_across_blocks_and_balance_worker_load():
    rng = random.Random(0)
    blocks = [
        make_pieces(1 + int(rng.expovariate(1 / 18)) for _ in range(900))
        for _ in range(3)
    ]
    partial_step_tiers, cost_ratios = [], []
    for context_size, step in packing._group_into_steps(blocks, TIERS):
        costs = [0, 0]
        for position, sequence in enumerate(step):
            costs[packing._assign_worker(position, 2)] += sequence.attention_cost
        if len(step) * context_size == 256:
            cost_ratios.append(max(costs) / min(costs))
        else:
            partial_step_tiers.append(context_size)
    assert len(partial_step_tiers) == len(set(partial_step_tiers))
    assert len(cost_ratios) > 100 and np.mean(cost_ratios) < 1.02


def test_empty_corpus_returns_no_sequences(spark, vocabulary):
    assert (
        explode_pieces(pack_documents(make_corpus(spark, {}), vocabulary)).collect()
        == []
    )
