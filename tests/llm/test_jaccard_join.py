"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest

from rowcast.llm import jaccard_join
from rowcast.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_corpus,
)


def brute_force_jaccard_join(
    texts: dict, shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = set(
            zip(*(words[shift:] for shift in range(min(shingle_size, len(words)))))
        )

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and (100 + threshold_pct) * len(a & b) >= threshold_pct * (
            len(a) + len(b)
        )

    neighbours = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    roots = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    }


def generate_near_duplicates(n_originals: int, n_texts: int) -> dict[int, str]:
    """Generate near-duplicates by editing earlier texts. A third of the originals share a passage."""
    rng = random.Random(n_texts)
    texts = [
        generate_text(seed, rng.randint(3, 150)).split() for seed in range(n_originals)
    ]
    for words in texts[::3]:
        words += generate_text(-1, 80).split()
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["the"], [f"w{len(texts)}"]]
            )
        texts.append(words)
    return dict(zip(rng.sample(range(1000), n_texts), map(" ".join, texts)))


def test_matches_brute_force_on_edge_cases_and_near_duplicates(spark):
    words = [f"n{i}" for i in range(23)]
    long_text = generate_text(-2, 30_000)
    texts = EDGE_CASE_TEXTS | generate_near_duplicates(30, 150)
    # Sets of 20, 17 and 16 shingles. The similarity of the first two equals the threshold exactly.
    texts |= {1000 + size: " ".join(words[:size]) for size in (23, 20, 19)}
    texts |= {
        2000: "ONE",
        2001: "",
        2002: "É b",
        2003: "é b",
        2004: "é\tB",
        2005: "é b ",
    }
    texts |= {
        3000: long_text,
        3001: f"new {long_text}",
        3002: "a " * 9,
        3003: "a " * 4,
        3004: "a " * 3,
    }
    clusters_df = cluster_near_duplicates(
        make_dirty_corpus(spark, texts), SimilarityConfig(4, 0.85)
    )
    assert collect_by_id(clusters_df) == brute_force_jaccard_join(texts, 4, 85)


@pytest.mark.usefixtures("nothing_is_small")
def test_tiling_large_groups_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard_join, "MAX_RARE_HOLDERS", 10)
    texts = generate_near_duplicates(6, 90)
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(2, 0.7, n_orders=4)
    )
    assert collect_by_id(clusters_df) == brute_force_jaccard_join(texts, 2, 70)


def test_extra_orderings_prune_candidates_without_losing_matches(monkeypatch):
    texts = [
        f"{generate_text(0, 8)} {generate_text(1 + doc_id // 2, 60)} {doc_id}"
        for doc_id in range(40)
    ]
    shingle_sets = list(SimilarityConfig().shingle_sets(pa.array(texts)))
    constant_cols = dict.fromkeys(["leader", "tile", "low", "high"], [0] * 40)
    tiles = pa.table(
        {
            "doc_id": range(40),
            "n_copies": [1] * 40,
            "shingles": shingle_sets,
            "leaders": [[0]] * 40,
        }
        | constant_cols
    )
    overlaps_spy = Mock(wraps=jaccard_join._overlaps)
    monkeypatch.setattr(jaccard_join, "_overlaps", overlaps_spy)
    n_verified = []
    for n_orders in (1, 6):
        links = jaccard_join._compare_tiles(
            tiles, SimilarityConfig(threshold=0.9, n_orders=n_orders)
        )
        assert links["root"].to_pylist() == [doc_id // 2 * 2 for doc_id in range(40)]
        n_verified.append(overlaps_spy.call_args.args[1].shape[1])
    assert n_verified[1] < n_verified[0] / 2


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_near_duplicates(make_corpus(spark, {})).collect() == []
