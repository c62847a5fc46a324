"""Tests for prefix forest recall against brute force, tie-breaking and invalid vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcast.llm import prefix_forest
from rowcast.llm.prefix_forest import (
    ForestConfig,
    PrefixTrees,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from rowcast.reports import create_local_df
from tests.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors: np.ndarray, query_ids: range) -> list[tuple]:
    rows, vectors = [], l2_normalize(vectors)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:5]
        rows += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(nearest, 1)
        ]
    return rows


def test_recall_on_random_vectors_with_duplicates(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_BYTES", 2**21)
    monkeypatch.setattr(prefix_forest, "BLOCK_BYTES", 2**15)
    vectors = np.random.default_rng(0).normal(size=(4500, 32))
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).coalesce(3)
    queries_df = df.filter("vec_id % 20 = 0")
    exact_df = exact_neighbours(df, queries_df)
    approx_df = nearest_neighbours(df, queries_df)
    assert_same_rows(
        exact_df.collect(), brute_force_neighbours(vectors, range(0, 4500, 20)), 1e-14
    )
    assert recall(approx_df, exact_df.filter("query_id % 3 != 0")) > 0.93


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(300, 32)), 10, axis=0)
    vectors = l2_normalize(centres + rng.normal(0, 0.2, (3000, 32)))
    candidates = list(ForestConfig().candidates(vectors, vectors[::10], 6))
    assert np.mean([len(ids) for ids in candidates]) < len(vectors) / 10
    assert (
        np.mean(
            [np.sum(ids // 10 == cluster) for cluster, ids in enumerate(candidates)]
        )
        > 9.5
    )


def test_search_uses_longest_prefix_with_enough_leaves_across_trees():
    vectors = np.random.default_rng(1).normal(size=(200, 6))
    trees = PrefixTrees(vectors[10:], n_trees=4, seed=0)
    hashes = trees.hash_strings(vectors)
    for query_idx, candidates in enumerate(trees.search(vectors[:10], n_leaves=30)):
        bit_diffs = (hashes[:, 10:] ^ hashes[:, [query_idx]]).tolist()
        prefix_lengths = np.array(
            [[64 - bits.bit_length() for bits in tree] for tree in bit_diffs]
        )
        depth = np.sort(prefix_lengths, axis=None)[-30]
        selected = prefix_lengths > depth
        for tree in range(4):
            selected[tree] |= (prefix_lengths[tree] == depth) & (selected.sum() < 30)
        assert candidates.tolist() == np.flatnonzero(selected.any(axis=0)).tolist()


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [(1, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (4, [-3.0, 4.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid, valid[0], (4, None), (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    df = create_local_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"rank": F.lit(0), "shard": F.lit("x")}
    )
    result_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"))
    expected = [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -0.6)]
    assert_same_rows(
        result_df.collect(), [*expected, *((4, i, i, -0.6) for i in (1, 2, 3))]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = create_local_df(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(df, df).collect() == []
