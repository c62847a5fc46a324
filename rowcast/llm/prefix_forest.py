"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes a vector to a 64-bit signature, one bit per random hyperplane, and is stored as a
sorted array of signatures. A query descends to the longest prefix it shares with any vector. All
trees then ascend together, one bit at a time, until their subtrees contain enough candidates (Bawa,
Condie and Ganesan, "LSH Forest", 2005). The candidates are reranked by exact cosine similarity.

Vectors are hash-partitioned by id into shards, and queries into blocks, so task size is bounded
regardless of the vector distribution. Each task builds the forest for one shard and searches it for
one block. The number of candidates needed depends on the data, so the task calibrates it first by
raising it until a few probe queries reach the target recall against an exact search of the shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm import ragged
from rowcast.llm.corpus import deduplicate_by_key
from rowcast.llm.workers import prepare_workers
from rowcast.operators.ordering import top_k

# Per-task memory budgets for a shard (including its trees) and for a block of queries.
SHARD_BYTES = 32 * 2**20
BLOCK_BYTES = 32 * 2**20

_HASH_BITS = 64
_BYTES_PER_LEAF = 12
_GROWTH_FACTOR = 1.4
_QUERIES_PER_BATCH = 1024
# Per-dimension bound on the rounding error in the difference of two single-precision cosines.
_ROUNDING_TOLERANCE = 2.0**-21

CandidateGenerator = Callable[[np.ndarray, np.ndarray, int], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ForestConfig:
    """The number of trees, and the target recall for each task's ``n_probes`` probe queries."""

    n_trees: int = 96
    recall: float = 0.97
    n_probes: int = 64
    seed: int = 0

    def __post_init__(self):
        if self.n_trees < 1 or self.n_probes < 1 or not 0 < self.recall <= 1:
            raise ValueError("A forest needs a tree, a probe, and a recall in (0, 1].")

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Return each query's candidate indices into ``vectors``, at least ``k`` if available."""
        trees = PrefixTrees(vectors, self.n_trees, self.seed)
        # Pad the probes with indexed vectors when there are too few queries to measure recall.
        probes = np.concatenate(
            [_sample_evenly(arr, self.n_probes) for arr in (queries, vectors)]
        )
        probes = probes[: self.n_probes]
        # Exclude the top match, since it may be the probe itself.
        exact = [np.argsort(vectors @ probe)[-k:-1] for probe in probes]
        min_hits = self.recall * sum(map(len, exact))
        n_leaves = k * self.n_trees
        while (
            sum(map(np.sum, map(np.isin, exact, trees.search(probes, n_leaves))))
            < min_hits
        ):
            n_leaves = math.ceil(n_leaves * _GROWTH_FACTOR)
        return trees.search(queries, n_leaves)


class PrefixTrees:
    """An LSH index that stores one sorted array of hash signatures per tree."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        shape = (n_trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._strings = self.hash_strings(vectors)
        self._rows = np.array([np.argsort(tree) for tree in self._strings], np.int32)
        self._strings.sort()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        packed = [
            np.packbits(vectors @ planes > 0).view(">u8") for planes in self._planes
        ]
        return np.array(packed, np.uint64)

    def search(self, queries: np.ndarray, n_leaves: int) -> Iterator[np.ndarray]:
        """Yield the rows under each query's longest prefix that covers ``n_leaves`` leaves."""
        n_trees, n_rows = self._rows.shape
        for offset in range(0, len(queries), _QUERIES_PER_BATCH):
            hashes = self.hash_strings(queries[offset : offset + _QUERIES_PER_BATCH])
            starts, sizes = self._ascend(hashes, self._descend(hashes), n_leaves)
            for start, size in zip(starts.T, sizes.T):
                leaves = ragged.concat_ranges(start + n_rows * np.arange(n_trees), size)
                yield np.flatnonzero(np.bincount(self._rows.ravel()[leaves]))

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match in any tree.

        The longest match is always adjacent to the query's signature in sort order.
        """
        min_xor = np.full(hashes.shape[1], 2**_HASH_BITS - 1, np.uint64)
        for tree, query_hashes in zip(self._strings, hashes):
            position = np.searchsorted(tree, query_hashes)
            differences = (
                tree.take([position - 1, position], mode="clip") ^ query_hashes
            )
            min_xor = np.minimum(min_xor, differences.min(axis=0))
        return np.array([_HASH_BITS - bits.bit_length() for bits in min_xor.tolist()])

    def _ascend(
        self, hashes: np.ndarray, depths: np.ndarray, n_leaves: int
    ) -> list[np.ndarray]:
        """Return the start offset and leaf count of each query's subtree in each tree.

        Each level doubles the leaf count, so only as many trees as needed ascend the last one.
        """
        starts, sizes = np.zeros((2, *hashes.shape), np.int64)
        totals = np.zeros(hashes.shape[1], np.int64)
        for depth in range(int(depths.max()), -1, -1):
            low_mask = np.uint64(2 ** (_HASH_BITS - depth) - 1)
            for tree, query_hashes, start, size in zip(
                self._strings, hashes, starts, sizes
            ):
                active = np.flatnonzero((depths >= depth) & (totals < n_leaves))
                if len(active) == 0:
                    break
                start[active] = tree.searchsorted(query_hashes[active] & ~low_mask)
                new_size = (
                    tree.searchsorted(query_hashes[active] | low_mask, "right")
                    - start[active]
                )
                totals[active] += new_size - size[active]
                size[active] = new_size
        return [starts, sizes]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as (query_id, rank, vec_id, score).

    Both inputs need an integer ``vec_id`` and an ``embedding``. ``score`` is the double-precision
    cosine similarity, ranks start at 1, and ties go to the smaller id. A query never matches a
    vector with its own id or a different dimension; if fewer than ``k`` remain, all are returned.
    Rows are dropped if the id is null or the vector is null, empty, zero, or contains a null or
    non-finite value. Duplicate ids keep the maximum vector. Other columns are ignored, and the
    result is empty if either input is.
    """
    return _search_neighbours(
        vectors, queries, k, forest.candidates, forest.n_trees * _BYTES_PER_LEAF
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Run a brute-force version of ``nearest_neighbours``, as ground truth for its recall."""

    def all_candidates(
        shard: np.ndarray, block: np.ndarray, _: int
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(shard)) for _ in block)

    return _search_neighbours(vectors, queries, k, all_candidates, 0)


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours retrieved, or None if ``exact`` is empty."""
    joined = exact.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _search_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    candidates: CandidateGenerator,
    index_bytes: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    vectors, n_shards = _partition_vectors(vectors, "shard", SHARD_BYTES, index_bytes)
    queries, n_blocks = _partition_vectors(queries, "block", BLOCK_BYTES, 0)
    vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = (
            list(_search_shard(shard, block, k, candidates))
            if len(shard) and len(block)
            else []
        )
        records = np.array(
            rows, [("query_id", np.int64), ("vec_id", np.int64), ("score", float)]
        )
        return pa.table(
            {column: records[column].copy() for column in records.dtype.names}
        )

    prepare_workers(vectors.sparkSession)
    group_keys = ["shard", "block", "n_dims"]
    matches = (
        vectors.groupBy(group_keys)
        .cogroup(queries.groupBy(group_keys))
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score double")
    )
    ranked = top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, part: str, max_bytes: int, index_bytes: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors into partitions of about ``max_bytes``.

    Return the vectors with their partition id in column ``part``, and the partition count.
    """
    typed = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    valid = (
        deduplicate_by_key(typed, "vec_id", "vector")
        .filter(
            "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .withColumn("n_dims", F.size("vector"))
    )
    n_bytes = valid.agg(F.sum(F.col("n_dims") * 8 + index_bytes)).first()[0] or 1
    n_partitions = math.ceil(n_bytes / max_bytes)
    return (
        valid.withColumn(part, F.pmod(F.hash("vec_id"), F.lit(n_partitions))),
        n_partitions,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, candidates: CandidateGenerator
) -> Iterator[tuple[int, int, float]]:
    shard = shard.sort_by("vec_id")
    block = block.sort_by("vec_id")
    vectors = _unit_vectors(shard)
    queries = _unit_vectors(block)
    # Duplicate vectors share one leaf so they cannot crowd out other candidates.
    as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    _, unique_idx, leaf_idx = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    vectors = vectors[unique_idx]
    n_copies = np.bincount(leaf_idx)
    ids_by_leaf = shard["vec_id"].to_numpy()[np.argsort(leaf_idx, kind="stable")]
    leaf_offsets = ragged.lengths_to_offsets(n_copies)

    # Request k + 1 candidates, since one may be the query itself.
    candidate_leaves = candidates(vectors, queries, k + 1)
    vectors_f32 = vectors.astype(np.float32)
    for query_id, query, leaves in zip(
        block["vec_id"].to_pylist(), queries, candidate_leaves
    ):
        approx = vectors_f32.take(leaves, axis=0) @ query.astype(np.float32)
        leaves = leaves[
            approx >= np.sort(approx)[-k - 1 :][0] - _ROUNDING_TOLERANCE * len(query)
        ]
        n_selected = np.minimum(n_copies[leaves], k + 1)
        ids = ids_by_leaf[ragged.concat_ranges(leaf_offsets[leaves], n_selected)]
        scores = np.repeat(
            (vectors[leaves] * query).sum(axis=1).clip(-1, 1), n_selected
        )
        order = np.lexsort((ids, -scores))
        for row in order[ids[order] != query_id][:k]:
            yield query_id, ids[row], scores[row]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = ragged.from_lists(table["vector"])[0].reshape(len(table), -1)
    # Rescale first to avoid overflow and underflow when computing the norm.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_evenly(rows: np.ndarray, count: int) -> np.ndarray:
    return rows[:: max(len(rows) // count, 1)][:count]
