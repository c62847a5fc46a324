"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Prefix filtering relies on the fact that two sets that meet a Jaccard threshold must share one of
their first few shingles under any global ordering. A pair therefore only needs verification if its
prefixes overlap under each of several orderings (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013). The first ordering, by ascending frequency, generates candidates.
The others are independent hash orderings that prune them.

1. A document whose rarest-first prefix contains only shingles unique to it cannot match another.
   Counting shingles in a slice of the hash range is enough to prune most documents this way.
2. Identical sets are deduplicated to one representative. Each remaining set builds its prefix from
   the rarest shingles in the slice. Sets with too few rare shingles there also rank all their
   shingles, with frequencies counted among those sets only.
3. The leader of a shingle is the lowest document id with that shingle in its prefix. Each document
   is grouped under the leaders of its prefix, so any two that share a prefix shingle share a group.
4. Each group is partitioned into tiles of bounded size. A task filters and verifies one pair of
   tiles, and returns a spanning forest and link counts rather than the matching pairs.
5. Connected components merge those forests into clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowcast.llm import ragged
from rowcast.llm.components import connected_components
from rowcast.llm.corpus import documents
from rowcast.llm.joins import join_by_doc_id, join_group_aggregates
from rowcast.llm.words import ngram_hashes, mix64, spaced_words
from rowcast.llm.workers import map_texts
from rowcast.session import checkpoint, scratch_table

TILE_DOCUMENTS = 1024
TILE_SHINGLES = 500_000
# A shingle in the slice is too frequent for a prefix if it occurs in more sets than this.
MAX_RARE_HOLDERS = 256

# Slice size in prefix lengths. This prunes documents whose shingles are at least two thirds unique.
_SLICE_TO_PREFIX_RATIO = 1.5
_MATRIX_COLUMNS = 2048

ShingleSets = list[np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match if the Jaccard index of their ``width``-word shingles is at least
    ``threshold``. ``n_orders`` only affects how many candidates are verified, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self):
        if self.width < 1 or self.n_orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Width and orders must be positive, and the threshold in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def slice_end(self) -> int:
        """The inclusive upper bound of the slice, which covers the low end of the hash range."""
        fraction = min(_SLICE_TO_PREFIX_RATIO * (1 - self.threshold) + 0.01, 1)
        return int(fraction * 2**64) - 2**63 - 1

    def prefix_length(self, n_shingles: int) -> int:
        numerator, denominator = self.ratio
        return n_shingles * (denominator - numerator) // denominator + 1

    def prefix_column(self) -> Column:
        numerator, denominator = self.ratio
        return F.expr(f"n_shingles * {denominator - numerator} DIV {denominator} + 1")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = spaced_words(texts)
        ngrams = ngram_hashes(words.hashes, self.width).view(np.int64)
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start >= self.width:
                hashes = np.sort(ngrams[start : end - self.width + 1])
                yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            else:
                yield ngram_hashes(words.hashes[start:end], end - start).view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, n_links) per document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
    shingle width forms a single shingle. A null text, or one without words, has no shingles and
    matches nothing. ``component_id`` is the minimum id in the document's connected component,
    including its own. ``n_links`` counts the other documents it matches directly, including exact
    duplicates.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored. Empty input returns no rows.
    """
    docs = documents(docs)
    with scratch_table(_build_sketches(docs, config), "shingle-sketches") as sketches:
        distinct_sets = checkpoint(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        )
        duplicate_groups = distinct_sets.filter("n_rows > 1").selectExpr(
            "digest", "doc_id AS original", "n_rows"
        )
        doc_nodes = checkpoint(
            join_group_aggregates(
                sketches.drop("slice"), duplicate_groups, "digest", "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(original, doc_id) AS node",
                "coalesce(n_rows, 1) AS n_copies",
            )
        )
        candidates = join_by_doc_id(
            docs, _select_candidates(sketches, distinct_sets, config), "inner"
        )
    with scratch_table(_build_shingle_sets(candidates, config), "shingle-sets") as sets:
        links = checkpoint(
            _verify_candidates(sets, _find_prefix_leaders(sets, config), config)
        )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), F.max("n_copies").alias("n_rows"))
        .join(connected_components(links.select("node", "root")), "node", "left")
    )
    return join_group_aggregates(doc_nodes, linked_nodes, "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
    )


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, its digest and the shingles that fall in the hash slice."""
    slice_end = config.slice_end

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = list(config.shingle_sets(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles) for shingles in sets],
            "slice": [
                shingles[: shingles.searchsorted(slice_end, "right")]
                for shingles in sets
            ],
        }

    return map_texts(
        docs,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, slice array<long>",
    )


def _select_candidates(
    sketches: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, n_copies) for sets with too few unique slice shingles to fill a prefix."""
    unique_counts = (
        sketches.select("doc_id", F.explode("slice").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    return (
        distinct_sets.join(unique_counts, "doc_id", "left")
        .filter(F.zeroifnull("n_own") < config.prefix_column())
        .selectExpr("doc_id", "n_rows AS n_copies")
    )


def _build_shingle_sets(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    slice_end = config.slice_end

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = list(config.shingle_sets(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "n_copies": batch["n_copies"],
            "n_shingles": [len(shingles) for shingles in sets],
            "n_in_slice": [
                shingles.searchsorted(slice_end, "right") for shingles in sets
            ],
            "shingles": sets,
        }

    schema = "doc_id long, n_copies long, n_shingles long, n_in_slice int, shingles array<long>"
    return map_texts(candidates, shingle_batch, schema)


def _find_prefix_leaders(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (doc_id, n_shingles, leaders) for sets with overlapping rarest-first prefixes."""
    slices = sets.withColumn("shingles", F.slice("shingles", 1, F.col("n_in_slice")))
    slice_prefixes = checkpoint(_find_shared_prefixes(slices, config))
    is_rare = F.col("n_rows") <= MAX_RARE_HOLDERS
    short_slice_ids = sets.filter(F.col("n_in_slice") < config.prefix_column()).select(
        "doc_id"
    )
    # A matching pair is found in the slice if either set has a full prefix of rare shingles.
    # Otherwise both sets fall back to ranking all their shingles.
    fallback_ids = (
        slice_prefixes.filter(~is_rare)
        .select("doc_id")
        .union(short_slice_ids)
        .distinct()
    )
    fallback_prefixes = _find_shared_prefixes(
        join_by_doc_id(sets, fallback_ids, "left_semi"), config
    )
    prefixes = (
        slice_prefixes.filter(is_rare)
        .union(checkpoint(fallback_prefixes))
        .drop("n_rows")
    )
    shingle_leaders = (
        prefixes.groupBy("shingle")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return checkpoint(
        join_group_aggregates(prefixes, shingle_leaders, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_set("leader").alias("leaders"))
    )


def _find_shared_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Rank ``shingles`` rarest first and return the prefix shingles that occur in other sets."""
    sized_sets = sets.withColumn("n_ranked", F.size("shingles"))
    postings = sized_sets.select(
        "doc_id", "n_shingles", "n_ranked", F.explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    # Shingles that occur once rank first but are dropped by the join, so count ranks from the end.
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n_rows"), "shingle"
    )
    return (
        join_group_aggregates(postings, frequencies, "shingle")
        .withColumn(
            "place", F.col("n_ranked") + 1 - F.row_number().over(frequency_desc_window)
        )
        .filter(F.col("place") <= config.prefix_column())
        .select("doc_id", "n_shingles", "shingle", "n_rows")
    )


def _verify_candidates(
    sets: DataFrame, doc_leaders: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs, one pair of tiles at a time.

    Returns (node, n_copies, n_links, root) for each tile pair and matched set, where ``root`` is
    the minimum id reachable within that tile pair.
    """
    leader = F.explode("leaders").alias("leader")
    n_rows = F.count("*")
    required_tiles = F.greatest(
        n_rows / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES
    )
    groups = (
        doc_leaders.select(leader, "n_shingles")
        .groupBy("leader")
        .agg(
            n_rows.alias("n_rows"),
            F.least(F.ceil(required_tiles), n_rows).alias("n_tiles"),
        )
    )
    memberships = (
        join_group_aggregates(doc_leaders.select("doc_id", leader), groups, "leader")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("leader", "n_tiles")).alias("seats"))
    )

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, config)

    return (
        join_by_doc_id(sets, memberships, "inner")
        .selectExpr(
            "doc_id", "n_copies", "shingles", "seats.leader AS leaders", "inline(seats)"
        )
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), "n_tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .drop("n_tiles", "other")
        .groupBy("leader", "low", "high")
        .applyInArrow(
            compare_tile_pair, "node long, n_copies long, n_links long, root long"
        )
    )


def _compare_tiles(tiles: pa.Table, config: SimilarityConfig) -> pa.Table:
    leader, low, high = (
        tiles[column][0].as_py() for column in ("leader", "low", "high")
    )
    ids, n_copies, tile_ids = (
        tiles[column].to_numpy() for column in ("doc_id", "n_copies", "tile")
    )
    sets = _to_shingle_sets(tiles["shingles"])
    leader_sets = _to_shingle_sets(tiles["leaders"])
    sizes = np.array([len(shingles) for shingles in sets])
    numerator, denominator = config.ratio

    rows = np.flatnonzero(tile_ids == low)
    columns = np.flatnonzero(tile_ids == high)
    left, right = sizes[rows, None], sizes[columns]
    size_mask = (left * numerator <= right * denominator) & (
        right * numerator <= left * denominator
    )
    a, b = np.nonzero(np.triu(size_mask, 1) if low == high else size_mask)
    pairs = np.stack([rows[a], columns[b]])

    # A pair that shares several leaders is only verified under the lowest one.
    pairs = pairs[
        :, _overlaps([leaders[leaders < leader] for leaders in leader_sets], pairs) == 0
    ]
    for order in range(1, config.n_orders):
        if pairs.size:
            prefixes = [hash_order_prefix(shingles, order, config) for shingles in sets]
            pairs = pairs[:, _overlaps(prefixes, pairs) > 0]
    overlap = _overlaps(sets, pairs)
    a, b = pairs[
        :, overlap * denominator >= (sizes[pairs].sum(axis=0) - overlap) * numerator
    ]

    n_links = np.bincount(a, n_copies[b], len(ids)) + np.bincount(
        b, n_copies[a], len(ids)
    )
    node_stats = {
        "node": ids,
        "n_copies": n_copies,
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(node_stats | {"root": _find_component_roots(ids, a, b)}).filter(
        n_links > 0
    )


def hash_order_prefix(
    shingles: np.ndarray, order: int, config: SimilarityConfig
) -> np.ndarray:
    """Return the hash values of a set's prefix under the hash ordering seeded by ``order``."""
    length = config.prefix_length(len(shingles))
    return np.partition(mix64(shingles.view(np.uint64) + order), length - 1)[:length]


def _to_shingle_sets(lists: pa.ChunkedArray) -> ShingleSets:
    values, offsets = ragged.from_lists(lists)
    return np.split(values, offsets[1:-1])


def _overlaps(sets: ShingleSets, pairs: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of sets by multiplying membership matrices."""
    if pairs.size == 0:
        return np.zeros(0, np.int64)
    is_paired = np.bincount(pairs.ravel(), minlength=len(sets)) > 0
    sets = [values for values, paired in zip(sets, is_paired) if paired]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_idx = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    equals_previous = np.zeros(len(elements) + 1, bool)
    equals_previous[1:-1] = np.diff(elements[order]) == 0
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, col_idx[-1] + 1 if len(col_idx) else 0, _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(col_idx, [start, start + _MATRIX_COLUMNS]))
        membership = np.zeros((len(sets), col_idx[block][-1] - start + 1), np.float32)
        membership[set_idx[block], col_idx[block] - start] = 1
        counts += (membership @ membership.T).astype(np.int64)
    return counts[tuple((np.cumsum(is_paired) - 1)[pairs])]


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    return roots
