"""Aggregate training rows into sufficient statistics (cross-product sums) for linear models.

Rows with the same split (``part``) and categories form a cell, in which all indicators are
constant. One aggregation per cell therefore yields the category frequencies and the full
cross-product matrix for any set of splits, without one-hot encoding any rows.

A cell's sums are independent of the rows in other splits. They are uncentred by default. If that
would lose precision because a split's variance is small relative to its mean, a second scan
centres the values on that split's own means.
"""

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import array_of, finite_or, literal, quoted
from rowcast.models.fitted import Design, Parts
from rowcast.operators.bounded import fetch_table_if_small
from rowcast.operators.correlation import MIN_VARIANCE_SHARE
from rowcast.operators.encoding import Features, sort_by_frequency
from rowcast.reports import create_local_df

# Limits on the number of cells, and the total number of sums, collected to the driver.
MAX_CELLS = 100_000
MAX_SUMS = 4_000_000
# Sums per cell are quadratic in the number of numeric features; solving is cubic in the terms.
MAX_NUMERIC_FEATURES = 24
MAX_TERMS = 2048

# Layout of a cross-product matrix: the constant 1, the label, then the terms of the design.
CONSTANT, LABEL, FIRST_TERM = 0, 1, 2


@dataclass(frozen=True)
class Levels:
    """A dictionary-encoded grouping column: distinct ``values`` and each cell's index into them."""

    values: list[Hashable]
    of_cell: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Levels":
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        return cls(encoded.dictionary.to_pylist(), encoded.indices.to_numpy())

    def totals(self, cell_counts: np.ndarray) -> Counter:
        sums = np.bincount(self.of_cell, cell_counts, len(self.values))
        return +Counter(dict(zip(self.values, map(int, sums), strict=True)))


@dataclass(frozen=True)
class Moments:
    """Mean cross products, with the label and numeric features centred on ``origins``.

    ``deviations`` holds the population standard deviations of the label and the terms, which are
    exactly 0 for constant columns.
    """

    n_rows: int
    origins: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def origin_effect(self, weights: np.ndarray) -> float:
        """Return the numeric features' contribution to a prediction at their origins."""
        return float(weights[: len(self.origins) - 1] @ self.origins[1:])


@dataclass(frozen=True)
class Summary:
    """Per-cell cross-product sums and min/max values of the label and numeric features.

    The cross products cover (1, label, numeric features) and are centred on the cell's
    ``origins``. Missing values propagate as NaN.
    """

    features: Features
    origins: np.ndarray
    parts: Levels
    categories: Sequence[Levels]
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def row_counts(self) -> dict[Hashable, int]:
        return dict(self.parts.totals(self.products[:, CONSTANT, CONSTANT]))

    def design(self, parts: Parts) -> Design:
        n_rows = self.products[:, CONSTANT, CONSTANT] * self._cells_of(parts)
        categories = {}
        for column, levels in zip(
            self.features.categorical, self.categories, strict=True
        ):
            counts = levels.totals(n_rows)
            counts.pop(None, None)
            categories[column] = sort_by_frequency(counts)
        return Design(self.features, categories)

    def slots(self, design: Design) -> list[np.ndarray]:
        """Return each level's cross-product matrix index (-1 if absent), per categorical column."""
        slot_by_term = {
            term: slot for slot, term in enumerate(design.terms, start=FIRST_TERM)
        }
        return [
            np.array(
                [slot_by_term.get((column, value), -1) for value in levels.values],
                dtype=int,
            )
            for column, levels in zip(
                self.features.categorical, self.categories, strict=True
            )
        ]

    def n_cells(self, parts: Parts) -> int:
        return int(self._cells_of(parts).sum())

    def moments(self, design: Design, parts: Parts) -> Moments | None:
        """Merge the cells of ``parts``, centred on their pooled means. Return None if empty."""
        cell_mask = self._cells_of(parts)
        if not cell_mask.any():
            return None
        lows = self.lows[cell_mask].min(axis=0)
        highs = self.highs[cell_mask].max(axis=0)
        for column, high in zip(("label", *self.features.numeric), highs, strict=True):
            if np.isnan(high):
                raise ValueError(
                    f"A model cannot use rows whose {column} is null or not finite."
                )
        blocks = self.products[cell_mask]
        cell_origins = self.origins[cell_mask]
        counts = blocks[:, CONSTANT, CONSTANT]
        sums = blocks[:, CONSTANT, LABEL:].sum(axis=0)
        origins = ((counts @ cell_origins + sums) / counts.sum()).clip(lows, highs)

        # Shifting a column's origin adds a multiple of the constant column to it.
        transforms = np.tile(np.diag(np.append(1.0, lows < highs)), (len(blocks), 1, 1))
        transforms[:, LABEL:, CONSTANT] = (cell_origins - origins) * (lows < highs)
        slots = [
            level_slots[levels.of_cell[cell_mask]]
            for level_slots, levels in zip(
                self.slots(design), self.categories, strict=True
            )
        ]
        centred = transforms @ blocks @ transforms.swapaxes(1, 2)
        means = (
            sum_blocks_with_indicators(centred, slots, len(design.terms)) / counts.sum()
        )
        variances = np.diag(means)[LABEL:] - means[CONSTANT, LABEL:] ** 2
        return Moments(
            int(counts.sum()), origins, means, np.sqrt(variances.clip(min=0))
        )

    def nearer_origins(self, rejected: Parts) -> dict[Hashable, list[float]]:
        """Return new origins for splits whose uncentred sums lose precision.

        The origin is the mean for each affected column and 0 for the others.
        """
        origins_by_part = {}
        for part_index, part in enumerate(self.parts.values):
            cell_mask = self.parts.of_cell == part_index
            totals = self.products[cell_mask].sum(axis=0)
            means = totals[CONSTANT, LABEL:] / totals[CONSTANT, CONSTANT]
            mean_squares = np.diag(totals)[LABEL:] / totals[CONSTANT, CONSTANT]
            varies = self.lows[cell_mask].min(axis=0) < self.highs[cell_mask].max(
                axis=0
            )
            needs_centring = varies & (
                mean_squares - means**2 < MIN_VARIANCE_SHARE * mean_squares
            )
            if needs_centring.any() and part not in rejected:
                origins_by_part[part] = np.where(needs_centring, means, 0.0).tolist()
        return origins_by_part

    def with_exact_constants(self) -> "Summary":
        """Centre each cell's constant columns on their values, making their sums exactly 0."""
        varies = self.lows != self.highs
        keep_mask = np.insert(varies, CONSTANT, True, axis=1)
        products = np.where(
            keep_mask[:, :, None] & keep_mask[:, None], self.products, 0.0
        )
        return replace(
            self, origins=np.where(varies, self.origins, self.lows), products=products
        )

    def _cells_of(self, parts: Parts) -> np.ndarray:
        selected_parts = set(parts)
        is_selected = np.array(
            [part in selected_parts for part in self.parts.values], dtype=bool
        )
        return is_selected[self.parts.of_cell]


def summarise(
    df: DataFrame, features: Features, rejected: Parts = ()
) -> Summary | None:
    """Compute per-cell statistics, or return None if they would exceed a size limit.

    Rows in ``rejected`` splits are only counted, so they do not affect the limits.
    """
    if len(features.numeric) > MAX_NUMERIC_FEATURES:
        return None
    summary = _aggregate_summary(df, features, rejected, {})
    if summary and (origins := summary.nearer_origins(rejected)):
        summary = _aggregate_summary(df, features, rejected, origins)
    return summary and summary.with_exact_constants()


def _aggregate_summary(
    df: DataFrame,
    features: Features,
    rejected: Parts,
    origins: Mapping[Hashable, list[float]],
) -> Summary | None:
    """Run one aggregation pass, leaving splits with no entry in ``origins`` uncentred."""
    value_exprs = [
        finite_or(column, literal(math.nan)) for column in ["label", *features.numeric]
    ]
    value_cols = centred = [f"x{index}" for index in range(len(value_exprs))]
    level_cols = [f"level{index}" for index in range(len(features.categorical))]
    is_used = ~F.col("part").isin(*rejected)
    df = df.select(
        "part",
        *(F.when(is_used, F.col(quoted(column))) for column in features.categorical),
        *map(F.expr, value_exprs),
    ).toDF("part", *level_cols, *value_cols)
    if origins:
        schema = f"part {df.dtypes[0][1]}, origins array<double>"
        origins_df = create_local_df(df.sparkSession, origins.items(), schema)
        df = df.join(F.broadcast(origins_df), "part", "left")
        centred = [
            f"({x} - coalesce(origins[{index}], 0D))"
            for index, x in enumerate(value_cols)
        ]
    pairs = list(combinations_with_replacement(["1D", *centred], 2))
    stats_df = (
        df.groupBy("part", *level_cols)
        .agg(
            F.expr(f"{array_of(f'sum({a} * {b})' for a, b in pairs)} AS products"),
            F.expr(f"{array_of(f'min({x})' for x in value_cols)} AS lows"),
            F.expr(f"{array_of(f'max({x})' for x in value_cols)} AS highs"),
        )
        .withColumns({name: F.expr(f"string({name})") for name in level_cols})
    )
    cells = fetch_table_if_small(
        stats_df, min(MAX_CELLS, MAX_SUMS // len(pairs)) + len(rejected)
    )
    if cells is None:
        return None
    categories = [Levels.of(cells[name]) for name in level_cols]
    if sum(len(set(levels.values) - {None}) for levels in categories) > MAX_TERMS:
        return None
    parts = Levels.of(cells["part"])
    part_origins = [origins.get(part, [0.0] * len(value_cols)) for part in parts.values]
    return Summary(
        features,
        np.reshape(part_origins, (-1, len(value_cols)))[parts.of_cell],
        parts,
        categories,
        unpack_symmetric_blocks(cells["products"], len(value_cols) + 1),
        as_matrix(cells["lows"], len(value_cols)),
        as_matrix(cells["highs"], len(value_cols)),
    )


def as_matrix(arrays: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        arrays.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )


def unpack_symmetric_blocks(triangles: pa.ChunkedArray, size: int) -> np.ndarray:
    """Unpack a column of upper triangles into one symmetric matrix per cell."""
    i, j = np.triu_indices(size)
    packed_index = np.empty((size, size), dtype=int)
    packed_index[i, j] = packed_index[j, i] = np.arange(len(i))
    return as_matrix(triangles, len(i))[:, packed_index]


def sum_blocks_with_indicators(
    blocks: np.ndarray, slots: Sequence[np.ndarray], n_terms: int
) -> np.ndarray:
    """Sum the per-cell matrices, extended with each cell's active indicators from ``slots``.

    An active indicator equals 1, so its cross products match those of the constant column.
    """
    size = blocks.shape[1]
    # An extra row and column absorb writes to slot -1 and are dropped on return.
    total = np.zeros((FIRST_TERM + n_terms + 1,) * 2)
    total[:size, :size] = blocks.sum(axis=0)
    for row_slots in slots:
        np.add.at(total[:, :size], row_slots, blocks[:, CONSTANT])
        for col_slots in slots:
            np.add.at(total, (row_slots, col_slots), blocks[:, CONSTANT, CONSTANT])
    total[:size, size:] = total[size:, :size].T
    return total[:-1, :-1]
