"""Compute multiple Pearson correlations per scan.

A value is missing if it is null, NaN or infinite. With ``missing="zero"`` it counts as 0, as in
``DataFrame.stat.corr``; with ``"pairwise"`` each pair of columns uses the rows where both are
present. If either column is constant, the correlation is null and no error is raised.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement, product
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite, array_of, finite_or, literal, quoted
from rowcast.operators.profile import compute_finite_means
from rowcast.operators.reshape import stack, fill_missing_names
from rowcast.reports import create_local_df
from rowcast.session import run_concurrently

MissingStrategy = Literal["zero", "pairwise"]

# Sums are recomputed on re-centred values if the variance is below this fraction of the mean
# square. This limits the precision lost to floating-point cancellation to three digits.
MIN_VARIANCE_SHARE = 1e-3

_MISSING_FILL_VALUES = {"zero": "0D", "pairwise": "NULL"}
_BITS_PER_MASK = 63
_PAIRS_PER_BATCH = 8


def pearson(x: str, y: str, missing: MissingStrategy = "zero") -> str:
    """Build a SQL aggregate for the correlation of two columns. Supports grouping and streaming."""
    if missing == "pairwise":
        a, b = (
            f"if({all_finite(x, y)}, double({quoted(column)}), NULL)"
            for column in (x, y)
        )
    else:
        a, b = (finite_or(column, _MISSING_FILL_VALUES[missing]) for column in (x, y))
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    r = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return _clamp_correlation(r, both_vary)


def aggregate_per_column(
    df: DataFrame,
    target: str,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate SQL ``aggregates`` over ``value`` and ``target`` per group and ``column_name``.

    The columns are unpivoted and keyed by index. In wide format there would be too many aggregates
    for Spark's whole-stage code generation, which costs more than the unpivot.
    """
    unpivot_expr = (
        f"posexplode({array_of(map(finite_or, columns))}) AS (_column_no, value)"
    )
    name_expr = f"{array_of(map(literal, columns))}[_column_no] AS column_name"
    return (
        df.selectExpr(*map(quoted, by), f"{finite_or(target)} AS target", unpivot_expr)
        .groupBy(*map(quoted, by), "_column_no")
        .agg(*(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(*map(quoted, by), name_expr, *aggregates)
    )


def target_correlations(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each column with ``target`` per group, using both missing-value strategies.

    Returns ``by``, ``column_name``, ``n_rows``, ``r_zero``, ``n_pairs`` and ``r_pairwise``. Spark
    prunes any aggregates that the caller does not select.
    """
    aggregates = {
        "n_rows": "count(*)",
        "r_zero": pearson("value", "target", "zero"),
        "n_pairs": "regr_count(value, target)",
        "r_pairwise": pearson("value", "target", "pairwise"),
    }
    correlations_df = aggregate_per_column(df, target, columns, aggregates, by)
    if by:
        return correlations_df
    return fill_missing_names(
        correlations_df, "column_name", columns, ["n_rows", "n_pairs"]
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], missing: MissingStrategy = "zero"
) -> DataFrame:
    """Correlate every ordered pair of columns: ``column_a``, ``column_b``, ``n_pairs``, ``r``.

    The first scan computes the means, and the second sums the mean-centred cross products.
    """
    counts, matrix = _compute_correlations(df, columns, missing)
    rows = [
        (*pair, int(n_pairs), None if np.isnan(r) else float(r))
        for pair, n_pairs, r in zip(product(columns, columns), counts.flat, matrix.flat)
    ]
    schema = "column_a string, column_b string, n_pairs bigint, r double"
    return create_local_df(df.sparkSession, rows, schema)


def correlation_array(
    df: DataFrame, columns: Sequence[str], missing: MissingStrategy = "zero"
) -> np.ndarray:
    """Return the correlation matrix as a square array in ``columns`` order, NaN where undefined."""
    return _compute_correlations(df, columns, missing)[1]


def _compute_correlations(
    df: DataFrame, columns: Sequence[str], missing: MissingStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and correlation for every pair of columns."""
    names = [f"v{index}" for index in range(len(columns))]
    values_df = df.selectExpr(
        *(finite_or(name, _MISSING_FILL_VALUES[missing]) for name in columns)
    ).toDF(*names)
    means = compute_finite_means(values_df, names)
    centred_df = values_df.selectExpr(
        *(f"{name} - {literal(means[name])} AS {name}" for name in names)
    )
    # Entry [i, j] of sums and squares aggregates column i over the rows where column j is present.
    counts, sums, squares, products = (
        _complete_moment_sums if missing == "zero" else _pairwise_moment_sums
    )(centred_df)
    with np.errstate(all="ignore"):
        norms = np.sqrt(squares - sums * sums / counts)
        matrix = (products - sums * sums.T / counts) / (norms * norms.T)
        unstable = (
            (counts > 1) & (squares > 0) & ~(norms**2 > MIN_VARIANCE_SHARE * squares)
        )
    matrix = np.where(np.isfinite(matrix) & (counts > 1), matrix.clip(-1, 1), np.nan)
    np.fill_diagonal(matrix, np.sign(np.diag(matrix)))

    # A pair loses precision if its shared rows lie far from a column's overall mean, so recompute
    # such pairs separately.
    if missing == "pairwise" and len(
        pairs := np.argwhere(np.triu(unstable | unstable.T, 1))
    ):
        column_pairs = ([columns[i], columns[j]] for i, j in pairs)
        tasks = [
            partial(correlation_array, df.filter(all_finite(*pair)), pair)
            for pair in column_pairs
        ]
        for (i, j), pair_matrix in zip(
            pairs, run_concurrently(df.sparkSession, tasks, _PAIRS_PER_BATCH)
        ):
            matrix[i, j] = matrix[j, i] = pair_matrix[0, 1]
    return counts, matrix


def _complete_moment_sums(values: DataFrame) -> list[np.ndarray]:
    """Compute counts, sums, sums of squares and cross products in one flat aggregation.

    The columns must have no missing values.
    """
    pairs = combinations_with_replacement(["1D", *values.columns], 2)
    (upper_triangle,) = values.selectExpr(
        array_of(f"sum({a} * {b})" for a, b in pairs)
    ).first()
    i, j = np.triu_indices(len(values.columns) + 1)
    totals = np.empty((len(values.columns) + 1,) * 2)
    totals[i, j] = totals[j, i] = [total or 0.0 for total in upper_triangle]
    products = totals[1:, 1:]
    return np.broadcast_arrays(
        totals[0, 0], totals[1:, :1], np.diag(products)[:, None], products
    )


def _pairwise_moment_sums(values: DataFrame) -> np.ndarray:
    """Like ``_complete_moment_sums``, but over the rows where both columns of a pair are present.

    Rows are grouped by their pattern of missing values. Within a group all pairs use the same
    rows, so a pair costs one multiplication per row rather than six aggregates.
    """
    indexes = range(len(values.columns))
    # Build a null bitmask with one bit per column, split across as many longs as needed.
    masks = {
        f"gaps{start // _BITS_PER_MASK}": " + ".join(
            f"if(v{i} IS NULL, {1 << (i - start)}L, 0L)"
            for i in indexes[start : start + _BITS_PER_MASK]
        )
        for start in indexes[::_BITS_PER_MASK]
    }

    def is_present_sql(index: str) -> str:
        mask = f"{array_of(masks)}[{index} div {_BITS_PER_MASK}]"
        return f"getbit({mask}, {index} % {_BITS_PER_MASK}) = 0"

    pair_sums_df = (
        values.selectExpr(
            *(f"{mask} AS {name}" for name, mask in masks.items()),
            *(f"coalesce(v{i}, 0D) AS x{i}" for i in indexes),
        )
        .selectExpr("*", f"posexplode({array_of(f'x{i}' for i in indexes)}) AS (i, x)")
        .groupBy(*masks, "i")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(x) AS sum_x"),
            F.expr(f"{array_of(f'sum(x * x{j})' for j in indexes)} AS products"),
        )
        .selectExpr(
            "*", "products[i] AS sum_xx", "posexplode_outer(products) AS (j, sum_xy)"
        )
        .filter(f"{is_present_sql('i')} AND {is_present_sql('j')}")
        .groupBy("i", "j")
        .sum("n", "sum_x", "sum_xx", "sum_xy")
    )
    totals = np.zeros((4, len(indexes), len(indexes)))
    for i, j, *moment_sums in pair_sums_df.collect():
        totals[:, i, j] = moment_sums
    return totals


def indicator_correlations(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Correlate ``target`` with the 0/1 indicator of every value of the categorical ``columns``.

    Uses each category's row count and target mean, so the indicators are never materialised.
    Returns ``column_name``, ``category``, ``n_rows``, ``mean`` and ``r`` over rows with a target.
    """
    valid_df = df.filter(all_finite(target))
    y = quoted(target)
    n_rows, mean, std = valid_df.selectExpr(
        "count(*)",
        f"coalesce(avg(double({y})), 0D)",
        f"if(min({y}) < max({y}), stddev_pop({y}), 0D)",
    ).first()
    odds = f"try_divide(n_rows, {n_rows}L - n_rows)"
    r = f"try_divide((mean - {literal(mean)}) * sqrt({odds}), {literal(std)})"
    category_exprs = {column: quoted(column) for column in columns}
    return (
        stack(valid_df, category_exprs, "column_name", "category", keep=[target])
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"), F.expr(f"avg(double({y})) AS mean"))
        .selectExpr("*", f"{_clamp_correlation(r)} AS r")
    )


def _clamp_correlation(r: str, is_defined: str = "true") -> str:
    """Null out an undefined correlation and clamp floating-point overshoot to [-1, 1]."""
    return f"if({is_defined}, nanvl(sign({r}) * least(abs({r}), 1D), NULL), NULL)"
