"""Exact cut points for numeric columns, computed from value counts rather than sorted rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted
from rowcast.operators.lookup import join_lookup
from rowcast.operators.ordering import running_totals
from rowcast.operators.reshape import stack

GAIN_TIE_TOLERANCE = 1e-12


def bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the ascending upper edges of at most ``n_bins`` equal-frequency bins per column.

    A column with at most ``n_bins`` distinct values gets one bin per value. The edges are exact
    quantiles, so unlike a sketch or a sample they do not depend on row order or partitioning.
    """
    counts_df = (
        _stack_non_null_values(df, columns)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n_rows"), F.lit(1).alias("n_values"))
    )

    def bin_index_sql(n_rows: str) -> str:
        return f"({n_rows}) * {n_bins} div n_rows_in_all"

    is_bin_edge = (
        f"{bin_index_sql('n_rows_so_far')} > {bin_index_sql('n_rows_so_far - n_rows')}"
    )
    edges_df = (
        running_totals(counts_df, ["feature"], ["value"], ["n_rows", "n_values"])
        .filter(f"n_values_in_all <= {n_bins} OR {is_bin_edge}")
        .select("feature", "value")
    )
    edges = {column: [] for column in columns}
    for column, edge in sorted(edges_df.collect()):
        edges[column].append(float(edge))
    return edges


def best_cutoffs(
    df: DataFrame, columns: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every value of each column as a cut-off and keep the one with the highest Gini gain.

    ``label`` is 0 or 1, and rows at or below the cut-off go left. Ties go to the smallest cut-off.
    Returns ``by``, ``feature``, ``cutoff``, ``gain``, ``n_left`` and ``n_right``.
    """
    group_cols = [*by, "feature"]
    counts_df = (
        _stack_non_null_values(df, columns, keep=[*by, label])
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"), F.sum(label).alias("hits"))
    )
    # Gini gain equals 2 * left fraction * right fraction * (left mean - right mean)^2.
    gain_expr = (
        "2 * (n_left / n_in_all) * (n_right / n_in_all)"
        " * pow(hits_so_far / n_left - try_divide(hits_in_all - hits_so_far, n_right), 2)"
    )
    candidates_df = (
        running_totals(counts_df, group_cols, ["value"], ["n", "hits"])
        .selectExpr(
            "*",
            "value AS cutoff",
            "n_so_far AS n_left",
            "n_in_all - n_so_far AS n_right",
        )
        .filter("n_right > 0")
        .selectExpr(
            *map(quoted, group_cols),
            "cutoff",
            f"{gain_expr} AS gain",
            "n_left",
            "n_right",
        )
    )
    best_gain_df = candidates_df.groupBy(*group_cols).agg(
        F.max("gain").alias("best_gain")
    )
    return (
        join_lookup(candidates_df, best_gain_df, group_cols)
        .filter(F.col("gain") >= F.col("best_gain") - GAIN_TIE_TOLERANCE)
        .groupBy(*group_cols)
        .agg(
            F.min("cutoff").alias("cutoff"),
            *(
                F.min_by(name, "cutoff").alias(name)
                for name in ("gain", "n_left", "n_right")
            ),
        )
    )


def _stack_non_null_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    value_exprs = {column: quoted(column) for column in columns}
    return stack(df, value_exprs, "feature", "value", keep).filter("value IS NOT NULL")
