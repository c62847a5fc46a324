"""Unpivot columns into rows, so that a single scan and aggregation covers all of them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted
from rowcast.reports import create_local_df


def stack(
    df: DataFrame,
    expressions: Mapping[str, str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row of ``df`` into one row per SQL expression, without a shuffle.

    Returns the ``keep`` columns, the expression's key in ``name_col`` and its result in
    ``value_col``.
    """
    id_cols = [quoted(column) for column in keep]
    if not expressions:
        null_exprs = [
            f"string(NULL) AS {quoted(name_col)}",
            f"double(NULL) AS {quoted(value_col)}",
        ]
        return df.selectExpr(*id_cols, *null_exprs).filter("false")
    values = [F.expr(expression).alias(key) for key, expression in expressions.items()]
    return df.unpivot(id_cols, values, name_col, value_col)


def fill_missing_names(
    df: DataFrame, name_col: str, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Ensure an aggregate of unpivoted rows has a row per name, filling missing counts with 0."""
    names_df = create_local_df(
        df.sparkSession, [(key,) for key in names], f"{name_col} string"
    )
    return names_df.join(df, name_col, "left").fillna(0, list(count_cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
