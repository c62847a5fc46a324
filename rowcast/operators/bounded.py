"""Size checks to run before collecting data to the driver or broadcasting it to executors."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from rowcast.functions.sqltext import quoted
from rowcast.session import checkpoint

MAX_FETCH_BYTES = 128 * 2**20


class MeasuredCheckpoint(NamedTuple):
    table: DataFrame
    n_rows: int
    n_bytes: int


def fetch_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Return all rows of ``df``, or None if it exceeds ``max_rows`` or ``MAX_FETCH_BYTES``.

    Rows larger than the per-row byte budget are collected only after checking the total size.
    """
    row_size = _row_bytes(df)
    capped_df = df.selectExpr(
        f"if({row_size} <= {MAX_FETCH_BYTES // (max_rows + 1)}, struct(*), NULL)"
    )
    rows = [row for (row,) in capped_df.take(max_rows + 1)]
    if len(rows) <= max_rows and None in rows:
        if df.selectExpr(f"sum({row_size})").first()[0] > MAX_FETCH_BYTES:
            return None
        rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def fetch_table_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Arrow variant of ``fetch_if_small`` for results that are too expensive to compute twice."""
    row_size = F.expr(_row_bytes(df))
    # The limit moves all rows into a single task, where they share one window partition.
    within_limit = (
        F.sum(row_size).over(Window.partitionBy(row_size > 0)) <= MAX_FETCH_BYTES
    )
    exprs = (
        f"if(_fits, {column}, NULL) AS {column}" for column in map(quoted, df.columns)
    )
    table = (
        df.limit(max_rows + 1)
        .withColumn("_fits", within_limit)
        .selectExpr("_fits", *exprs)
        .toArrow()
    )
    if len(table) > max_rows or table["_fits"].combine_chunks().false_count:
        return None
    return table.drop_columns("_fits")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Return all rows of ``df``, raising ValueError rather than truncating if it is too large.

    ``description`` identifies the rows in the error message.
    """
    rows = fetch_if_small(df, max_rows)
    if rows is None:
        raise ValueError(
            f"There are more than {max_rows:,} {description}, or {MAX_FETCH_BYTES:,} bytes."
        )
    return rows


def checkpoint_and_measure(df: DataFrame) -> MeasuredCheckpoint:
    """Checkpoint ``df`` and measure its row count and approximate byte size in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS n_rows"),
            F.expr(f"sum({_row_bytes(df)}) AS n_bytes"),
        )
    )
    metrics = observation.get
    return MeasuredCheckpoint(
        checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0
    )


def _row_bytes(df: DataFrame) -> str:
    return " + ".join(
        _value_bytes(quoted(field.name), field.dataType) for field in df.schema
    )


def _value_bytes(expr: str, kind: DataType) -> str:
    if isinstance(kind, NumericType):
        return "8L"
    if isinstance(kind, StructType):
        sizes = (
            _value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join(["8L", *sizes])
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"8L + 8L * coalesce(array_size({expr}), 0)"
    return f"8L + coalesce(octet_length(string({expr})), 0)"
