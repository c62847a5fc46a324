"""Column profiles. Each scans every column once and returns a row per column or quantile."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from rowcast.functions.sqltext import all_finite, array_of, finite_or, literal, quoted
from rowcast.operators.reshape import union_all

# 2^14 hashes per sketch give a standard error of 0.8%, and exact counts below that cardinality.
SKETCH_SIZE_LOG2 = 14
SKETCH_MERGERS = 512

# Maximum number of columns whose aggregates Spark's code generation compiles into a single loop.
_COLUMNS_PER_LOOP = 10

_FLOATING = (FloatType, DoubleType)


def schema_report(df: DataFrame) -> DataFrame:
    """Report each column's position, type, and counts of rows, nulls and NaN or infinite values."""
    aggs_by_column = {}
    for position, field in enumerate(df.schema, start=1):
        column = quoted(field.name)
        n_not_finite = f"count({column}) - count_if({all_finite(field.name)})"
        aggs_by_column[field.name] = {
            "column_no": str(position),
            "data_type": literal(field.dataType.simpleString()),
            "n_rows": "count(*)",
            "n_nulls": f"count(*) - count({column})",
            "n_not_finite": (
                n_not_finite if isinstance(field.dataType, _FLOATING) else "0L"
            ),
        }
    return _aggregate_per_column(df, aggs_by_column)


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per numeric or string column.

    Null, NaN and infinite values are skipped. For string columns, the mean and standard deviation
    use only plain decimal numbers. Min and max are compared in the column's type and returned as
    strings.

    Numeric columns are aggregated in small batches, separately from strings. A columnar table is
    still read only once, and this is several times faster than one aggregation over all columns.
    """
    numeric_aggs, string_aggs = {}, {}
    for field in df.schema:
        value = number = quoted(field.name)
        if isinstance(field.dataType, StringType):
            # Numeric strings sort before ':', and that comparison is much cheaper than the regex.
            is_number = (
                rf"{value} < ':' AND {value} RLIKE r'\A-?[0-9]+(?:[.][0-9]+)?\z'"
            )
            number = f"if({is_number}, try_cast({value} AS double), NULL)"
        elif isinstance(field.dataType, _FLOATING):
            value = number = finite_or(field.name)
        elif not isinstance(field.dataType, NumericType):
            continue
        aggs_by_column = (
            string_aggs if isinstance(field.dataType, StringType) else numeric_aggs
        )
        aggs_by_column[field.name] = {
            "n_values": f"count({value})",
            "mean": f"avg(double({number}))",
            "stddev": f"stddev_samp(double({number}))",
            "min_text": f"string(min({value}))",
            "max_text": f"string(max({value}))",
        }
    numeric_items = list(numeric_aggs.items())
    starts = range(0, len(numeric_items), _COLUMNS_PER_LOOP)
    batches = [
        string_aggs,
        *(dict(numeric_items[start : start + _COLUMNS_PER_LOOP]) for start in starts),
    ]
    return union_all(
        _aggregate_per_column(df, aggs_by_column)
        for aggs_by_column in batches
        if aggs_by_column
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count.

    A theta sketch keeps the smallest hashes, so its estimate depends only on the set of values,
    whereas ``hll_sketch_agg`` also varies with row order and partitioning. Sketches are merged in
    two stages, because those from a million input tasks would be too large for a single task.
    """
    partial_aggs, final_aggs = [], {}
    for index, name in enumerate(df.columns):
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        partial_aggs.append(f"count({quoted(name)}) AS count{index}")
        partial_aggs.append(
            f"theta_sketch_agg({hash_expr}, {SKETCH_SIZE_LOG2}) AS sketch{index}"
        )
        merged_sketch = f"theta_union_agg(merged.sketch{index}, {SKETCH_SIZE_LOG2})"
        final_aggs[name] = {
            "n_values": f"coalesce(sum(merged.count{index}), 0)",
            "n_distinct": f"theta_sketch_estimate({merged_sketch})",
        }
    merge_group = F.spark_partition_id() % SKETCH_MERGERS
    partial_df = df.groupBy(merge_group).agg(
        F.expr(f"struct({', '.join(partial_aggs)}) AS merged")
    )
    return _aggregate_per_column(partial_df, final_aggs)


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles per group with a mergeable sketch.

    Returns ``by``, ``n_values``, ``position`` (an index into ``probabilities``) and ``quantile``,
    which is always an observed value. Groups with no non-null values are omitted.

    To avoid merging all sketches in one task, a bounded number of merge groups each reduce theirs
    to evenly spaced quantiles, and the result is a weighted quantile of those points. The sketches
    account for a quarter of the rank error budget, and the grid spacing for half.
    """
    n_points = math.ceil(2 / rank_error)
    grid = array_of(literal(step / n_points) for step in range(1, n_points + 1))
    sketch = F.percentile_approx(column, F.expr(grid), 2 * n_points)
    group_window = Window.partitionBy(*by)
    quantile_exprs = (
        f"min(if(so_far >= {literal(p)} * in_all, point, NULL))" for p in probabilities
    )
    return (
        df.groupBy(*by, F.spark_partition_id() % SKETCH_MERGERS)
        .agg(F.count(column).alias("n"), sketch.alias("points"))
        .select(*by, "n", F.explode("points").alias("point"))
        .withColumn("so_far", F.sum("n").over(group_window.orderBy("point")))
        .withColumn("in_all", F.sum("n").over(group_window))
        .groupBy(*by, F.expr(f"in_all DIV {n_points} AS n_values"))
        .agg(F.expr(f"{array_of(quantile_exprs)} AS quantiles"))
        .select(
            *by, "n_values", F.posexplode("quantiles").alias("position", "quantile")
        )
    )


def compute_finite_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values: 0 if there are none, exact if constant."""
    values = map(finite_or, columns)
    means = (
        f"coalesce(least(greatest(avg({x}), min({x})), max({x})), 0D)" for x in values
    )
    return dict(zip(columns, df.agg(F.expr(array_of(means))).first()[0], strict=True))


def _aggregate_per_column(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute the named SQL aggregates in a single pass and return one row per column."""
    structs = []
    for column, aggregates in aggs_by_column.items():
        fields_sql = ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
        )
        structs.append(f"struct({literal(column)} AS column_name, {fields_sql})")
    return df.selectExpr(f"{array_of(structs)} AS figures").selectExpr(
        "inline_outer(figures)"
    )
