"""DuckDB SQL fragments shared by the per-dataset ``sql`` modules."""

from collections.abc import Iterable, Sequence


def is_finite(*columns: str) -> str:
    return " AND ".join(f"isfinite({column}::DOUBLE)" for column in columns)


def finite_or(column: str, fallback: str) -> str:
    return f"CASE WHEN {is_finite(column)} THEN {column}::DOUBLE ELSE {fallback} END"


def bucket(key: str, seed: int) -> str:
    return f"(('0x' || left(md5('{seed}:' || {key}), 8))::BIGINT % 10000)::INT"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either input is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def r2(prediction: str, label: str) -> str:
    mse = f"avg(({prediction} - {label}) ^ 2)"
    return (
        f"CASE WHEN count(DISTINCT {label}) > 1 THEN 1 - {mse} / var_pop({label}) END"
    )


def share(condition: str, population_filter: str) -> str:
    return f"count(*) FILTER (({condition}) AND {population_filter}) / nullif(count(*) FILTER ({population_filter}), 0)"


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def category_codes(table: str, columns: Sequence[str]) -> str:
    """Build a query for each category's code and row count, and its column's cardinality."""
    return union_all(
        f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS category,
            (row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1)::INT AS code,
            count(*) AS n_rows, count(*) OVER () AS n_codes
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
        for column in columns
    )


def linear_scores(
    table: str,
    task: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> str:
    """Build the ``models`` and ``scored`` CTEs; ``scored`` has a linear score per row and model."""
    when_clauses = [
        f"WHEN '{column}' THEN {column}::DOUBLE" for column in numeric_columns
    ] + [
        f"WHEN '{column}' THEN (category IS NOT DISTINCT FROM {column}::VARCHAR)::INT"
        for column in categorical_columns
    ]
    return f"""
    models AS (SELECT DISTINCT model_name FROM linear_terms WHERE task = '{task}'),
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no, '{task}' task FROM {table}),
    sums AS (
        SELECT row_no, model_name, sum(weight * CASE feature {" ".join(when_clauses)} ELSE 1 END) score
        FROM numbered JOIN linear_terms USING (task) GROUP BY ALL
    ),
    scored AS (SELECT * FROM numbered JOIN sums USING (row_no))"""
