"""Read CSV files with a header row as job input."""

import os
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcast.functions.sqltext import quoted
from rowcast.reports import Report, log
from rowcast.session import new_run_folder, materialize_to_parquet
from rowcast.sources.tables import COLUMN_TYPES, read_table

Path = str | os.PathLike
Source = Path | Sequence[Path]

# Maps lowercase column names used in CSV exports to their canonical names.
COLUMN_ALIASES = {
    "gym_competitors": {"noofreps": "no_of_reps"},
    "house_sales": {
        "id": "sale_id",
        "date": "sale_date",
        "view": "view_rating",
        "condition": "condition_rating",
        "long": "lon",
    },
    "chapter_views": {"firstsub": "first_sub"},
}

# Integer columns that hold categorical codes rather than quantities, so fractions are invalid.
CODE_COLUMNS = frozenset(
    ["condition_rating", "grade", "zipcode", "rebill_period_in_months"]
)

_CSV_NAME = re.compile(r"\.csv(\.(gz|bz2|zst))?$", re.IGNORECASE)


class CsvInput(NamedTuple):
    """Typed ``rows`` and a per-column count of values nulled by a failed cast (``misfits``)."""

    rows: DataFrame
    misfits: Report


def read_csv(
    spark: SparkSession,
    paths: Source,
    schema: StructType | str | None = None,
    infer: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, directories or globs with headers into one DataFrame, keeping duplicates.

    Schema inference requires a full scan. To skip it, pass a ``schema``, or set ``infer=False`` to
    read every column as a string. A file with a mismatched header fails the read instead of
    misaligning columns. ``multi_line`` allows line breaks in quoted values, but each file is then
    read by a single task.
    """
    path_list = [paths] if isinstance(paths, Path) else paths
    return spark.read.csv(
        [os.fspath(path) for path in path_list],
        schema=schema,
        header=True,
        inferSchema=infer and schema is None,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
    )


def is_csv(source: Source) -> bool:
    return not isinstance(source, Path) or bool(_CSV_NAME.search(os.fspath(source)))


def read_input(
    spark: SparkSession, source: Source, table: str, **csv_options: bool
) -> DataFrame:
    """Read a job's input from a data directory, a ``.csv`` path, or a list of CSV paths.

    CSV columns are cast by ``load_csv``, and cast failures are logged as a warning.
    """
    if not is_csv(source):
        return read_table(spark, source, table)
    df, cast_failures = load_csv(spark, source, table, **csv_options)
    if any(n_values for _, n_values in cast_failures.rows):
        log.warning(
            "Some values of %s do not fit their column:\n%s", table, cast_failures
        )
    return df


def load_csv(
    spark: SparkSession,
    paths: Source,
    table: str,
    infer: bool = True,
    multi_line: bool = False,
) -> CsvInput:
    """Load CSV files with the column names and types of ``table``, adding a record ID if missing.

    Declared columns are cast per value, so a malformed value affects only its own row. Flags may
    be 0/1 or true/false, and an integer quantity is widened to double if any value requires it.
    Undeclared columns stay strings unless ``infer`` is set, which costs an extra scan. The result
    is materialized to Parquet to keep the IDs stable and avoid reparsing in later passes.
    """
    declared_types = COLUMN_TYPES[table]
    raw_df = read_csv(spark, paths, infer=False, multi_line=multi_line)
    names = _resolve_column_aliases(raw_df.columns, table)
    if infer and set(names) - set(declared_types):
        inferred_schema = read_csv(spark, paths, multi_line=multi_line).schema
        fields = zip(names, raw_df.schema, inferred_schema, strict=True)
        schema = StructType(
            [
                raw if name in declared_types else inferred
                for name, raw, inferred in fields
            ]
        )
        raw_df = read_csv(spark, paths, schema, multi_line=multi_line)

    declared_cols = [name for name in names if name in declared_types]
    quantity_cols = [
        name
        for name in declared_cols
        if declared_types[name] == "int" and name not in CODE_COLUMNS
    ]
    cast_types = declared_types | dict.fromkeys(quantity_cols, "double")
    casts = {name: _safe_cast_sql(name, cast_types[name]) for name in declared_cols}
    metric_exprs = ["count(*) AS n_rows"]
    metric_exprs += [
        f"count({name}) - count({expr}) AS {name}" for name, expr in casts.items()
    ]
    metric_exprs += [
        f"any(try_cast({casts[name]} AS int) IS DISTINCT FROM {casts[name]}) AS {name}_is_wide"
        for name in quantity_cols
    ]
    observation = Observation()
    df = raw_df.toDF(*names).observe(observation, *map(F.expr, metric_exprs))
    df = df.withColumns({name: F.expr(expr) for name, expr in casts.items()})
    if (id_col := next(iter(declared_types))) not in names:
        df = df.select(F.monotonically_increasing_id().alias(id_col), "*")
    df = materialize_to_parquet(df, new_run_folder(spark, table))
    metrics = observation.get

    int_casts = {
        name: F.col(name).cast("int")
        for name in quantity_cols
        if not metrics[f"{name}_is_wide"]
    }
    cast_failures = [(name, metrics[name]) for name in declared_cols]
    return CsvInput(
        df.withColumns(int_casts),
        Report("column_name string, n_values bigint", cast_failures),
    )


def _resolve_column_aliases(header: Sequence[str], table: str) -> list[str]:
    names = [column.lower() for column in header]
    aliases = COLUMN_ALIASES.get(table, {})
    return [
        name if aliases.get(name, name) in names else aliases[name] for name in names
    ]


def _safe_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column to ``data_type``, yielding null for invalid values."""
    col_ref = quoted(column)
    if data_type in ("int", "bigint"):
        fallback = f"regexp_replace({col_ref}, '[.]0*$', '')"
    elif data_type == "double":
        fallback = f"CASE lower({col_ref}) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END"
    else:
        fallback = "NULL"
    return f"coalesce(try_cast({col_ref} AS {data_type}), try_cast({fallback} AS {data_type}))"
