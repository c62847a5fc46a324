"""Category codes, one-hot indicators and feature vectors.

Categories are compared as exact strings. Codes start at 0 in descending order of frequency, with
ties in code-point order. A column's last code is its baseline and has no indicator. Null and unseen
values also encode as all zeros, so new data can always be encoded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcast.functions.sqltext import array_of, literal, quoted
from rowcast.operators.bounded import collect_bounded, fetch_if_small
from rowcast.operators.lookup import translate, translate_with_entries
from rowcast.operators.ordering import running_totals
from rowcast.operators.reshape import stack
from rowcast.reports import create_local_df
from rowcast.session import checkpoint

MAX_LOCAL_CATEGORIES = 20_000
MAX_MODEL_CATEGORIES = 2_000_000


@dataclass(frozen=True)
class Features:
    """A model's input columns in vector order, and the subset that is categorical."""

    columns: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_cols := set(self.categorical) - set(self.columns):
            raise ValueError(
                f"Categorical columns {sorted(unknown_cols)} are not among the features."
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(
            column for column in self.columns if column not in self.categorical
        )


def code_column(column: str) -> str:
    return f"{column}_code"


def sort_by_frequency(counts: Mapping[str, float]) -> tuple[str, ...]:
    return tuple(sorted(counts, key=lambda category: (-counts[category], category)))


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, the value cast to a string."""
    category_exprs = {column: f"string({quoted(column)})" for column in columns}
    return stack(df, category_exprs, "column_name", "category", keep)


@dataclass(frozen=True)
class Codebook:
    """Learned codes: a ``table`` of ``column_name``, ``category``, ``code`` and ``n_rows``.

    ``sizes`` is the number of codes per column. ``held`` lists each column's categories in code
    order, if they are available on the driver. Unlike a ``StringIndexer``, a codebook can stay
    distributed, so it supports columns of any cardinality.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    held: Mapping[str, Sequence[str]] | None = None

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Count the categories of all ``columns`` in one scan and assign their codes."""
        if not columns:
            return cls.of(df.sparkSession, {})
        counts_df = (
            stack_categories(df, columns)
            .filter("category IS NOT NULL")
            .groupBy("column_name", "category")
            .agg(F.count("*").alias("n_rows"))
        )
        local_rows = fetch_if_small(counts_df, MAX_LOCAL_CATEGORIES)
        if local_rows is None:
            return cls._number_on_cluster(counts_df, columns)
        counts = {column: {} for column in columns}
        for column, category, n_rows in local_rows:
            counts[column][category] = n_rows
        categories = {column: sort_by_frequency(counts[column]) for column in columns}
        return cls.of(df.sparkSession, categories, counts)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        categories: Mapping[str, Sequence[str]],
        counts: Mapping[str, Mapping[str, int]] | None = None,
    ) -> "Codebook":
        """Build a codebook from categories that are already in code order, such as a model's."""
        rows = [
            (column, category, code, counts[column][category] if counts else None)
            for column, values in categories.items()
            for code, category in enumerate(values)
        ]
        schema = "column_name string, category string, code int, n_rows bigint"
        sizes = {column: len(values) for column, values in categories.items()}
        return cls(create_local_df(spark, rows, schema), sizes, categories)

    @classmethod
    def _number_on_cluster(
        cls, counts: DataFrame, columns: Sequence[str]
    ) -> "Codebook":
        order_by = [F.desc("n_rows"), "category"]
        ranked_df = running_totals(
            counts.withColumn("n", F.lit(1)), ["column_name"], order_by, ["n"]
        )
        codes_df = checkpoint(
            ranked_df.selectExpr(
                "column_name", "category", "int(n_so_far - 1) AS code", "n_rows"
            )
        )
        sizes = dict(codes_df.groupBy("column_name").count().collect())
        return cls(codes_df, {column: sizes.get(column, 0) for column in columns})

    def dictionary(self) -> DataFrame:
        """Return the code table, with ``is_baseline`` flagging each column's last code."""
        is_baseline = " OR ".join(
            f"(column_name = {literal(column)} AND code = {size - 1})"
            for column, size in self.sizes.items()
        )
        return self.table.selectExpr("*", f"{is_baseline} AS is_baseline")

    def categories(self) -> dict[str, tuple[str, ...]]:
        """Collect each column's categories in code order, for models that need them in memory."""
        categories = {column: [""] * size for column, size in self.sizes.items()}
        for row in collect_bounded(
            self.table, MAX_MODEL_CATEGORIES, "categories for one model"
        ):
            categories[row.column_name][row.code] = row.category
        return {column: tuple(values) for column, values in categories.items()}

    def encode(
        self, df: DataFrame, unseen: Literal["null", "error"] = "null"
    ) -> DataFrame:
        """Add ``<column>_code`` for each column. Null and unseen values give null or an error."""
        for column in self.sizes:
            code_col = code_column(column)
            if self.held is None:
                df = translate(
                    df,
                    column,
                    self._entries(column).select("category", "code"),
                    code_col,
                )
            else:
                codes = {
                    category: code for code, category in enumerate(self.held[column])
                }
                df = translate_with_entries(df, column, codes, code_col, "int")
            if unseen == "error":
                error_message = F.format_string("Unseen %s: %s", F.lit(column), column)
                df = df.withColumn(
                    code_col, F.coalesce(code_col, F.raise_error(error_message))
                )
        return df

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``column`` by mapping ``<column>_code`` back to its category string."""
        lookup_df = self._entries(column).selectExpr("string(code)", "category")
        return translate(df, code_column(column), lookup_df, column)

    def n_indicators(self, column: str) -> int:
        return max(self.sizes[column] - 1, 0)

    def _entries(self, column: str) -> DataFrame:
        return self.table.filter(f"column_name = {literal(column)}")


def sparse_vectors(df: DataFrame, features: Features, codebook: Codebook) -> DataFrame:
    """Add the code columns and a sparse feature vector.

    ``n_slots`` is its size, ``slots`` its non-zero indices (ascending), ``entries`` their values.
    """
    index_exprs, value_exprs, width = [], [], 0
    for column in features.columns:
        if column in features.categorical:
            code = quoted(code_column(column))
            size = codebook.n_indicators(column)
            index_exprs.append(f"if({code} < {size}, {width} + {code}, -1)")
            value_exprs.append(f"if({code} < {size}, 1D, 0D)")
            width += size
        else:
            index_exprs.append(f"if({quoted(column)} != 0, {width}, -1)")
            value_exprs.append(_required_number(column))
            width += 1
    return codebook.encode(df).selectExpr(
        "*",
        f"{width} AS n_slots",
        f"array_remove({array_of(index_exprs)}, -1) AS slots",
        f"array_remove({array_of(value_exprs)}, 0D) AS entries",
    )


def dense_vectors(df: DataFrame, features: Features, codebook: Codebook) -> DataFrame:
    """Add the code columns and ``features``, an array of numeric values and one-hot indicators."""
    array_exprs = []
    for column in features.columns:
        if column in features.categorical:
            code = quoted(code_column(column))
            size = codebook.n_indicators(column)
            one_hot_expr = f"array_insert(array_repeat(0D, {size - 1}), {code} + 1, 1D)"
            array_exprs.append(
                f"if({code} < {size}, {one_hot_expr}, array_repeat(0D, {size}))"
            )
        else:
            array_exprs.append(f"array({_required_number(column)})")
    return codebook.encode(df).selectExpr(
        "*", f"concat({', '.join(array_exprs)}) AS features"
    )


def assemble_feature_vectors(
    df: DataFrame, features: Features, sizes: Mapping[str, int], one_hot: bool = True
) -> DataFrame:
    """Add a ``features`` vector for any MLlib estimator. ``df`` must already have the code columns.

    If ``one_hot`` is false, each categorical column is a single nominal feature, as trees expect.
    """
    input_cols = []
    for column in features.columns:
        if column not in features.categorical:
            input_cols.append(column)
        elif sizes[column] > 1 or not one_hot:
            size = max(sizes[column], 1)
            input_col = f"_{column}_level"
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            filled_code = F.coalesce(code_column(column), F.lit(size - 1)).cast(
                "double"
            )
            df = df.select("*", filled_code.alias(input_col, metadata=metadata))
            if one_hot:
                encoder = OneHotEncoder(inputCol=input_col, outputCol=f"_{column}_hot")
                df = encoder.fit(df).transform(df).drop(input_col)
                input_col = f"_{column}_hot"
            input_cols.append(input_col)
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(df)
    return assembled_df.drop(
        *(name for name in input_cols if name not in features.columns)
    )


def count_unseen_by_period(
    df: DataFrame, period: str, columns: Sequence[str]
) -> DataFrame:
    """Per period and column, count nulls and categories not seen in any earlier period.

    Rows are first aggregated by category and period, so each window partition has at most one row
    per period.
    """
    first_period = F.min(period).over(Window.partitionBy("column_name", "category"))
    return (
        stack_categories(df, columns, keep=[period])
        .groupBy(period, "column_name", "category")
        .count()
        .withColumn(
            "is_new", F.col("category").isNotNull() & (F.col(period) == first_period)
        )
        .groupBy(period, "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(category IS NULL, count, 0)) AS n_nulls"),
            F.expr("sum(if(is_new, count, 0)) AS n_unseen_rows"),
            F.expr("count_if(is_new) AS n_unseen_values"),
        )
    )


def _required_number(column: str) -> str:
    error_message = literal(f"Cannot put a null {column} in a feature vector")
    return f"coalesce(double({quoted(column)}), raise_error({error_message}))"
