"""Screen house features for correlation with price and for multicollinearity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rowcast.functions.sqltext import is_in, quoted
from rowcast.models.inference import significance_report
from rowcast.operators.correlation import (
    correlation_matrix,
    indicator_correlations,
    target_correlations,
)
from rowcast.operators.profile import describe
from rowcast.operators.reshape import stack
from rowcast.operators.selection import forward_selection, screen_features
from rowcast.plans.houses.examples import CATEGORICAL_FEATURES, TABLE
from rowcast.reports import JobResult
from rowcast.sources.csv_files import Source, read_input
from rowcast.sources.tables import COLUMN_TYPES, read_table

IDENTIFIERS = ("sale_id", "house_id")
# Columns, mostly codes and ratings, for which linear correlation with price is uninformative.
EXCLUDED_FROM_SCREENING = (
    *IDENTIFIERS,
    "sale_date",
    "waterfront",
    "view_rating",
    "condition_rating",
    "grade",
    "yr_renovated",
    "zipcode",
    "lat",
)
# Screened against price, but left off the shortlist as weakly correlated or collinear.
EXCLUDED_FROM_SHORTLIST = ("sqft_lot", "yr_built", "sqft_living15", "sqft_lot15")
CANDIDATES = tuple(
    name
    for name in COLUMN_TYPES[TABLE]
    if name not in ("price", *EXCLUDED_FROM_SCREENING)
)


def screen_sales(
    sales: DataFrame,
    not_screened: Sequence[str] = EXCLUDED_FROM_SCREENING,
    not_shortlisted: Sequence[str] = EXCLUDED_FROM_SHORTLIST,
) -> JobResult:
    """Compute summary statistics, price correlations and pairwise correlations for the shortlist.

    All numeric columns are screened and shortlisted unless excluded; unknown names are ignored.
    The ``report`` column identifies each section: ``summary``, ``price`` or ``pair``.
    """
    screened_columns = _numeric_columns(sales.drop(*not_screened))
    shortlist = [column for column in screened_columns if column not in not_shortlisted]
    is_shortlisted_pair = " AND ".join(
        is_in(pair_column, shortlist) for pair_column in ("column_a", "column_b")
    )
    report_names_expr = f"array(if(column_b = 'price', 'price', NULL), if({is_shortlisted_pair}, 'pair', NULL))"
    correlations = correlation_matrix(sales, screened_columns).selectExpr(
        f"explode(array_compact({report_names_expr})) AS report",
        "column_a AS column_name",
        "column_b AS item",
        "r AS figure",
    )
    return JobResult(
        _summary(sales).unionByName(correlations, allowMissingColumns=True), {}
    )


def _summary(sales: DataFrame) -> DataFrame:
    """Return one row per column and statistic. Non-numeric columns get only count and string min/max."""
    numeric_columns = _numeric_columns(sales)
    non_numeric_columns = [
        column for column in sales.columns if column not in numeric_columns
    ]
    cast_df = sales.withColumns(
        {column: F.expr(f"string({quoted(column)})") for column in non_numeric_columns}
    )
    is_numeric = is_in("column_name", numeric_columns)

    def build_statistic_expr(numeric_expr: str, text_expr: str = "string(NULL)") -> str:
        return (
            f"struct(if({is_numeric}, {numeric_expr}, NULL) AS figure, "
            f"if({is_numeric}, NULL, {text_expr}) AS text_figure)"
        )

    statistic_exprs = {
        "count": "struct(double(n_values) AS figure, string(NULL) AS text_figure)",
        "mean": build_statistic_expr("mean"),
        "stddev": build_statistic_expr("stddev"),
        "min": build_statistic_expr("try_cast(min_text AS double)", "min_text"),
        "max": build_statistic_expr("try_cast(max_text AS double)", "max_text"),
    }
    statistics = stack(
        describe(cast_df), statistic_exprs, "item", "value", keep=["column_name"]
    )
    return statistics.selectExpr(
        "'summary' AS report", "column_name", "item", "value.*"
    )


def house_feature_screening(spark: SparkSession, source: Source) -> DataFrame:
    """Compute column statistics and correlations for the sales in a data directory or CSV."""
    return screen_sales(read_input(spark, source, TABLE)).table


def house_pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of numeric non-ID columns, with pairwise deletion of missing values."""
    sales = read_table(spark, data_dir, TABLE).drop(*IDENTIFIERS)
    return correlation_matrix(sales, _numeric_columns(sales), missing="pairwise")


def house_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and indicator correlation with price per condition, grade and zipcode."""
    correlations = indicator_correlations(
        read_table(spark, data_dir, TABLE), "price", CATEGORICAL_FEATURES
    )
    return correlations.withColumnRenamed("mean", "mean_price")


def house_correlations_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each candidate feature with price per zipcode, treating missing values as 0."""
    sales = read_table(spark, data_dir, TABLE).filter("zipcode IS NOT NULL")
    correlations = target_correlations(sales, "price", CANDIDATES, by=["zipcode"])
    return correlations.selectExpr("zipcode", "column_name", "n_rows", "r_zero AS r")


def house_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate feature as selected, weakly correlated or collinear with a stronger one."""
    decisions = screen_features(read_table(spark, data_dir, TABLE), "price", CANDIDATES)
    return decisions.withColumnRenamed("r", "r_price")


def house_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features that forward selection adds to a linear price model, in order."""
    sales = read_table(spark, data_dir, TABLE)
    candidates = _numeric_columns(sales.drop(*IDENTIFIERS, "price", "zipcode"))
    return forward_selection(sales, "price", candidates)


def house_coefficient_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's coefficient significance and collinearity in a multiple regression."""
    return significance_report(
        read_table(spark, data_dir, TABLE), "price", CANDIDATES
    ).to_frame(spark)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
