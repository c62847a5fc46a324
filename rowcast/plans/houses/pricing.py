"""Fit, tune and explain linear price models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite
from rowcast.models.fitted import Penalty
from rowcast.models.grouped import fit_per_group
from rowcast.models.least_squares import linear_trainer
from rowcast.models.stages import LeastSquares, MeanFiller
from rowcast.models.tuning import (
    fit_single_model,
    grid_search,
    penalty_grid,
    regression_report,
)
from rowcast.operators.split import TRAIN, TRAINING_PARTS, Split
from rowcast.operators.validation import (
    first_failure_reason,
    build_rejection_report,
    filter_valid_rows,
    get_rejection_reasons,
)
from rowcast.plans.houses.examples import (
    CHECKS,
    FEATURES,
    SPLIT,
    TABLE,
    with_label,
    read_examples,
)
from rowcast.reports import JobResult
from rowcast.sources.csv_files import Source, read_input
from rowcast.sources.tables import read_table

# Regularization strengths to search, each with ridge, elastic net and lasso penalties.
GRID = penalty_grid([0.01, 0.1, 0.5])
TUNING_SPLIT = Split("sale_id", holdout=0.2, validation=0.2, portable=False)

# Maps each feature of the per-zipcode models to the output column for its coefficient.
ZIPCODE_COEFFICIENT_COLUMNS = {
    "sqft_living": "per_sqft",
    "bedrooms": "per_bedroom",
    "bathrooms": "per_bathroom",
}
MIN_SALES_PER_ZIPCODE = 10


def fit_prices(
    sales: DataFrame, split: Split = TUNING_SPLIT, grid: Sequence[Penalty] = GRID
) -> JobResult:
    """Tune a regularized price model on the training split, then score train and holdout sales.

    Reports: ``left_out`` (rejected rows by reason), ``candidates``, ``best_settings``,
    ``coefficients`` and ``metrics`` per split. The reports share one scan; predictions need another.
    """
    labelled_df = with_label(sales)
    checks = (*CHECKS, split.has_key)
    split_df = labelled_df.withColumn(
        "part", first_failure_reason(checks, split.part())
    )
    trainer = linear_trainer(split_df, FEATURES, get_rejection_reasons(checks))
    search = grid_search(trainer, grid, "r2")
    predictions = search.model.score(filter_valid_rows(labelled_df, checks)).select(
        "sale_id",
        split.side().alias("split_name"),
        "label",
        "prediction",
        *search.settings(),
    )
    reports = {
        "left_out": build_rejection_report(checks, trainer.row_counts()),
        **search.reports(),
        "metrics": regression_report(trainer, search.model),
    }
    return JobResult(predictions, reports, search.model)


def house_price_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the price model on a data directory or CSV, log the reports and return predictions."""
    return fit_prices(read_input(spark, source, TABLE)).logged()


def house_best_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from the price model's grid search and their validation R2."""
    return fit_prices(read_table(spark, data_dir, TABLE)).report("best_settings")


def house_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout metrics for a lightly regularized ridge model."""
    examples = read_examples(spark, data_dir).withColumn("part", SPLIT.part())
    trainer = linear_trainer(examples, FEATURES)
    model = fit_single_model(trainer, TRAINING_PARTS, Penalty(reg_param=0.01))
    return regression_report(trainer, model).to_frame(spark)


def house_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on all valid sales and return its numeric and categorical coefficients."""
    examples = read_examples(spark, data_dir).withColumn("part", F.lit(TRAIN))
    model = fit_single_model(
        linear_trainer(examples, FEATURES), [TRAIN], Penalty(reg_param=0.1)
    )
    return model.coefficients().to_frame(spark)


def build_price_pipeline(reg_param: float = 0.1) -> Pipeline:
    """Build a ridge regression pipeline for raw sales, with mean imputation of numeric features."""
    ratio_expr = "try_divide(double(sqft_above), sqft_living) AS sqft_above_percentage"
    ridge = LeastSquares(
        inputCols=FEATURES.columns,
        categoricalCols=FEATURES.categorical,
        labelCol="price",
        regParam=reg_param,
    )
    ratio_transformer = SQLTransformer(
        statement=f"SELECT *, {ratio_expr} FROM __THIS__"
    )
    return Pipeline(
        stages=[ratio_transformer, MeanFiller(inputCols=FEATURES.numeric), ridge]
    )


def house_imputed_price_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price pipeline on training data and score all sales, even if incomplete or unpriced."""
    split_name = F.when(F.expr(all_finite("price")), SPLIT.side()).otherwise("unpriced")
    sales = read_table(spark, data_dir, TABLE).withColumn("split_name", split_name)
    pipeline_model = build_price_pipeline().fit(
        sales.filter(F.col("split_name") == TRAIN)
    )
    return pipeline_model.transform(sales).select(
        "sale_id", "split_name", "n_filled", "prediction"
    )


def house_models_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on living area and room counts for each zipcode."""
    sales = read_table(spark, data_dir, TABLE).filter("zipcode IS NOT NULL")
    models = fit_per_group(
        sales,
        ["zipcode"],
        list(ZIPCODE_COEFFICIENT_COLUMNS),
        "price",
        MIN_SALES_PER_ZIPCODE,
    )
    coefficient_exprs = [
        f"weights[{index}] AS {name}"
        for index, name in enumerate(ZIPCODE_COEFFICIENT_COLUMNS.values())
    ]
    return models.selectExpr(
        "zipcode", "n_rows", "intercept", *coefficient_exprs, "rmse", "r2"
    )
