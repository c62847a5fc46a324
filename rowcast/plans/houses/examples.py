"""Prepare labelled, split and encoded house sales examples for the price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.columns import ratio
from rowcast.functions.sqltext import all_finite
from rowcast.operators.encoding import Codebook, Features, sparse_vectors
from rowcast.operators.split import TRAIN, Split
from rowcast.operators.validation import Check, filter_valid_rows
from rowcast.session import new_run_folder
from rowcast.sources.sinks import write_partitioned
from rowcast.sources.tables import read_table

TABLE = "house_sales"
CATEGORICAL_FEATURES = ("condition_rating", "grade", "zipcode")
FEATURES = Features(
    (
        "bedrooms",
        "bathrooms",
        "sqft_living",
        "sqft_above_percentage",
        "floors",
        *CATEGORICAL_FEATURES,
        "waterfront",
    ),
    categorical=CATEGORICAL_FEATURES,
)
FEATURE_CHECKS = (
    Check(
        "no_feature",
        all_finite(
            "bedrooms", "bathrooms", "sqft_living", "sqft_above", "floors", "waterfront"
        ),
    ),
    Check("zero_divisor", "sqft_living != 0"),
)
CHECKS = (Check("no_label", all_finite("price")), *FEATURE_CHECKS)
SPLIT = Split("sale_id", holdout=0.2)


def with_above_ground_ratio(sales: DataFrame) -> DataFrame:
    """Add the fraction of the living area that is above ground."""
    return sales.withColumn("sqft_above_percentage", ratio("sqft_above", "sqft_living"))


def with_label(sales: DataFrame) -> DataFrame:
    """Add the above-ground ratio feature and a ``label`` column containing the price."""
    return with_above_ground_ratio(sales).withColumn("label", F.col("price"))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the sales that have a valid price and valid numeric features."""
    return with_label(filter_valid_rows(read_table(spark, data_dir, TABLE), CHECKS))


def house_ratio_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature columns for all sales, including those with missing values."""
    sales = with_label(read_table(spark, data_dir, TABLE))
    return sales.select("sale_id", "label", *FEATURES.columns)


def house_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sales 80/20 and return each row's bucket and split name.

    Full rows are written to the ``split_name=train`` and ``split_name=holdout`` partitions under
    ``output_dir``, which defaults to a new run folder in the shared directory.
    """
    sales = (
        read_table(spark, data_dir, TABLE)
        .withColumn("bucket", SPLIT.bucket())
        .withColumn("split_name", SPLIT.side(F.col("bucket")))
    )
    written_df = write_partitioned(
        sales, "split_name", output_dir or new_run_folder(spark, "house-split")
    )
    return written_df.select("sale_id", "bucket", "split_name")


def house_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, row count and baseline flag for each condition, grade and zipcode."""
    return Codebook.learn(
        read_table(spark, data_dir, TABLE), CATEGORICAL_FEATURES
    ).dictionary()


def house_frozen_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse feature vectors for both splits, fitting the encoding on training data only."""
    examples = read_examples(spark, data_dir).withColumn("split_name", SPLIT.side())
    codebook = Codebook.learn(
        examples.filter(F.col("split_name") == TRAIN), CATEGORICAL_FEATURES
    )
    vectors = sparse_vectors(examples, FEATURES, codebook)
    return vectors.select("sale_id", "split_name", "n_slots", "slots", "entries")
