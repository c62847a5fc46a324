"""Read the table of saved linear and logistic models shared by the house and subscriber plans."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowcast.models.terms import LinearModels
from rowcast.sources.tables import read_table


def read_linear_models(spark: SparkSession, data_dir: str, task: str) -> LinearModels:
    """Load the saved models for a task: ``price``, ``usage`` or ``inactivity``."""
    return LinearModels(
        read_table(spark, data_dir, "linear_terms").filter(F.col("task") == task)
    )
