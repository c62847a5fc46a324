"""Profile the free-trial data before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models.tree_training import N_BINS
from rowcast.operators.cutoffs import best_cutoffs
from rowcast.operators.profile import approx_quantiles
from rowcast.plans.trials.examples import NUMERIC_FEATURES, TABLE, read_labelled_trials
from rowcast.sources.tables import read_table

EDGE_RANK_TOLERANCE = 0.002


def trial_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline conversion rates and watch time by country group and billing period."""
    return (
        read_labelled_trials(spark, data_dir)
        .groupBy("country_group", "rebill_period")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("n_converted"),
            F.sum("seconds_watched").alias("seconds"),
        )
        .selectExpr(
            "country_group",
            "coalesce(string(rebill_period), 'missing') AS billing_period",
            "n_rows",
            "n_converted",
            "n_converted / n_rows AS conversion_rate",
            "coalesce(seconds, 0) AS total_seconds",
        )
    )


def trial_best_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold that best predicts conversion per country group and feature."""
    return best_cutoffs(
        read_labelled_trials(spark, data_dir),
        NUMERIC_FEATURES,
        "label",
        by=["country_group"],
    )


def approx_trial_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges of 32 equal-frequency bins per feature.

    Duplicate edges show where a tree cannot split.
    """
    values = read_table(spark, data_dir, TABLE).unpivot(
        [], list(NUMERIC_FEATURES), "feature", "value"
    )
    probabilities = [edge_no / N_BINS for edge_no in range(1, N_BINS)]
    edges = approx_quantiles(
        values, "value", probabilities, EDGE_RANK_TOLERANCE, by=["feature"]
    )
    return edges.selectExpr(
        "feature", "position + 1 AS edge_no", "quantile AS edge", "n_values"
    )
