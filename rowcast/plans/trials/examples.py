"""Build labelled examples from free trials for the conversion models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.columns import label_at_least
from rowcast.functions.sqltext import all_finite
from rowcast.operators.encoding import Codebook, Features, code_column
from rowcast.operators.split import split_without_key
from rowcast.operators.validation import Check, filter_valid_rows
from rowcast.plans.countries import with_country_group
from rowcast.sources.tables import read_table

TABLE = "free_trials"
NUMERIC_FEATURES = ("rebill_period", "chapter_access_count", "seconds_watched")
FEATURES = Features(
    ("country_group", *NUMERIC_FEATURES), categorical=("country_group",)
)
CHECKS = (Check("no_feature", all_finite(*NUMERIC_FEATURES)),)


def with_group_and_label(
    trials: DataFrame, country_groups: DataFrame | None = None
) -> DataFrame:
    """Add ``country_group`` and ``label`` (1 if at least one payment was made, else 0)."""
    enriched = with_country_group(trials, country_groups)
    return enriched.withColumn("label", label_at_least("payments_made", 1))


def read_labelled_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trials and add their country group and label."""
    groups = read_table(spark, data_dir, "country_groups")
    return with_group_and_label(read_table(spark, data_dir, TABLE), groups)


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled trials, dropping rows with missing features."""
    return filter_valid_rows(read_labelled_trials(spark, data_dir), CHECKS)


def trial_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trial's features and label, including trials with missing features."""
    return read_labelled_trials(spark, data_dir).select(
        "trial_id", *FEATURES.columns, "label"
    )


def trial_keyless_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled trials 90/10 without a key, assigning duplicate rows independently.

    The splits are written to the ``split_name=train`` and ``split_name=holdout`` partitions under
    ``output_dir``, which defaults to a new subfolder of the shared folder.
    """
    keyless_df = read_labelled_trials(spark, data_dir).select(
        *FEATURES.columns, "label"
    )
    return split_without_key(keyless_df, holdout=0.1, folder=output_dir)


def trial_country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trial's country group, count the rows per code, and decode the codes."""
    trials = read_labelled_trials(spark, data_dir)
    code = code_column("country_group")
    codebook = Codebook.learn(trials, ["country_group"])
    code_counts = (
        codebook.encode(trials).groupBy(code).agg(F.count("*").alias("n_rows"))
    )
    decoded = codebook.decode(code_counts, "country_group")
    return decoded.selectExpr(f"{code} AS code", "country_group", "n_rows")
