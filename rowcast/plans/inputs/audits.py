"""Profile and validate the model input tables before training."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.operators.profile import approx_distinct_counts, schema_report
from rowcast.operators.reshape import union_all
from rowcast.operators.validation import first_failure_reason
from rowcast.plans.countries import with_country_group
from rowcast.plans.gym import repetitions as gym
from rowcast.plans.houses import examples as houses
from rowcast.plans.subscribers import examples as subscribers
from rowcast.plans.trials import examples as trials
from rowcast.session import new_run_folder, settings, run_concurrently
from rowcast.sources.sinks import OK, WRITE_SETTINGS, with_status, write_partitioned
from rowcast.sources.tables import read_table, read_table_with_file_schema

CHECKS_BY_TABLE = {
    dataset.TABLE: dataset.CHECKS for dataset in (gym, houses, subscribers, trials)
}


def table_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input column's stored type and its row, null and non-finite counts."""
    return _audit_tables(
        spark,
        CHECKS_BY_TABLE,
        lambda table: schema_report(
            read_table_with_file_schema(spark, data_dir, table)
        ),
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's cardinality to distinguish IDs and constants from categoricals."""
    return _audit_tables(
        spark,
        CHECKS_BY_TABLE,
        lambda table: approx_distinct_counts(read_table(spark, data_dir, table)),
    )


def model_input_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the model inputs, quarantine invalid rows and return row counts by reason.

    Rows are written unchanged, with their ``reason``, to the ``<table>/status=accepted`` and
    ``<table>/status=quarantined`` partitions under ``output_dir``, which defaults to a new run
    folder in the shared directory.
    """
    output_root = output_dir or new_run_folder(spark, "validated-inputs")

    def validate(table: str) -> DataFrame:
        reason = first_failure_reason(CHECKS_BY_TABLE[table], F.lit(OK))
        checked_df = read_table(spark, data_dir, table).withColumn("reason", reason)
        written_df = write_partitioned(
            with_status(checked_df), "status", f"{output_root}/{table}"
        )
        return written_df.groupBy("reason").agg(F.count("*").alias("n_rows"))

    with settings(spark, WRITE_SETTINGS):
        return _audit_tables(spark, CHECKS_BY_TABLE, validate)


def country_grouping_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function ``group_country`` and count rows and distinct values per group."""
    country_counts = _audit_tables(
        spark,
        [trials.TABLE, subscribers.TABLE],
        lambda table: read_table(spark, data_dir, table).groupBy("country").count(),
    )
    return (
        with_country_group(country_counts)
        .groupBy("table_name", "country_group")
        .agg(F.sum("count").alias("n_rows"), F.count("country").alias("n_spellings"))
    )


def _audit_tables(
    spark: SparkSession, tables: Iterable[str], audit: Callable[[str], DataFrame]
) -> DataFrame:
    def audit_table(table: str) -> DataFrame:
        return audit(table).select(F.lit(table).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, [partial(audit_table, table) for table in tables])
    )
