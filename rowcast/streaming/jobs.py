"""Streaming jobs, each with a query that replays the stored source table through it.

Queries write their output and checkpoint to ``output_dir``, which defaults to a new run directory
under the shared directory. No job uses a watermark, so late data is never dropped.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowcast.functions.columns import binarize, utc_day
from rowcast.models.grouped import fit_per_group
from rowcast.models.terms import INTERCEPT, LinearModels
from rowcast.models.trees import TreeModels
from rowcast.operators.correlation import pearson, aggregate_per_column
from rowcast.operators.reshape import stack, fill_missing_names
from rowcast.operators.validation import filter_valid_rows
from rowcast.plans.countries import with_country_group
from rowcast.plans.houses.screening import CANDIDATES
from rowcast.plans.linear_terms import read_linear_models
from rowcast.plans.subscribers import examples as subscribers
from rowcast.plans.subscribers.saved_models import get_latest_snapshots, with_risk
from rowcast.plans.trials import examples as trials
from rowcast.plans.trials.saved_models import read_tree_models
from rowcast.reports import create_local_df
from rowcast.sources.csv_lines import parse_by_position
from rowcast.sources.sinks import Screened, with_status
from rowcast.sources.tables import COLUMN_TYPES, read_table, table_schema
from rowcast.streaming.runner import StreamJob
from rowcast.streaming.tables import SnapshotTable, UpsertTable

# For about a dozen groups, each already partially aggregated to one row per input task.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "1"}
# For state that grows with the data and must be kept off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
IDS_PER_STATE_PARTITION = 50_000_000

TRIAL_FEED_COLUMNS = {
    column: data_type
    for column, data_type in COLUMN_TYPES[trials.TABLE].items()
    if column != "started_at"
}


class TrialIngest(StreamJob):
    """Appends raw trial lines to ``lines/status=accepted`` or ``lines/status=quarantined``.

    One file sink writes both, so each line is parsed once and lands exactly once.
    """

    table = "export_lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = (
            self._checked(stream_df).writeStream.format("parquet").partitionBy("status")
        )
        return sink.option("path", f"{self.folder}/lines")

    def result(self) -> DataFrame:
        return self._stored().accepted.drop("reason", "raw_text")

    def quarantine(self) -> DataFrame:
        return self._stored().quarantined.select(
            "file_id", "line_no", "reason", "raw_text"
        )

    def _checked(self, lines: DataFrame) -> DataFrame:
        parsed_df = parse_by_position(
            lines.filter("feed = 'trials'"), TRIAL_FEED_COLUMNS
        )
        columns = ["file_id", "line_no", "trial_id", *trials.FEATURES.columns, "label"]
        labelled_df = trials.with_group_and_label(parsed_df, _read_country_groups(self))
        return with_status(labelled_df.select(*columns, "reason", "raw_text"))

    def _stored(self) -> Screened:
        schema = self._checked(
            create_local_df(self.spark, [], table_schema(self.table))
        ).schema
        return Screened.by_status(
            self.spark.read.schema(schema).parquet(f"{self.folder}/lines")
        )


class LatestRisk(StreamJob):
    """Upserts each subscriber's latest risk of an inactive month, per model, into ``risk``."""

    table = subscribers.TABLE

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        models = read_linear_models(self.spark, self.data_dir, "inactivity")
        return stream_df.writeStream.foreachBatch(partial(self._upsert, models))

    def result(self) -> DataFrame:
        return self._risk.current()

    @cached_property
    def _risk(self) -> UpsertTable:
        keys = ["subscriber_id", "model_name"]
        return UpsertTable(
            self.spark, f"{self.folder}/risk", keys, subscribers.RECENCY_COLUMNS
        )

    def _upsert(self, models: LinearModels, batch_df: DataFrame, batch_id: int) -> None:
        is_active = f"({subscribers.IS_ACTIVE.condition}) IS TRUE"
        risk_scores = with_risk(get_latest_snapshots(batch_df), models).selectExpr(
            "subscriber_id",
            "model_name",
            "observation_id",
            "observation_date",
            f"{is_active} AS is_active",
            f"if({is_active} AND age IS NOT NULL, probability, NULL) AS probability",
        )
        self._risk.upsert(risk_scores, batch_id)


class DailyAccuracy(StreamJob):
    """Scores each trial once and maintains each model's accuracy per UTC day in ``daily``.

    Duplicates can arrive at any time, so the state holds every trial seen, with the timestamps of
    its first and last micro-batch. Unlike ``dropDuplicates``, this aggregation deduplicates before
    the shuffle, so heavily duplicated trials cannot cause skew.
    """

    table = trials.TABLE
    state_settings = ROCKSDB_STATE_SETTINGS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_rows(stream_df, trials.CHECKS).filter(
            "started_at IS NOT NULL"
        )
        labelled_df = trials.with_group_and_label(
            valid_df, _read_country_groups(self)
        ).select(
            "trial_id",
            utc_day("started_at").alias("start_day"),
            *trials.FEATURES.columns,
            "label",
        )
        update_totals = partial(self._add, read_tree_models(self.spark, self.data_dir))
        new_trials = (
            labelled_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*labelled_df.columns)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
        )
        return new_trials.writeStream.outputMode("update").foreachBatch(update_totals)

    def result(self) -> DataFrame:
        return self._daily.current().drop("n_right")

    def size_state(self, backlog: DataFrame) -> None:
        """Set the state partition count from the backlog size, as Spark cannot change it later."""
        n_cores = self.spark.sparkContext.defaultParallelism
        n_partitions = max(n_cores, backlog.count() // IDS_PER_STATE_PARTITION)
        self.state_settings = ROCKSDB_STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(n_partitions)
        }

    @cached_property
    def _daily(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/daily")

    def _add(self, models: TreeModels, new_trials: DataFrame, batch_id: int) -> None:
        """Add this batch's counts to the previous batch's totals, so retries are idempotent."""
        count_exprs = {
            "n_trials": "1L",
            "n_converted": "label",
            "n_predicted": "prediction",
            "n_right": "int(label = prediction)",
        }
        counts_df = (
            models.score(new_trials)
            .withColumn("prediction", binarize("probability", 0.5))
            .withColumns({name: F.expr(expr) for name, expr in count_exprs.items()})
            .select("model_name", "start_day", *count_exprs)
        )
        previous_totals = self._daily.read(before=batch_id)
        if previous_totals is not None:
            counts_df = counts_df.unionByName(previous_totals.drop("accuracy"))
        totals = counts_df.groupBy("model_name", "start_day").agg(
            *(F.sum(c).alias(c) for c in count_exprs)
        )
        self._daily.publish(
            totals.selectExpr("*", "n_right / n_trials AS accuracy"), batch_id
        )


class _RunningAggregate(StreamJob):
    """Maintains a low-cardinality aggregate in state and publishes it in full to ``current``."""

    state_settings = SMALL_STATE_SETTINGS

    def result(self) -> DataFrame:
        return self._output.current()

    @cached_property
    def _output(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/current")

    def _published(self, agg_df: DataFrame) -> DataStreamWriter:
        return agg_df.writeStream.outputMode("complete").foreachBatch(
            self._output.publish
        )


class HouseScreening(_RunningAggregate):
    """Maintains summary statistics and price correlations for price and its candidate features."""

    table = "house_sales"
    columns = ("price", *CANDIDATES)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        agg_exprs = {
            "n_values": "count(value)",
            "mean": "avg(value)",
            "stddev": "stddev_samp(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            "r_price": pearson("value", "target"),
        }
        return self._published(
            aggregate_per_column(stream_df, "price", self.columns, agg_exprs)
        )

    def result(self) -> DataFrame:
        return fill_missing_names(
            super().result(), "column_name", self.columns, ["n_values"]
        )


class UsageRefit(_RunningAggregate):
    """Maintains a least-squares usage model per country group, storing covariances as state."""

    table = subscribers.TABLE

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labelled_df = subscribers.with_usage_label(
            filter_valid_rows(stream_df, subscribers.CHECKS)
        )
        training_df = with_country_group(labelled_df, _read_country_groups(self))
        models = fit_per_group(
            training_df, ["country_group"], subscribers.NUMERIC_FEATURES, "label"
        )
        terms = {INTERCEPT: "intercept"}
        terms |= {
            name: f"weights[{index}]"
            for index, name in enumerate(subscribers.NUMERIC_FEATURES)
        }
        coefficients = stack(
            models, terms, "term", "coefficient", keep=["country_group", "n_rows"]
        )
        return self._published(
            coefficients.select("country_group", "term", "coefficient", "n_rows")
        )


def stream_trial_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay raw exports through ``TrialIngest`` and return accepted trials, typed and labelled."""
    return TrialIngest(spark, data_dir, output_dir).replay()


def stream_latest_risk_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ``LatestRisk`` and return each subscriber's current risk for each saved model."""
    return LatestRisk(spark, data_dir, output_dir).replay()


def stream_trial_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ``DailyAccuracy`` and return the daily accuracy of the saved trees and forests."""
    return DailyAccuracy(spark, data_dir, output_dir).replay()


def stream_house_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ``HouseScreening`` and return the house statistics and price correlations."""
    return HouseScreening(spark, data_dir, output_dir).replay()


def stream_usage_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ``UsageRefit`` and return the usage model coefficients for each country group."""
    return UsageRefit(spark, data_dir, output_dir).replay()


def _read_country_groups(job: StreamJob) -> DataFrame:
    return read_table(job.spark, job.data_dir, "country_groups")
