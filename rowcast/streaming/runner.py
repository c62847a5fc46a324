"""Run a streaming job on a landing directory, or replay a stored table through it."""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowcast.session import new_run_folder, settings
from rowcast.sources.storage import Storage
from rowcast.sources.tables import read_table, table_path, table_schema
from rowcast.streaming.tables import SnapshotTable

REPLAY_BATCHES = 3
# Cap the micro-batch size when processing a backlog to limit reprocessing after a failure.
MAX_FILES_PER_BATCH = 5_000

# Spark would otherwise skip any file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_CHECKPOINT = "checkpoint"
_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{},]")


class StreamJob(ABC):
    """Base class for jobs that update their output under ``folder`` from a stream of ``table`` rows.

    The checkpoint is also stored in ``folder``, so a new instance with the same path resumes where
    the last one stopped. ``folder`` defaults to a new run directory under the shared directory.
    Lookup tables and saved models are read from ``data_dir`` on each start.
    """

    table: ClassVar[str]
    # Settings that Spark pins in the checkpoint when the stream first starts.
    state_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.folder = folder or new_run_folder(spark, type(self).__name__)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/{_CHECKPOINT}"
        )
        with settings(self.spark, self.state_settings):
            return writer.trigger(**trigger).start()

    def arrivals(self, landing: str, **options: str | int) -> DataFrame:
        """Read the Parquet files in ``landing`` as a stream with the table's declared schema."""
        reader = self.spark.readStream.schema(table_schema(self.table))
        defaults = {
            "maxFileAge": _MAX_FILE_AGE,
            "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
        }
        return reader.options(**defaults | options).parquet(landing)

    def size_state(self, backlog: DataFrame) -> None:
        """Tune ``state_settings`` for the backlog. Override if state grows with the input."""

    def follow(self, landing: str, interval: str | None = None) -> StreamingQuery:
        """Start a query on existing and newly arriving files in ``landing``."""
        if not self._has_run():
            self.size_state(
                self.spark.read.schema(table_schema(self.table)).parquet(landing)
            )
        return self.start(self.arrivals(landing), interval)

    def catch_up(self, landing: str, **options: str | int) -> None:
        """Process the files in ``landing`` that the job has not seen yet, then stop."""
        self.start(self.arrivals(landing, **options)).awaitTermination()

    def replay(self, n_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from the entire source table in several micro-batches and return the result.

        The first run processes a single file so that a broken job fails fast. A second run resumes
        from its checkpoint and processes the remaining files.
        """
        landing, files = self._stored_files(n_batches)
        # The glob filter would also apply to a batch retried after a failure, so use it only when
        # there is no checkpoint yet.
        if not self._has_run():
            self.size_state(read_table(self.spark, self.data_dir, self.table))
            first_file_name = unquote(min(files).rsplit("/", 1)[-1])
            self.catch_up(
                landing, pathGlobFilter=_GLOB_SYNTAX.sub(r"\\\g<0>", first_file_name)
            )
        files_per_batch = math.ceil((len(files) - 1) / max(n_batches - 1, 1))
        self.catch_up(
            landing,
            maxFilesPerTrigger=min(max(files_per_batch, 1), MAX_FILES_PER_BATCH),
        )
        return self.result()

    def _stored_files(self, min_files: int) -> tuple[str, list[str]]:
        """Return the directory and files to replay, splitting the table if it has too few files.

        Splitting is needed because a micro-batch reads whole files. The checkpoint then tracks the
        split files rather than the originals, so later runs must reuse them.
        """
        source_df = read_table(self.spark, self.data_dir, self.table)
        split_table = SnapshotTable(self.spark, f"{self.folder}/pieces")
        if split_table.versions():
            if split_table.current().count() != source_df.count():
                raise RuntimeError(
                    f"{self.table} has changed; replay it into a new folder."
                )
        elif (
            len(files := source_df.inputFiles()) >= max(min_files, 2) or self._has_run()
        ):
            return table_path(self.data_dir, self.table), files
        else:
            rows_per_file = math.ceil(source_df.count() / min_files)
            split_table.publish(source_df, batch_id=0, maxRecordsPerFile=rows_per_file)
        landing = split_table.versions()[0].path
        return (
            landing,
            self.spark.read.schema(source_df.schema).parquet(landing).inputFiles(),
        )

    def _has_run(self) -> bool:
        return Storage(self.spark, self.folder).exists(_CHECKPOINT)
