"""Versioned Parquet tables that a ``foreachBatch`` sink can update safely.

Each write goes to its own directory and becomes visible only once its commit marker exists.
Readers therefore never see a partial batch, and a batch retried after a failure adds an identical
version instead of overwriting one.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowcast.operators.ordering import latest_per_key
from rowcast.sources.storage import Storage

FULL, CHANGES = "full", "changes"

# Retain superseded versions for this many more full snapshots, as readers may still be using them.
RETAINED_VERSIONS = 3

_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NAME = re.compile(rf"(\d+)-({FULL}|{CHANGES})-[0-9a-f]+")


class Version(NamedTuple):
    batch_id: int
    kind: str
    name: str
    path: str


class SnapshotTable:
    """A small table that each batch replaces with a full snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._storage = Storage(spark, folder)
        self._written: list[Version] = []

    def versions(self, before: int | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally only those prior to batch ``before``."""
        committed = []
        for name in self._storage.folders_with(_COMMIT_MARKER):
            if match := _FOLDER_NAME.fullmatch(name):
                committed.append(
                    Version(int(match[1]), match[2], name, f"{self._folder}/{name}")
                )
        return sorted(
            version
            for version in committed
            if before is None or version.batch_id < before
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, optionally prior to batch ``before``; return None if absent."""
        versions = self.versions(before)
        return self._spark.read.parquet(versions[-1].path) if versions else None

    def current(self) -> DataFrame:
        """Return the current rows, raising ``LookupError`` if no batch has been committed."""
        df = self.read()
        if df is None:
            raise LookupError(f"No batch has been written to {self._folder} yet.")
        return df

    def publish(self, df: DataFrame, batch_id: int, **write_options: str | int) -> None:
        """Commit ``df`` as the full snapshot for this batch."""
        self._commit(df, batch_id, FULL, **write_options)
        self._drop_superseded()

    def _commit(
        self, df: DataFrame, batch_id: int, kind: str, **options: str | int
    ) -> None:
        name = f"{batch_id:09d}-{kind}-{uuid.uuid4().hex}"
        version = Version(batch_id, kind, name, f"{self._folder}/{name}")
        df.write.options(**options).parquet(version.path)
        self._storage.touch(f"{name}/{_COMMIT_MARKER}")
        self._written.append(version)

    def _drop_superseded(self) -> None:
        """Delete expired versions, but only those written by this instance."""
        snapshot_batch_ids = sorted(
            {version.batch_id for version in self._written if version.kind == FULL}
        )
        if len(snapshot_batch_ids) > RETAINED_VERSIONS:
            while (
                self._written[0].batch_id < snapshot_batch_ids[-RETAINED_VERSIONS - 1]
            ):
                name = self._written.pop(0).name
                self._storage.remove(f"{name}/{_COMMIT_MARKER}")
                self._storage.remove(name)


class UpsertTable(SnapshotTable):
    """A large merge-on-read table that keeps the row with the highest ``version_cols`` per key.

    Each batch writes only its own rows, so write cost scales with the batch rather than the table.
    Reads merge these changes into the last full snapshot, and every ``merge_every`` batches they
    are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version_cols: Sequence[str],
        merge_every: int = 20,
    ):
        super().__init__(spark, folder)
        self._keys = keys
        self._version = version_cols
        self._merge_every = merge_every

    def read(self, before: int | None = None) -> DataFrame | None:
        paths = self._live_paths(before)
        return self._latest(self._spark.read.parquet(*paths)) if paths else None

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace existing rows that have an older version."""
        paths = self._live_paths(before=batch_id)
        if len(paths) < self._merge_every:
            self._commit(updates_df, batch_id, CHANGES)
        else:
            existing_df = updates_df.sparkSession.read.schema(
                updates_df.schema
            ).parquet(*paths)
            self.publish(self._latest(updates_df.unionByName(existing_df)), batch_id)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._version)

    def _live_paths(self, before: int | None) -> list[str]:
        """Return the paths of the last full snapshot and the changes committed since."""
        versions = self.versions(before)
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.kind == FULL
        ]
        return [
            version.path for version in versions[max(snapshot_indices, default=0) :]
        ]
