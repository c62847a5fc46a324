"""Session helpers: the shared folder, reliable checkpoints and scoped settings."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowcast.sources.storage import Storage

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stack of (shared folder, subfolder name) pairs for the active scratch spaces, outermost first.
_temp_folders: list[tuple[str, str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    It must be configured except in local mode, where it defaults to a temporary folder.
    """
    if _temp_folders:
        return _temp_folders[0][0]
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="rowcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder for one run's output."""
    parent = "/".join(_temp_folders[-1]) if _temp_folders else get_shared_folder(spark)
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints, materialized tables and default outputs to a folder deleted on exit.

    Lazy results may read from that folder, so write them out inside the ``with`` block. The
    redirect applies to all threads in the session, so they must also finish before the block exits.
    """
    shared_folder = get_shared_folder(spark)
    name = f"scratch-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    # Spark stores checkpoints in a subfolder of the configured path, so restore the parent.
    previous_dir = sc.getCheckpointDir().rsplit("/", 1)[0]
    sc.setCheckpointDir(f"{shared_folder}/{name}")
    _temp_folders.append((shared_folder, name))
    try:
        yield
    finally:
        _temp_folders.pop()
        sc.setCheckpointDir(previous_dir)
        Storage(spark, shared_folder).remove(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back.

    For large tables this is more efficient than a checkpoint: later scans benefit from column
    pruning and predicate pushdown, and input partitions are sized by data volume.
    """
    df.write.options(**options).parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = (), **options: str | int
) -> Iterator[DataFrame]:
    """Materialize ``df`` in a temporary subfolder of the shared folder, and delete it on exit."""
    parent, name = new_run_folder(df.sparkSession, purpose).rsplit("/", 1)
    table = materialize_to_parquet(df, f"{parent}/{name}", partition_by, **options)
    try:
        yield table
    finally:
        Storage(df.sparkSession, parent).remove(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Settings are session-wide, so threads that need the same overrides must start inside a single
    ``with`` block.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_most: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
