"""Read raw text files into the table of numbered lines used by the strict loaders."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcast.operators.lookup import join_lookup
from rowcast.operators.ordering import running_totals
from rowcast.operators.reshape import union_all
from rowcast.session import new_run_folder, materialize_to_parquet

_FILE_KEY = ["feed", "path"]
_SPLIT_KEY = [*_FILE_KEY, "start"]


def read_lines(
    spark: SparkSession, feeds: Mapping[str, str | os.PathLike]
) -> DataFrame:
    """Read each feed's file, directory or glob into the ``export_lines`` schema.

    Files are numbered from 1 by feed and path. Lines are numbered from 1 within each file,
    including empty lines. Large files are read in parallel splits, and only the per-split line
    counts are sorted.
    """
    # Materialize so that both uses below see the same IDs even if a task is retried.
    lines = materialize_to_parquet(
        union_all(
            _read_lines_with_order(spark, feed, os.fspath(path))
            for feed, path in feeds.items()
        ),
        new_run_folder(spark, "raw-lines"),
    )
    preceding_window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("n_lines"))
        .withColumn("n_before", F.zeroifnull(F.sum("n_lines").over(preceding_window)))
        .selectExpr("*", "int(n_before = 0) AS files", "0 AS everything")
    )
    split_offsets = running_totals(
        splits, ["everything"], _SPLIT_KEY, ["files"]
    ).selectExpr(
        *_SPLIT_KEY, "files_so_far AS file_id", "n_before + 1 - first_serial AS shift"
    )
    lines_with_offsets = join_lookup(lines, split_offsets, _SPLIT_KEY)
    return lines_with_offsets.selectExpr(
        "file_id", "serial + shift AS line_no", "feed", "raw_text"
    )


def _read_lines_with_order(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read lines with their input split and a ``serial`` that increments by 1 within the split."""
    return spark.read.text(path).select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_text"),
    )
