"""Readers for a data directory's corpus tables, and the held-out split excluded from training."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.sources.storage import Storage
from rowcast.sources.tables import table_path

_BYTES_PER_TASK = 2**20
_SMALL_FILE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file that would otherwise use one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) != 1:
        return docs
    n_bytes = Storage(spark, table_path(data_dir, "documents")).n_bytes()
    n_partitions = min(
        math.ceil(n_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    should_repartition = n_partitions > 1 and n_bytes <= _SMALL_FILE_BYTES
    return docs.repartition(n_partitions, "doc_id") if should_repartition else docs


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
