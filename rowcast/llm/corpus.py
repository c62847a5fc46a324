"""Document deduplication and filtering by id, and size-limited training samples for classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted
from rowcast.llm.joins import join_by_doc_id
from rowcast.session import checkpoint


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value per key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    if duplicate_keys.count() == 0:
        return df
    row = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(row, F.struct(order_by, F.xxhash64(F.to_json(row))))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def documents(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, then deduplicate by id."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, preserving all columns of ``docs``."""
    return join_by_doc_id(docs, ids.select("doc_id"), "left_anti").select(
        *map(quoted, docs.columns)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents and ``max_bytes`` of text as (draw, text, label).

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored, and a document with
    multiple labels gets the maximum. Documents are selected in order of ``draw``, a hash of their
    id, so the sample does not depend on how the tables are partitioned.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = checkpoint(
        documents(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", F.coalesce("text", F.lit("")).alias("text"), "label")
        .filter(F.octet_length("text") <= max_bytes)
    )
    sizes = sorted(sample.select("draw", F.octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    over_limit = [
        draw for (draw, _), total in zip(sizes, cumulative_bytes) if total > max_bytes
    ]
    return sample.filter(F.col("draw") < over_limit[0]) if over_limit else sample
