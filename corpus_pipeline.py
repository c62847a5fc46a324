"""Convert raw documents into packed training sequences with a five-stage pipeline.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous one and writes its result as Parquet. All stages
except the last preserve their input columns, regardless of name. Rows with a null ``doc_id`` are
dropped, and duplicate ids are resolved by keeping the row with the greatest text. Null and empty
texts pass through the three deduplication stages unchanged, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm.corpus import deduplicate_by_key, exclude_documents
from rowcast.llm.decontamination import find_contamination
from rowcast.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from rowcast.llm.line_dedup import strip_repeated_runs
from rowcast.llm.packing import pack_documents, explode_pieces
from rowcast.llm.queries import (
    PACKING_END_ID,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from rowcast.llm.tables import read_corpus_table, read_documents
from rowcast.llm.tokenizing import Vocabulary
from rowcast.session import new_run_folder, materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return deduplicate_by_key(docs).filter(
        toxicity_model(spark, sf_dir).column(spark) < TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and drop documents that become empty as a result."""
    return strip_repeated_runs(docs, length_column="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    clusters = cluster_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))
    return exclude_documents(
        deduplicate_by_key(docs), clusters.filter("component_id != doc_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    matches = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_documents(deduplicate_by_key(docs), matches)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences; return one row per piece with its position and token ids."""
    pieces = explode_pieces(
        pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID))
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes to a subfolder of ``output``, which defaults to a new shared run folder.
    """
    output = output or new_run_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.data_dir, arguments.output)
