"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm.decontamination import flag_contamination
from rowcast.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from rowcast.llm.language_id import fit_language_model
from rowcast.llm.line_dedup import remove_repeated_runs
from rowcast.llm.packing import pack_documents, explode_pieces
from rowcast.llm.passage_dedup import remove_repeated_passages
from rowcast.llm.prefix_forest import nearest_neighbours
from rowcast.llm.quality import fit_quality_model
from rowcast.llm.tables import held_out, read_corpus_table, read_documents
from rowcast.llm.token_files import read_token_files, write_token_files
from rowcast.llm.tokenizing import Vocabulary
from rowcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from rowcast.session import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_END_ID = 0
TOXICITY_THRESHOLD = 0.3

JUNK, SOUND_BUT_TOXIC, SOUND = range(3)


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, read them back and return token checksums."""
    output_dir = new_run_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir), output_dir, Vocabulary.load(TOKENIZER_FILE, 2)
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def line_runs_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines that span at least three lines or eight words."""
    return remove_repeated_runs(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the 75% training split and predict for all documents."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out()))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the ``toxic`` labels, excluding the held-out split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    docs = read_documents(spark, data_dir)
    return fit_toxicity_model(docs, labels.selectExpr("doc_id", "toxic AS label"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag scores of 0.3 or higher."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing one edit per five words."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), items)


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 128 to 1024 tokens and return one row per piece."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID)
    pieces = explode_pieces(pack_documents(read_documents(spark, data_dir), vocabulary))
    return pieces.select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "context_size", "step_id", "worker"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document as low quality (0), good but toxic (1) or good (2).

    All but low-quality documents are flagged ``keep``. The training grades combine the ``quality``
    and ``toxic`` labels, excluding the held-out split.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    grade = (
        F.when(F.expr("quality = 0"), JUNK)
        .when(F.expr("quality = 1 AND toxic = 1"), SOUND_BUT_TOXIC)
        .when(F.expr("quality = 1 AND toxic = 0"), SOUND)
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    model = fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    keep = F.expr("coalesce(quality.tail_probability >= 0.5, true) AS keep")
    scored = model.score(docs, min_grade=SOUND_BUT_TOXIC)
    return scored.select("doc_id", held_out().alias("held_out"), "quality.*", keep)
