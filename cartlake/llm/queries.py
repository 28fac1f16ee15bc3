"""Queries that apply the operators to the tables in a data directory, using production settings.

Each takes a SparkSession and the directory containing the ``documents``, ``labels`` and ``embeddings`` Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from cartlake.llm.embedding_dedup import VectorLshConfig, near_duplicate_vectors
from cartlake.llm.language import identify_language, train_language_model
from cartlake.llm.line_dedup import remove_boilerplate
from cartlake.llm.minhash import MinHashConfig
from cartlake.llm.minhash_dedup import near_duplicate_groups
from cartlake.llm.mixing import cyclic_weights, plan_mix
from cartlake.llm.packing import pack_pieces
from cartlake.llm.substring_dedup import remove_repeats
from cartlake.llm.tables import read_table
from cartlake.llm.tokenization import tokenize_to_pieces
from cartlake.llm.toxicity import SeverityModel, grade_toxicity, train_severity_model

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a model of the grades clean, mild, strong and severe on the dataset's ``toxic`` flags."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_severity_model(documents, labels, grade="toxic", flag_levels=3)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label that have a cosine similarity of at least 0.93."""
    clusters = near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), VectorLshConfig(min_cosine=0.93)
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing the lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus and report how many words each document contributes."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents,
        cyclic_weights(documents, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 3 and whether it is rejected as toxic."""
    graded = grade_toxicity(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    return graded.select("doc_id", "severity", "grade", "toxic_chance", "toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for the removal of repeated substrings of at least 400 bytes."""
    documents = read_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(
        documents.withColumn("n_bytes", n_bytes), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_to_pieces(read_table(spark, data_dir, "documents"), capacity=2048)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    config = MinHashConfig(shingle_words=3, percent=85)
    clusters = near_duplicate_groups(read_table(spark, data_dir, "documents"), config)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")
