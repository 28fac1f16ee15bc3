"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last return
the ``documents`` schema. See each stage's operator for how it handles nulls, duplicates and other edge cases.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--sequences]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cartlake.llm.line_dedup import remove_boilerplate
from cartlake.llm.minhash import MinHashConfig
from cartlake.llm.minhash_dedup import drop_near_duplicates
from cartlake.llm.mixing import cyclic_weights, mix_sources
from cartlake.llm.packing import assemble_sequences, pack_pieces
from cartlake.llm.queries import SOURCE_WEIGHTS, severity_model
from cartlake.llm.tables import WORD_PATTERN, read_table
from cartlake.llm.tokenization import tokenize_to_pieces
from cartlake.llm.toxicity import drop_toxic
from cartlake.session import build_session
from cartlake.sources.storage import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs.select(COLUMNS), severity_model(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and drop short documents that contain only such lines.

    Those of 400 bytes or more are treated as widely copied articles and left intact for the next stage to deduplicate.
    """
    cleaned = remove_boilerplate(docs.select(COLUMNS), article_bytes=400)
    filtered = cleaned.filter(
        (col("n_lines_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(COLUMNS), MinHashConfig(shingle_words=5, percent=80)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights at the same total size. A document appears at most three times."""
    return mix_sources(
        docs.select(COLUMNS),
        cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each piece's token ids and position."""
    return pack_pieces(tokenize_to_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("minhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared scratch space, so losing an executor recomputes at most
    part of one stage. Intermediate output is deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.hold(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write one row per sequence, not one per piece",
    )
    args = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), args.data_dir)
    (assemble_sequences(pieces) if args.sequences else pieces).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
