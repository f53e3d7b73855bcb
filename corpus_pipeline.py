"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor only recomputes part of one stage. Every
stage accepts empty input, and columns that a stage doesn't reference pass through unchanged.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.documents import read_corpus_table
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.pieces import encode
from tillbook.llm.quality_rules import drop_low_quality
from tillbook.llm.secret_scan import PLACEHOLDER, redact_secrets
from tillbook.llm.vocabulary import load_vocabulary
from tillbook.session import build_session
from tillbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Other rows, including null texts, are unchanged."""
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), text_length).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as token IDs with a round-trip check. Null and empty texts yield no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_folder", help="where to write the tokens; must not exist"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
