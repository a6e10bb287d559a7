"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the previous stage's output, and its result is materialized as Parquet. All stages except the
last preserve the input schema, including any extra columns, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, exact_dedup, jaccard_join, jobs, language_id
from marketlake.sources.extracts import Extracts
from marketlake.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts that are null, have no letters or are ambiguous.

    A null ``lang`` alone does not exclude a document. If no document is labelled, however, all are dropped.
    """
    return language_id.drop_rejected(docs, language_id.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace (null counts as empty), keeping the longest, then lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates at 80% Jaccard similarity of five-word shingles, keeping the lowest id per cluster.

    Rows with no words or no id are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the full text of a shorter item."""
    return decontamination.drop_contaminated(
        docs, Extracts(spark, sf_dir).table("benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed SentencePiece ids, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    return jobs.token_table(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``."""
    docs = Extracts(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
