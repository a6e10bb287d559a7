"""Corpus jobs: each applies one operator to a directory's ``documents.parquet`` and returns one row per document.

Large outputs, such as token ids and span lists, are also reported as digests so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    col,
    concat_ws,
    lower,
    sha2,
    size,
    substring_index,
    transform,
)

from marketlake.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    personal_data,
    pieces,
    quality,
    secret_scan,
    toxicity,
)
from marketlake.llm.license_templates import common_templates
from marketlake.llm.samples import fold_id
from marketlake.llm.selection import broadcast_if_small
from marketlake.sources.extracts import Extracts

PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses that each document cites or quotes."""
    scanned = licenses.scan_licenses(
        _read_documents(spark, data_dir), common_templates(spark)
    )
    return scanned.select(
        "doc_id",
        size("notices").cast("long").alias("n_licenses"),
        array_join("notices.license", ",").alias("licenses"),
        array_max("notices.containment").alias("best_containment"),
        _format_findings(col("notices"), "license", "first_word", "end_word").alias(
            "word_spans"
        ),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document. ``source`` is the repository; the part before a slash is its owner."""
    source = col("source")
    secrets = col("secrets")
    scanned = secret_scan.scan_secrets(
        _read_documents(spark, data_dir), source, substring_index(source, "/", 1)
    )
    return scanned.select(
        "doc_id",
        *(
            _count_findings(secrets, "kind", pattern.name)
            for pattern in secret_scan.SECRET_PATTERNS
            if pattern.base
        ),
        _sha256(
            _format_findings(
                F.filter(secrets, lambda secret: secret.base), "kind", "start", "end"
            )
        ).alias("base_sha256"),
        _format_findings(secrets, "kind", "start", "end").alias("spans"),
        *(
            _count_findings(secrets, "verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        _format_findings(secrets, "verdict", "n_owners", "n_repositories").alias(
            "ownership"
        ),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document: email and IP addresses, card and phone numbers, and identifiers in the same contexts."""
    spans = col("spans")
    seeds = F.filter(spans, lambda span: span.seed)
    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_findings(seeds, "kind", kind) for kind in personal_data.KINDS),
        _sha256(_format_findings(seeds, "kind", "start", "end")).alias("base_sha256"),
        _format_findings(spans, "kind", "start", "end").alias("spans"),
        (size(spans) - size(seeds)).cast("long").alias("n_discovered"),
    )


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose, training on the documents without labels."""
    docs = _read_documents(spark, data_dir)
    scored = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels for evaluation.

    The remaining labels supply the positive examples, and their mean is the class prior. Null labels are ignored.
    """
    docs = _read_documents(spark, data_dir)
    held_out = fold_id(3).eqNullSafe(1)
    labels = Extracts(spark, data_dir).table("labels").filter(~held_out)
    (prior,) = labels.agg(avg("toxic")).first()
    positives = docs.join(
        broadcast_if_small(labels.filter(col("toxic") == 1).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(positives, docs, prior or 0)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace and report which one deduplication keeps."""
    duplicates = exact_dedup.exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document covered by a benchmark 10-gram, and report the matching benchmark items."""
    benchmark = Extracts(spark, data_dir).table("benchmark")
    return decontamination.benchmark_overlap(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_findings(col("spans"), "start", "end").alias("spans"),
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_join.find_similar_groups(
        _read_documents(spark, data_dir), width=4, percent=85
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = fold_id(5).eqNullSafe(0)
    predicted = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return token_table(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def token_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pieces.tokenize(docs, pieces.load_model(PIECE_MODEL, tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        _sha256(col("packed_ids")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "packed_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).table("documents")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _format_findings(findings: Column, *fields: str) -> Column:
    return array_join(
        transform(findings, lambda x: concat_ws(":", *(x[name] for name in fields))),
        ",",
    )


def _count_findings(findings: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(findings, lambda x: x[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )
