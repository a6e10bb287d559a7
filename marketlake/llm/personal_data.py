"""Personal data (PII) detection: format-validated seeds, plus identifiers inferred from their context.

Bootstrapping follows Agichtein and Gravano (2000). The corpus is reduced to a bipartite graph of lexical patterns and
the distinct identifiers (instances) that occur in them. A pattern is reliable for a kind when most of its instances
are labeled with that kind, and an instance is labeled when it occurs in reliable patterns. Seeds provide the initial
labels, and each pass may add reliable patterns. The scan outputs only hashes and positions, never raw values.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
    when,
)

from marketlake.llm.batches import apply_in_blocks, document_id, sanitized_text
from marketlake.llm.mentions import MENTION_TYPE, SEED_PATTERNS, find_mentions
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

KINDS = list(SEED_PATTERNS)

PASSES = 3

# A pattern's confidence is the Wilson lower bound of its precision at this z-score, so a few chance matches cannot
# make a pattern reliable.
WILSON_Z_SCORE = 2.5
MIN_CONFIDENCE = 0.6

# Identifiers that mostly occur outside reliable patterns, such as dates and version numbers, are not labeled.
MIN_RELIABLE_CONTEXT_RATIO = 0.1


def find_personal_data(
    docs: DataFrame, max_passes: int = PASSES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted in ``KINDS`` order and then by position.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence`` and a ``seed`` flag.
    Seeds of the same kind are leftmost, non-overlapping matches. A discovered span never overlaps another span and
    takes the kind of its highest-confidence pattern, with ties going to the alphabetically last kind.

    Texts are scanned in full; null or empty text has no spans. Duplicate rows and rows with a null id each get their
    own result, and duplicates do not increase a pattern's support. Empty input returns no rows.
    """
    mentions_col = apply_in_blocks(
        find_mentions, sanitized_text(), pa.list_(MENTION_TYPE)
    ).alias("found")
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"), document_id(), mentions_col
        ),
        "mentions",
    )
    mentions = scanned.select("row", inline("found"))
    is_seed = col("seed").isNotNull()

    seeds = mentions.filter(is_seed).withColumns(
        {"kind": col("seed"), "confidence": lit(1.0)}
    )
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct(),
        "graph",
    )
    discovered = lookup(
        mentions.filter(~is_seed),
        _bootstrap(edges, seeds, max_passes, min_confidence),
        "instance",
    )

    kind_order = array_position(lit(KINDS), col("kind")).alias("place")
    span = struct(
        kind_order, "kind", "start", "end", "confidence", is_seed.alias("seed")
    )
    sorted_spans = transform(
        array_sort(collect_list(span)), lambda x: x.dropFields("place")
    )
    spans_by_row = (
        seeds.unionByName(discovered).groupBy("row").agg(sorted_spans.alias("spans"))
    )
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, max_passes: int, min_confidence: float
) -> DataFrame:
    """Propagate labels from the seeds and return each labeled instance with its ``kind`` and ``confidence``."""
    labels = materialize(_best_label_per_instance(seeds), "beliefs")
    for _ in range(max_passes):
        patterns = _pattern_scores(edges, labels).filter(
            col("confidence") >= min_confidence
        )
        reliable = materialize(patterns, "patterns")
        if reliable.isEmpty():
            break
        previous_count = labels.count()
        labels = materialize(
            _best_label_per_instance(labels.union(_instance_scores(edges, reliable))),
            "beliefs",
        )
        if labels.count() == previous_count:
            break
    return labels


def _pattern_scores(edges: DataFrame, labels: DataFrame) -> DataFrame:
    def sum_support(kind: str) -> Column:
        support = F.sum(when(col("kind") == kind, col("confidence")).otherwise(0.0))
        return struct(support.alias("support"), lit(kind).alias("kind"))

    best = greatest(*map(sum_support, KINDS))
    labeled_edges = lookup(edges, labels, "instance", "left")
    pattern_stats = labeled_edges.groupBy("pattern").agg(
        best.alias("best"), count("*").alias("instances")
    )
    confidence = _wilson_lower_bound(col("best.support"), col("instances"))
    return pattern_stats.select("pattern", "best.kind", confidence.alias("confidence"))


def _instance_scores(edges: DataFrame, reliable_patterns: DataFrame) -> DataFrame:
    contexts = lookup(edges, reliable_patterns, "pattern", "left").groupBy("instance")
    scored = contexts.agg(
        _most_confident(), (count("kind") / count("*")).alias("share")
    )
    return scored.filter(col("share") >= MIN_RELIABLE_CONTEXT_RATIO).select(
        "instance", "best.*"
    )


def _best_label_per_instance(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("instance").agg(_most_confident()).select("instance", "best.*")
    )


def _most_confident() -> Column:
    return F.max(struct("confidence", "kind")).alias("best")


def _wilson_lower_bound(support: Column, trials: Column) -> Column:
    z_squared = WILSON_Z_SCORE**2
    margin = WILSON_Z_SCORE * sqrt(
        support * (trials - support) / trials + z_squared / 4
    )
    return (support + z_squared / 2 - margin) / (trials + z_squared)
