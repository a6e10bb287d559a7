"""Exact Jaccard similarity self-join on word shingles, based on the size-aware join of Deng, Tao and Li (2018).

With shingles sorted by ascending frequency, the first one or two shingles that two similar sets share fall within
short prefixes. *Small* sets enumerate the two-element subsets of their prefix, which are highly selective. *Large*
sets have too many subsets and use the inverted lists of their prefix instead. The size boundary between the two is
chosen to minimize the estimated cost.

Sets that share a signature (a subset or an inverted list) are not expanded into pairs. Each is assigned to the
*candidate group* of the signature's most representative set, the *hub*, so a thousand near-duplicates produce about a
thousand rows. Candidate groups are partitioned into size-bounded tiles, which are joined exactly. If a group with
several tiles is still disconnected, the sets outside its largest component are compared against all of its tiles.
No edge that could change a connected component is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.selection import broadcast_if_small
from marketlake.llm.shingle_sets import ShingleSets, build_shingle_sets
from marketlake.llm.tiles import EDGE_SCHEMA, find_tile_edges
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Approximate shingle and set limits per tile. Each set counts as at least TILE_SHINGLES // TILE_SETS shingles.
TILE_SHINGLES = 1_000_000
TILE_SETS = 2_000

# Cost of comparing two sets in a tile, relative to shuffling one signature.
COMPARISON_COST = 0.01
SIZE_CLASSES_PER_DOUBLING = 4


def find_similar_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set contains the distinct shingles
    of its full text, or a single shingle if it has fewer than ``width`` words. Two documents match when their Jaccard
    similarity is at least ``percent`` percent (inclusive). Sets with fewer than ``size_boundary`` shingles are treated
    as small, which affects performance but not the result.

    Null, empty and blank texts never match. Rows with a null ID never match and get a null component. Rows that share
    an ID each produce an output row and belong to the same component. Empty input returns no rows.
    """
    sets = _validate_and_build_sets(docs, width, percent)
    components = _find_components(sets, percent, size_boundary).withColumnRenamed(
        "node", "doc_id"
    )
    return sets.members.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep rows whose ID is null or the smallest in their connected component, preserving all columns."""
    duplicate_ids = _find_components(
        _validate_and_build_sets(docs, width, percent), percent, None
    ).select("node")
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["node"],
        "left_anti",
    )


def choose_size_boundary(joinable: DataFrame, percent: int) -> int:
    """Return the set size at which switching from subset enumeration to inverted lists minimizes total cost."""
    prefix_len = _prefix_length(percent).cast("double")
    subset_cost = prefix_len * (prefix_len + 1) / 2
    list_cost = prefix_len + COMPARISON_COST * col("scanned")
    size_class = floor(log2("size") * SIZE_CLASSES_PER_DOUBLING)
    class_costs = sorted(
        joinable.groupBy(size_class)
        .agg(F.max("size"), F.sum(subset_cost - list_cost))
        .collect()
    )
    boundaries = [0, *(max_size + 1 for _, max_size, _ in class_costs)]
    return boundaries[
        np.cumsum([0, *(cost_delta for _, _, cost_delta in class_costs)]).argmin()
    ]


def _validate_and_build_sets(docs: DataFrame, width: int, percent: int) -> ShingleSets:
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be over 50 and at most 100."
        )
    return build_shingle_sets(docs, width, percent)


def _find_components(
    sets: ShingleSets, percent: int, size_boundary: int | None
) -> DataFrame:
    """Map each non-root document (``node``) to the smallest ID in its connected component (``root``)."""
    size_boundary = (
        choose_size_boundary(sets.joinable, percent)
        if size_boundary is None
        else size_boundary
    )
    candidates = _candidate_groups(_signatures(sets.joinable, percent, size_boundary))

    # Replicate the hub to every tile so that a large group of near-duplicates stays connected.
    tile_ids = when(col("set_id") == col("hub"), _all_tile_ids("tiles")).otherwise(
        array(_tile_id("tiles"))
    )
    assignments = candidates.select(
        "hub", "set_id", explode(tile_ids).alias("tile"), lit(True).alias("probes")
    )
    duplicate_edges = lookup(
        sets.members, sets.owners.where(col("copies") > 1), ["digest", "size"]
    ).select("doc_id", "set_id")
    components = connected_components(
        _find_similarity_edges(assignments, sets.joinable, percent).union(
            duplicate_edges
        )
    )

    multi_tile_groups = candidates.where(col("tiles") > 1)
    if multi_tile_groups.isEmpty():
        return components
    return connected_components(
        _find_similarity_edges(
            _assign_probes_to_tiles(multi_tile_groups, components),
            sets.joinable,
            percent,
        ).union(components)
    )


def _prefix_length(percent: int) -> Column:
    """Return how many of a set's rarest shared shingles are needed to guarantee overlap with every similar set."""
    return F.size("shingles") - expr(f"({percent} * size + 99) div 100").cast("int") + 1


def _signatures(joinable: DataFrame, percent: int, size_boundary: int) -> DataFrame:
    """Generate each set's signatures. ``reach`` is the maximum size of a similar set first matched on the signature."""
    size = col("size")
    n_shared = col("shared")
    position = col("at")
    sets = joinable.select(
        "set_id",
        "size",
        F.size("shingles").cast("long").alias("shared"),
        F.slice("shingles", 1, _prefix_length(percent)).alias("prefix"),
        F.slice("shingles", 1, _prefix_length(percent) + 1).alias("longer_prefix"),
    )

    def select_signatures(
        df: DataFrame, signature: Column, max_overlap: Column
    ) -> DataFrame:
        max_match_size = (
            call_function("div", max_overlap * (100 + percent), lit(percent)) - size
        )
        return df.select(
            "set_id", "size", 1 - n_shared / size, signature, max_match_size
        )

    # A small set is also added to the inverted lists if it is large enough to match a large set.
    large_sets = sets.where(100 * size >= percent * size_boundary).select(
        "*", posexplode("prefix").alias("at", "last")
    )
    small_sets = sets.where(size < size_boundary).select(
        "*", posexplode("longer_prefix").alias("at", "last")
    )
    shingle_pairs = small_sets.withColumn(
        "first", explode(F.slice("longer_prefix", 1, position))
    )
    list_signatures = select_signatures(large_sets, col("last"), n_shared - position)
    subset_signatures = select_signatures(
        shingle_pairs, xxhash64("first", "last"), n_shared - position + 1
    )
    return list_signatures.union(subset_signatures).toDF(
        "set_id", "size", "own_share", "signature", "reach"
    )


def _candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return (``hub``, ``set_id``) rows with each hub's tile count in ``tiles``. Any two similar sets share a hub."""
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min(struct("own_share", "set_id")).set_id.alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    hubs = materialize(signature_stats.where(col("holders") > 1), "hubs")
    size_filter = (col("least_size") <= col("reach")) & (
        col("size") <= col("most_reach")
    )
    load = greatest("size", lit(TILE_SHINGLES // TILE_SETS)).alias("load")
    members = (
        lookup(signatures, hubs, "signature")
        .where(size_filter)
        .select("hub", "set_id", load)
        .distinct()
    )
    members = materialize(members, "neighbours")
    return materialize(
        lookup(members, _tile_counts(members, "tiles"), "hub"), "neighbours"
    )


def _assign_probes_to_tiles(
    multi_tile_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Replicate the sets outside each group's largest component to all of its tiles, in tile-sized probe batches."""
    labeled = multi_tile_groups.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labeled = materialize(
        labeled.withColumn("root", coalesce("root", "set_id")), "placed"
    )
    largest_components = (
        labeled.groupBy("hub", "root")
        .count()
        .groupBy("hub")
        .agg(F.max(struct("count", "root")).alias("main"))
    )
    disconnected = materialize(
        lookup(labeled, largest_components, "hub").where(
            col("root") != col("main.root")
        ),
        "strays",
    )
    batch_counts = materialize(_tile_counts(disconnected, "parties"), "parties")

    build_side = lookup(labeled, batch_counts, "hub").select(
        "hub", "set_id", _tile_id("tiles"), explode(_all_tile_ids("parties"))
    )
    probe_side = lookup(disconnected, batch_counts, "hub").select(
        "hub", "set_id", explode(_all_tile_ids("tiles")), _tile_id("parties")
    )
    assignments = build_side.select("*", lit(False)).union(
        probe_side.select("*", lit(True))
    )
    assignments = assignments.toDF("hub", "set_id", "host", "party", "probes")
    return assignments.select(
        "hub", "set_id", concat_ws("/", "host", "party").alias("tile"), "probes"
    )


def _find_similarity_edges(
    assignments: DataFrame, joinable: DataFrame, percent: int
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, percent)

    tiles = assignments.join(
        joinable.select("set_id", "size", "shingles"), "set_id"
    ).groupBy("hub", "tile")
    return tiles.applyInArrow(find_edges, from_arrow_schema(EDGE_SCHEMA))


def _tile_counts(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("hub").agg(ceil(F.sum("load") / TILE_SHINGLES).alias(name))


def _tile_id(count: str) -> Column:
    return pmod(xxhash64("set_id"), count)


def _all_tile_ids(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)
