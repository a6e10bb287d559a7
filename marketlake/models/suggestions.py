"""Recommend products from a customer's category affinity and the popularity of products within each category.

Products are ranked by popularity within each scope (the ``shelf`` column): one scope per category, and one for the
whole catalogue. A customer's next purchase is modelled as a mixture of scopes, with each category weighted by their
purchases in it and the catalogue given a fixed weight. If a customer has bought k products in a scope, their top n
unpurchased products are among its first k + n. Only those are scored, and the result is still the exact top n over
the whole catalogue.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from marketlake.functions.items import is_completed
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import top_per_group, with_running_totals
from marketlake.workspace import materialize

# Weight of the catalogue-wide scope, as a pseudo-count of the customer's own purchases.
CATALOGUE_WEIGHT = 4.0
CATALOGUE = "catalogue"
POSITIONS_PER_ROW = 4_096


def purchases_before(
    items: DataFrame, products: DataFrame, customers: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return distinct known customer-product pairs, with category, from completed items ordered before ``cutoff``."""
    pairs = (
        items.filter(is_completed() & (col("order_date") < cutoff))
        .select("customer_id", "product_id")
        .distinct()
    )
    matched_pairs = lookup(pairs, customers.select("customer_id"), "customer_id")
    return lookup(
        matched_pairs,
        products.select("product_id", "category"),
        "product_id",
        skew_of=pairs,
    )


def suggest(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` products for each customer, among those that others have bought and they have not."""
    purchases = materialize(purchases, "purchases")
    scopes = array(lit(CATALOGUE), concat_ws(" ", lit("category"), "category"))
    with_scope = purchases.withColumn("shelf", explode(scopes))

    popularity = with_scope.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    order_by = ["shelf", desc("buyers"), "product_id"]
    ranked = materialize(
        with_running_totals(popularity, order_by, {"position": lit(1)}), "display"
    )
    scope_stats = ranked.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("buyers").alias("shelf_buyers"),
    )

    purchase_count = col("owned")
    affinity = when(col("shelf") == CATALOGUE, 0.0).otherwise(
        purchase_count / col("shelf_buyers")
    )
    rank_ranges = lookup(
        with_scope.groupBy("customer_id", "shelf").agg(count("*").alias("owned")),
        scope_stats,
        "shelf",
    ).select(
        "customer_id",
        (affinity + CATALOGUE_WEIGHT / max(purchases.count(), 1)).alias("per_buyer"),
        "first",
        least("last", col("first") + purchase_count + (n - 1)).alias("last"),
    )
    candidates = lookup(
        _explode_positions(rank_ranges),
        ranked.select("position", "product_id", "buyers"),
        "position",
    ).select(
        "customer_id",
        "product_id",
        (col("buyers") * col("per_buyer")).alias("score"),
        lit(False).alias("bought"),
    )
    eligible = (
        candidates.union(
            purchases.select("customer_id", "product_id", lit(0.0), lit(True))
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .filter(~col("bought"))
    )
    top_n = top_per_group(
        eligible, ["customer_id"], [desc("score"), "product_id"], n, "suggestion_rank"
    )
    return top_n.select("customer_id", "suggestion_rank", "product_id")


def _explode_positions(rank_ranges: DataFrame) -> DataFrame:
    """Return one row per ``position`` from ``first`` to ``last``, chunking long ranges across tasks to avoid skew."""
    chunks = rank_ranges.withColumn(
        "first",
        explode(sequence("first", "last", lit(POSITIONS_PER_ROW).cast("bigint"))),
    )
    chunk_end = least("last", col("first") + (POSITIONS_PER_ROW - 1))
    return chunks.repartition("customer_id", "first").withColumn(
        "position", explode(sequence("first", chunk_end))
    )
