"""Product analytics: price history, ABC classification, best sellers and market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    size,
    try_divide,
    when,
)

from marketlake.functions.items import is_completed
from marketlake.functions.money import decimals_as_doubles
from marketlake.operators.baskets import Baskets
from marketlake.operators.centrality import pagerank
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import with_running_totals
from marketlake.workspace import materialize

# Cumulative sales thresholds, in percent. A product gets the first class whose threshold exceeds the combined share
# of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def price_history(items: DataFrame) -> DataFrame:
    """Collapse each product's consecutive selling days at the same price into periods, using the daily maximum."""
    daily_prices = (
        items.filter(col("product_id") != "")
        .dropna(subset=["order_date", "unit_price"])
        .groupBy("product_id", "order_date")
        .agg(F.max("unit_price").alias("unit_price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    price_changed = ~col("unit_price").eqNullSafe(
        lag("unit_price").over(product_window)
    )
    return (
        daily_prices.withColumn("changed_on", when(price_changed, col("order_date")))
        .withColumn("first_day", F.max("changed_on").over(product_window))
        .groupBy("product_id", "first_day")
        .agg(
            F.max("order_date").alias("last_day"),
            F.max("unit_price").alias("unit_price"),
            count("*").alias("selling_days"),
        )
    )


def abc_classes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive completed sales, and add their cumulative sales share and ABC class."""
    per_product = (
        items.filter(is_completed())
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("total_sales"))
    )
    sales = col("total_sales")
    running_sales = col("running_sales")
    product_sales = materialize(
        per_product.filter(sales > 0).join(products.select("product_id"), "product_id"),
        "sales",
    )
    sort_order = [sales.desc(), "product_id"]
    ranked = with_running_totals(
        product_sales, sort_order, {"sales_rank": lit(1), "running_sales": sales}
    )

    grand_total = product_sales.agg(F.sum(sales)).scalar()
    classes = [
        when((running_sales - sales) * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return decimals_as_doubles(
        ranked.select(
            "product_id",
            "total_sales",
            "sales_rank",
            (running_sales.cast("double") / grand_total.cast("double")).alias(
                "cumulative_share"
            ),
            coalesce(*classes, lit("C")).alias("abc_class"),
        )
    )


def completed_baskets(items: DataFrame) -> Baskets:
    """Build one basket of distinct products per order from its completed items."""
    return Baskets.of(
        items.filter(is_completed() & (col("product_id") != "")),
        "order_id",
        "product_id",
    )


def frequent_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, and compute their lift."""
    baskets = completed_baskets(items)
    members = col("members")
    frequent_pairs = baskets.frequent_sets(min_orders, max_size=2).select(
        members[0].alias("product_a"),
        members[1].alias("product_b"),
        col("baskets").alias("pair_orders"),
    )
    pairs = frequent_pairs
    for side in "ab":
        counts = baskets.item_counts().toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(pairs, counts, f"product_{side}", skew_of=frequent_pairs)
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders").cast("double") * baskets.count() / lift_denominator
    )


def bundle_candidates(
    items: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    baskets = completed_baskets(items)
    total_orders = baskets.count()
    return baskets.frequent_sets(
        max(min_orders, ceil(min_support * total_orders)), max_size
    ).select(
        col("members").alias("product_ids"),
        size("members").alias("set_size"),
        col("baskets").alias("order_count"),
        try_divide("baskets", lit(total_orders)).alias("support"),
    )


def copurchase_pagerank(items: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph, excluding products only bought alone."""
    baskets = completed_baskets(items)
    return (
        baskets.neighbour_counts()
        .join(pagerank(baskets), "item")
        .withColumnRenamed("item", "product_id")
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.0025, max_error: float = 0.0004
) -> DataFrame:
    """Find products whose estimated share of all items is at least ``min_share``, accurate to within ``max_error``.

    Each task emits one fixed-size frequent-items sketch, so the catalogue's long tail is never shuffled.
    """
    # The sketch's count error is less than 3 * row count / number of tracked values.
    top_k = expr(
        f"approx_top_k(product_id, {ceil(1 / (min_share - max_error))}, {ceil(3 / max_error)})"
    )
    summary = items.filter(col("product_id") != "").agg(
        top_k.alias("top"), count("*").alias("all_items")
    )
    return (
        summary.select(
            inline("top").alias("product_id", "estimated_items"), "all_items"
        )
        .filter(col("estimated_items") >= min_share * col("all_items"))
        .drop("all_items")
    )
