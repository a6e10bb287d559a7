"""Enrichment joins to the product, seller and customer dimensions. All three join keys can be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.operators.joins import fits_broadcast, lookup


def with_seller(
    df: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join to sellers through products, adding all columns of both. See ``lookup`` for the options.

    If the sellers table is too large to broadcast, it is joined to products first so that ``df`` is shuffled once.
    """
    if fits_broadcast(sellers):
        return lookup(
            lookup(df, products, "product_id", how, skew_of=skew_of),
            sellers,
            "seller_id",
            how,
        )
    return lookup(
        df,
        lookup(products, sellers, "seller_id", how),
        "product_id",
        how,
        skew_of=skew_of,
    )


def denormalize_items(
    items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Left join product, seller and customer attributes onto every item. Unmatched attributes are null."""
    item_columns = [
        "order_item_id",
        "order_id",
        "order_date",
        "item_status",
        "quantity",
        "line_total",
    ]
    product_dim = products.select("product_id", "product_name", "category", "seller_id")
    seller_dim = sellers.select(
        "seller_id", "shop_name", col("city").alias("seller_city")
    )
    customer_dim = customers.select("customer_id", col("city").alias("customer_city"))

    # Join customers first so that long product names are added only after the last shuffle.
    enriched = lookup(
        items.select(*item_columns, "product_id", "customer_id"),
        customer_dim,
        "customer_id",
        "left",
    )
    denormalized = with_seller(enriched, product_dim, seller_dim, "left", skew_of=items)
    return denormalized.select(
        *item_columns,
        *product_dim.columns,
        "shop_name",
        "seller_city",
        *customer_dim.columns
    )
