"""Sales analytics by day, month, category and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from marketlake.functions.items import is_completed, order_month
from marketlake.functions.money import decimals_as_doubles, total
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import top_per_group
from marketlake.plans.gold import daily_sales

# Limits the rank error of approximate quantiles to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def top_sales_days(items: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` days by sales, breaking ties by earliest date."""
    sort_key = struct(
        (-col("total_sales")).alias("descending"), "order_date", "total_sales"
    )
    top_days = (
        daily_sales(items)
        .dropna()
        .orderBy(sort_key)
        .limit(n)
        .agg(sort_array(collect_list(sort_key)).alias("days"))
    )
    return top_days.select(posexplode("days").alias("position", "day")).select(
        (col("position") + 1).alias("sales_rank"), "day.order_date", "day.total_sales"
    )


def rollup(items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up completed sales by month, category and customer city. ``depth`` is a row's number of grouping columns."""
    sales = items.filter(is_completed()).select(
        "order_id", "product_id", "customer_id", "line_total", order_month()
    )
    with_category = lookup(
        sales, products.select("product_id", "category"), "product_id", "left"
    )
    with_city = lookup(
        with_category,
        customers.select("customer_id", "city"),
        "customer_id",
        "left",
        skew_of=sales,
    )

    dimensions = ["order_month", "category", "city"]
    summary = with_city.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        total("line_total").alias("total_sales"),
    )
    return decimals_as_doubles(
        summary.select("depth", *dimensions, "item_count", "order_count", "total_sales")
    )


def top_products_per_city(
    items: DataFrame, products: DataFrame, customers: DataFrame, n: int = 5
) -> DataFrame:
    """Rank the top ``n`` products by completed sales in each customer city, breaking ties by lowest product id."""
    sales = items.filter(is_completed()).select(
        "customer_id", "product_id", "line_total"
    )
    per_city = (
        lookup(sales, customers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "product_id")
        .agg(total("line_total").alias("total_sales"))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    top_products = top_per_group(
        per_city, ["city"], [desc("total_sales"), "product_id"], n, "sales_rank"
    )
    return decimals_as_doubles(
        top_products.select(
            "city", "sales_rank", "product_id", "product_name", "total_sales"
        )
    )


def order_value_quantiles(items: DataFrame) -> DataFrame:
    """Count completed orders per month and estimate the median and upper percentiles of order value."""
    orders = (
        items.filter(is_completed() & col("order_date").isNotNull())
        .groupBy("order_id")
        .agg(
            total("line_total").cast("double").alias("value"),
            F.min("order_date").alias("order_date"),
        )
    )
    quantiles = percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return orders.groupBy(order_month()).agg(
        count("*").alias("order_count"), *quantile_columns
    )
