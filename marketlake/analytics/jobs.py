"""Analytics jobs. ``data_dir`` is either a lake or a directory of extracts that are cleaned on read."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import (
    campaigns,
    customers,
    delivery,
    products,
    sales,
    sellers,
)
from marketlake.plans.silver import Tables


def best_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten days with the highest sales."""
    return sales.top_sales_days(Tables.open(spark, data_dir).items)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completed sales by month, category and city, with subtotals and a grand total."""
    tables = Tables.open(spark, data_dir)
    return sales.rollup(tables.items, tables.products, tables.customers)


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best-selling products in each customer city."""
    tables = Tables.open(spark, data_dir)
    return sales.top_products_per_city(tables.items, tables.products, tables.customers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sales.order_value_quantiles(Tables.open(spark, data_dir).items)


def seller_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily sales with a rolling 7-day sum and a running total."""
    tables = Tables.open(spark, data_dir)
    return sellers.sales_trend(tables.items, tables.products, tables.sellers)


def seller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales, refunds, fees and net amount per month."""
    tables = Tables.open(spark, data_dir)
    return sellers.monthly_statement(tables.items, tables.products, tables.sellers)


def idle_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active sellers without a sale in 90 days, including those that never sold."""
    tables = Tables.open(spark, data_dir)
    return sellers.find_idle_sellers(tables.items, tables.products, tables.sellers)


def approx_buyers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per seller."""
    tables = Tables.open(spark, data_dir)
    return sellers.estimate_distinct_buyers(
        tables.items, tables.products, tables.sellers
    )


def linked_seller_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller accounts that are transitively linked by shared emails or phone numbers."""
    return sellers.linked_accounts(Tables.open(spark, data_dir).sellers)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying customer from 1 to 5 on recency, frequency and spend (RFM)."""
    tables = Tables.open(spark, data_dir)
    return customers.rfm_scores(tables.items, tables.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase retention for each registration cohort."""
    tables = Tables.open(spark, data_dir)
    return customers.cohort_retention(tables.items, tables.customers)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day."""
    return customers.estimate_active_customers(Tables.open(spark, data_dir).items)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's list price history from its sales."""
    return products.price_history(Tables.open(spark, data_dir).items)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products: the first 80% of sales, the next 15% and the rest."""
    tables = Tables.open(spark, data_dir)
    return products.abc_classes(tables.items, tables.products)


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently ordered products (heavy hitters), with estimated item counts."""
    return products.best_sellers(Tables.open(spark, data_dir).items)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return products.frequent_product_pairs(Tables.open(spark, data_dir).items)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return products.bundle_candidates(Tables.open(spark, data_dir).items)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return products.copurchase_pagerank(Tables.open(spark, data_dir).items)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales, discount given and refunds of each campaign."""
    tables = Tables.open(spark, data_dir)
    return campaigns.performance(
        tables.items,
        tables.raw("order_items"),
        tables.raw("product_campaigns"),
        tables.raw("campaigns"),
    )


def campaign_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each item to the best offer active on its order date, and flag missed discounts."""
    tables = Tables.open(spark, data_dir)
    return campaigns.offer_eligibility(
        tables.items, tables.raw("product_campaigns"), tables.raw("campaigns")
    )


def delivery_promise_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promised delivery times by route (seller city to customer city)."""
    tables = Tables.open(spark, data_dir)
    return delivery.promised_days_by_route(
        tables.items, tables.customers, tables.products, tables.sellers
    )


def deliveries_due_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that may arrive on each day in each city, for courier planning."""
    tables = Tables.open(spark, data_dir)
    return delivery.due_per_day(tables.items, tables.customers)
