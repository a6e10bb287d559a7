"""ML job entry points. ``data_dir`` is a data lake, or a directory of extracts that are cleaned on read."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.customers import rfm_metrics
from marketlake.models import (
    abuse,
    claim_rates,
    demand,
    listings,
    refund_risk,
    segments,
    suggestions,
)
from marketlake.plans.silver import Tables

# Orders on or after this date are held out of training for model evaluation.
TRAINING_CUTOFF = datetime.date(2025, 7, 1)


def predict_refunds(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on items ordered before ``cutoff`` and predict the refund probability of each later item."""
    tables = Tables.open(spark, data_dir)
    return refund_risk.refund_probabilities(tables.items, tables.products, cutoff)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last four weeks of daily units per category and return forecasts with actuals."""
    tables = Tables.open(spark, data_dir)
    return demand.backtest(tables.items, tables.products, tables.raw("campaigns"))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    tables = Tables.open(spark, data_dir)
    return segments.segment(rfm_metrics(tables.items, tables.customers))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before ``cutoff``."""
    tables = Tables.open(spark, data_dir)
    return suggestions.suggest(
        suggestions.purchases_before(
            tables.items, tables.products, tables.customers, cutoff
        )
    )


def match_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same article, ignoring typos, case and repeated name segments."""
    return listings.group_into_articles(Tables.open(spark, data_dir).products)


def commission_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the commission earned per article, summed across its duplicate listings."""
    tables = Tables.open(spark, data_dir)
    return listings.commission_by_article(tables.items, tables.products)


def detect_refund_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers and sellers whose refund or cancellation rate is significantly above the baseline."""
    tables = Tables.open(spark, data_dir)
    return abuse.flag_anomalous_accounts(
        tables.items, tables.customers, tables.products, tables.sellers
    )


def estimate_claim_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's help desk claim rate and flag those significantly above the overall rate."""
    tables = Tables.open(spark, data_dir)
    return claim_rates.expected_claim_rates(
        tables.raw("refund_claims"), tables.items, tables.customers
    )
