"""Detect customers and sellers whose refund or cancellation rate is far above the marketplace baseline.

Each order is one observation, since item outcomes within an order are correlated. An order contributes the fraction
of its items that were refunded or cancelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log10, try_divide, when

from marketlake.functions.items import is_cancelled, is_completed, is_refunded
from marketlake.operators.combine import union_with_source
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

MIN_RATIO = 2.0
MIN_SIGNIFICANCE = 3.0


def flag_anomalous_accounts(
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    min_ratio: float = MIN_RATIO,
    min_significance: float = MIN_SIGNIFICANCE,
) -> DataFrame:
    """Return one row per anomalous account and ``signal`` (refunds or cancellations).

    An account is flagged if its rate (``share``) is at least ``min_ratio`` times the baseline for its account type
    (``usual_share``) and its ``surprise`` is at least ``min_significance``. A baseline account with the same order
    count would reach that rate with a probability of at most ``10 ** -surprise``.
    """
    outcomes = items.filter(is_completed() | is_refunded() | is_cancelled()).select(
        "order_id", "customer_id", "product_id", "item_status"
    )
    with_seller = lookup(
        outcomes, products.select("product_id", "seller_id"), "product_id"
    )
    stats_by_type = {
        "customer": _outcome_stats(outcomes, customers, "customer_id"),
        "seller": _outcome_stats(with_seller, sellers, "seller_id"),
    }
    account_rates = materialize(
        union_with_source(stats_by_type, "party_type"), "records"
    ).unpivot(
        ["party_type", "party_id", "order_count"],
        ["refunds", "cancellations"],
        "signal",
        "share",
    )

    rate = col("share")
    baseline_rate = col("usual_share")
    orders = col("order_count")
    baselines = account_rates.groupBy("party_type", "signal").agg(
        (F.sum(rate * orders) / F.sum(orders)).alias("usual_share")
    )
    return (
        lookup(account_rates, baselines, ["party_type", "signal"])
        .withColumn("surprise", orders * _kl_divergence(rate, baseline_rate))
        .filter(
            (rate >= min_ratio * baseline_rate) & (col("surprise") >= min_significance)
        )
    )


def _outcome_stats(outcomes: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    return (
        outcomes.groupBy(key, "order_id")
        .agg(
            avg(is_refunded().cast("int")).alias("refunds"),
            avg(is_cancelled().cast("int")).alias("cancellations"),
        )
        .groupBy(key)
        .agg(
            count("*").alias("order_count"),
            avg("refunds").alias("refunds"),
            avg("cancellations").alias("cancellations"),
        )
        .join(accounts.select(key), key)
        .withColumnRenamed(key, "party_id")
    )


def _kl_divergence(rate: Column, baseline_rate: Column) -> Column:
    """Return the base-10 Kullback-Leibler divergence, which is the per-trial exponent of Hoeffding's bound."""

    def kl_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log10(try_divide(observed, expected))
        ).otherwise(0.0)

    return kl_term(rate, baseline_rate) + kl_term(1 - rate, 1 - baseline_rate)
