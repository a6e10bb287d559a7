"""Estimate each customer's help desk claim rate with a beta-binomial model.

Rates vary widely, but most customers have too few orders for their observed rate to be reliable. The dispersion of
the true rates is estimated across all customers by the method of moments (Kleinman, 1973), and each observed rate is
shrunk towards the prior mean, more strongly for customers with fewer orders. Each order is one observation, since
one damaged parcel leads to claims on all its items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt

from marketlake.functions.items import is_completed
from marketlake.workspace import materialize

# Flag a customer for review when their expected rate exceeds the prior mean by more than this many standard errors.
STANDARD_ERRORS = 2.0


def expected_claim_rates(
    claims: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    standard_errors: float = STANDARD_ERRORS,
) -> DataFrame:
    """Estimate the claim rate of each known customer with a completed item.

    Every claim on a completed item counts, regardless of its decision.
    """
    claim_stats = materialize(
        _customer_claim_stats(claims, items, customers), "records"
    )
    prior_mean, correlation = _estimate_prior(claim_stats)
    orders = col("order_count")
    credibility = orders * correlation / (1 + (orders - 1) * correlation)
    rate = (1 - credibility) * prior_mean + credibility * col("claimed_orders") / orders
    std_error = sqrt(rate * (1 - rate) * correlation / (1 + orders * correlation))
    return claim_stats.withColumns(
        {
            "expected_rate": rate,
            "needs_review": rate - standard_errors * std_error > prior_mean,
        }
    )


def _customer_claim_stats(
    claims: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    claimed_items = claims.select(
        "order_item_id", lit(True).alias("claimed")
    ).distinct()
    return (
        items.filter(is_completed())
        .join(claimed_items, "order_item_id", "left")
        .groupBy("customer_id", "order_id")
        .agg(F.max("claimed").alias("claimed"))
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), count("claimed").alias("claimed_orders"))
        .join(customers.select("customer_id"), "customer_id")
    )


def _estimate_prior(claim_stats: DataFrame) -> tuple[float, float]:
    """Return the overall fraction of orders with a claim and the within-customer correlation, clipped to [0, 1]."""
    orders = col("order_count").cast("double")
    claimed = col("claimed_orders").cast("double")
    num_customers, total_orders, total_claimed, sum_sq_orders, weighted_sum_sq_rates = (
        claim_stats.agg(
            count("*"),
            F.sum(orders),
            F.sum(claimed),
            F.sum(orders**2),
            F.sum(claimed**2 / orders),
        ).first()
    )
    if not num_customers:
        return 0.0, 0.0
    prior_mean = total_claimed / total_orders
    variance = prior_mean * (1 - prior_mean)
    overdispersion = (
        weighted_sum_sq_rates
        - total_claimed * prior_mean
        - (num_customers - 1) * variance
    )
    max_overdispersion = variance * (
        total_orders - sum_sq_orders / total_orders - (num_customers - 1)
    )
    return prior_mean, (
        min(max(overdispersion / max_overdispersion, 0.0), 1.0)
        if max_overdispersion > 0
        else 0.0
    )
