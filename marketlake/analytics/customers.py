"""Customer analytics: RFM scores, cohort retention and active customer counts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from marketlake.functions.items import is_completed, order_month
from marketlake.functions.money import decimals_as_doubles, total
from marketlake.operators.profile import SKETCH_BITS
from marketlake.operators.ranking import exact_quantiles
from marketlake.workspace import materialize

MAX_RFM_SCORE = 5
ACTIVITY_PERIODS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def rfm_metrics(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and exact ``spend`` per customer from dated, completed items.

    Recency is relative to the latest order date among those items. The aggregates are materialized for cheap reuse.
    """
    per_customer = (
        items.filter(is_completed() & col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_purchase"),
            count_distinct("order_id").alias("order_count"),
            total("line_total").alias("spend"),
        )
    )
    metrics = materialize(
        per_customer.join(customers.select("customer_id"), "customer_id"), "habits"
    )
    as_of_date = lit(metrics.agg(F.max("last_purchase")).first()[0]).cast("date")
    recency_days = datediff(as_of_date, "last_purchase").alias("recency_days")
    return metrics.select("customer_id", recency_days, "order_count", "spend")


def rfm_scores(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the RFM metrics with a quintile score from 1 (worst) to 5 (best) for each.

    A score rises by one for every 20% of customers that rank strictly lower. That holds exactly when the value
    exceeds the corresponding quantile, so only the cutoffs are needed.
    """
    metrics = rfm_metrics(items, customers)
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    quantiles = exact_quantiles(
        metrics,
        list(score_inputs.values()),
        [Fraction(k, MAX_RFM_SCORE) for k in range(1, MAX_RFM_SCORE)],
    )
    scores = {
        name: sum(((metric > cutoff).cast("int") for cutoff in cutoffs), lit(1))
        for (name, metric), cutoffs in zip(score_inputs.items(), quantiles)
    }
    return decimals_as_doubles(metrics.withColumns(scores))


def cohort_retention(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort that completed a purchase, by months since registration."""
    cohorts = customers.select(
        "customer_id", trunc("registration_date", "month").alias("cohort_month")
    ).dropna()
    active_months = (
        items.filter(is_completed()).select("customer_id", order_month()).distinct()
    )
    active_counts = (
        active_months.join(cohorts, "customer_id")
        .withColumn(
            "months_since", months_between("order_month", "cohort_month").cast("int")
        )
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return active_counts.join(sizes, "cohort_month").withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def estimate_active_customers(items: DataFrame) -> DataFrame:
    """Estimate distinct buyers over the trailing 1, 7 and 30 days for each date with at least one buyer.

    One HyperLogLog sketch is built per day, then merged into each trailing window that includes that day.
    """
    daily_sketches = (
        items.filter(col("order_date").isNotNull() & (col("customer_id") != ""))
        .groupBy("order_date")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("buyers")), True)
        ).alias(name)
        for name, days in ACTIVITY_PERIODS.items()
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_PERIODS.values()) - 1)))
        )
        .groupBy(date_add("order_date", day_offset).alias("order_date"))
        .agg(F.min(day_offset).alias("age"), *estimates)
        .filter(day_offset == 0)
        .drop("age")
    )
