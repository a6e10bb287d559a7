"""Delivery analytics: promised lead times and expected courier load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lead,
    sequence,
    struct,
    unix_date,
    when,
)

from marketlake.functions.items import is_cancelled
from marketlake.operators.joins import lookup
from marketlake.plans.enrich import with_seller


def promised_days_by_route(
    items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile of promised delivery days by seller city and customer city.

    Percentiles are exact. They are computed from a histogram of lead times, which is small for any route.
    """
    promised_days = datediff("estimated_delivery_end", "order_date").alias("days")
    lead_times = items.select("product_id", "customer_id", promised_days).filter(
        col("days") >= 0
    )
    origins = sellers.select("seller_id", col("city").alias("seller_city"))
    destinations = customers.select("customer_id", col("city").alias("customer_city"))
    with_origin = with_seller(
        lead_times, products.select("product_id", "seller_id"), origins
    )

    route_keys = ["seller_city", "customer_city"]
    count, days = col("count"), col("days")
    histogram = (
        lookup(with_origin, destinations, "customer_id", skew_of=lead_times)
        .groupBy(*route_keys, "days")
        .count()
        .withColumn(
            "reached",
            F.sum(count).over(Window.partitionBy(*route_keys).orderBy("days")),
        )
        .withColumn("all", F.sum(count).over(Window.partitionBy(*route_keys)))
    )
    return histogram.groupBy(*route_keys).agg(
        F.sum(count).alias("item_count"),
        (F.sum(count * days) / F.sum(count)).alias("mean_days"),
        F.min(when(col("reached") * 2 >= col("all"), days)).alias("median_days"),
        F.min(when(col("reached") * 10 >= col("all") * 9, days)).alias("p90_days"),
    )


def due_per_day(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Count non-cancelled items within their delivery window, and the expected deliveries, per city and day.

    Each window emits a positive delta on its start date and a negative one the day after it ends, so the cost of the
    running sum does not depend on window length. Daily rates are decimals so that the two deltas cancel exactly.
    """
    start = col("estimated_delivery_start")
    end = col("estimated_delivery_end")
    due = items.filter(~is_cancelled().eqNullSafe(True) & (start <= end)).select(
        "customer_id", start, end
    )
    intervals = (
        lookup(due, customers.select("customer_id", "city"), "customer_id")
        .groupBy("city", start, end)
        .count()
    )

    count = col("count")
    daily_rate = (
        count.cast("decimal(15,0)") / (datediff(end, start) + 1).cast("decimal(19,0)")
    ).cast("decimal(35,20)")
    deltas = array(
        struct(
            unix_date(start).alias("day"),
            count.alias("items"),
            daily_rate.alias("share"),
        ),
        struct(
            (unix_date(end) + 1).alias("day"),
            (-count).alias("items"),
            (-daily_rate).alias("share"),
        ),
    )
    city_window = Window.partitionBy("city").orderBy("day")
    running_totals = (
        intervals.select("city", inline(deltas))
        .groupBy("city", "day")
        .agg(F.sum("items").alias("items"), F.sum("share").alias("share"))
        .select(
            "city",
            "day",
            lead("day").over(city_window).alias("next_step"),
            F.sum("items").over(city_window).alias("items_due"),
            F.sum("share").over(city_window).cast("double").alias("expected_items"),
        )
    )
    return (
        running_totals.filter(col("items_due") > 0)
        .withColumn("day", explode(sequence("day", col("next_step") - 1)))
        .select(
            "city",
            date_from_unix_date("day").alias("due_date"),
            "items_due",
            "expected_items",
        )
    )
