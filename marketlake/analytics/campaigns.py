"""Campaign and offer analytics. The campaign tables are raw, so they are deduplicated here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from marketlake.functions.dates import day_column
from marketlake.functions.items import is_completed, is_refunded
from marketlake.functions.money import decimals_as_doubles, total
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize


def performance(
    items: DataFrame, raw_items: DataFrame, enrolments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute item count, refund count, completed sales and the discount on those sales for every campaign.

    Silver items do not have ``product_campaign_id``, so it is read from ``raw_items``.
    """
    item_enrolments = _max_by_key(
        raw_items.dropna(subset=["product_campaign_id"]),
        "order_item_id",
        "product_campaign_id",
    )
    discount = col("quantity") * (col("unit_price") - col("unit_price_after_discount"))
    metrics = {
        "item_count": count("*"),
        "refunded_items": count_if(is_refunded()),
        "completed_sales": F.sum(when(is_completed(), col("line_total"))),
        "discount_given": F.sum(when(is_completed(), discount)),
    }
    per_campaign = (
        items.join(item_enrolments, "order_item_id")
        .groupBy("product_campaign_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(
            _max_by_key(enrolments, "product_campaign_id", "campaign_id"),
            "product_campaign_id",
        )
        .groupBy("campaign_id")
        .agg(*(total(name).alias(name) for name in metrics))
    )
    campaign_names = _max_by_key(campaigns, "campaign_id", "campaign_name")
    return decimals_as_doubles(
        campaign_names.join(per_campaign, "campaign_id", "left")
    ).fillna(0, list(metrics))


def offer_eligibility(
    items: DataFrame, enrolments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Match each eligible item to the best offer active on its order date, and flag a lower or missing discount.

    The best offer is computed once per product and day, using a range join bucketed by month.
    """
    periods = campaigns.select(
        "campaign_id",
        day_column(campaigns, "start_date").alias("start"),
        day_column(campaigns, "end_date").alias("end"),
    ).distinct()
    discounts = (
        enrolments.filter(col("discount_percent").between(0, 100))
        .groupBy("product_id", "campaign_id")
        .agg(F.max("discount_percent").alias("offered_percent"))
    )
    sort_key = struct(
        (-col("offered_percent")).alias("descending"), "campaign_id", "offered_percent"
    )
    product_dates = materialize(
        items.select("product_id", "order_date").dropna().distinct(), "days"
    )
    min_date, max_date = map(
        lit, product_dates.agg(F.min("order_date"), F.max("order_date")).first()
    )
    start = greatest("start", min_date)
    end = least("end", max_date)
    months = sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    offers = lookup(
        discounts,
        periods.filter(start <= end).withColumn("month", explode(months)),
        "campaign_id",
    )
    best_offers = (
        product_dates.withColumn("month", trunc("order_date", "month"))
        .join(offers, ["product_id", "month"])
        .filter(col("order_date").between(col("start"), col("end")))
        .groupBy("product_id", "order_date")
        .agg(F.min(sort_key).alias("offer"))
    )

    applied_percent = col("applied_percent")
    sales = items.select(
        "order_item_id",
        "product_id",
        "order_date",
        col("discount_percent").alias("applied_percent"),
    )
    return lookup(sales, best_offers, ["product_id", "order_date"]).select(
        "order_item_id",
        "offer.campaign_id",
        "offer.offered_percent",
        applied_percent,
        (
            applied_percent.isNull() | (applied_percent < col("offer.offered_percent"))
        ).alias("missed"),
    )


def _max_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.dropna(subset=[key]).groupBy(key).agg(F.max(column).alias(column))
