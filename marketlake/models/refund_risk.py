"""Predict an item's refund probability with logistic regression on product refund history and item features."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    pmod,
    when,
)

from marketlake.functions.evaluation import once
from marketlake.functions.items import is_completed, is_refunded
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

FOLDS = 5

# Prior pseudo-counts, in items, used to smooth observed refund rates. Using both weak and strong smoothing lets the
# model rely on a product's small sample when its rate is extreme, and discount it otherwise.
PRODUCT_PRIOR_ITEMS = (2, 20)
CATEGORY_PRIOR_ITEMS = 200


def refund_probabilities(
    items: DataFrame, products: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on completed or refunded items before ``cutoff``, and score the later ones alongside their actual outcome.

    Refund rates use out-of-fold target encoding: a training item's features exclude the fold containing its order.
    Otherwise the label would leak into those features and the model would overfit to them.
    """
    fold = when(col("order_date") < cutoff, pmod(F.hash("order_id"), lit(FOLDS)))
    settled_items = items.filter(
        (is_completed() | is_refunded()) & col("order_date").isNotNull()
    ).select(
        "order_item_id",
        "product_id",
        is_refunded().alias("refunded"),
        fold.alias("fold"),
        _item_features().alias("terms"),
    )
    examples = materialize(settled_items, "examples")
    training = examples.filter(col("fold").isNotNull())
    holdout = examples.filter(col("fold").isNull())

    item_count, refund_count = training.agg(F.count("*"), count_if("refunded")).first()
    base_rate = (refund_count + 1) / (item_count + 2)
    if refund_count in (0, item_count):
        return holdout.select(
            "order_item_id", "refunded", lit(base_rate).alias("refund_probability")
        )

    fold_counts = materialize(_refund_counts_by_fold(training, products), "records")
    features = once(_feature_vector(base_rate))

    def with_features(df: DataFrame) -> DataFrame:
        return lookup(df, fold_counts, "product_id", "left").withColumn(
            "features", features
        )

    labelled = with_features(training).select(
        array_to_vector(col("features")).alias("features"),
        col("refunded").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(labelled)
    return with_features(holdout).select(
        "order_item_id",
        "refunded",
        _predict_probability(model).alias("refund_probability"),
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    # model.transform would serialise the training summary, and with it the session, to the executors.
    # That fails once the session has observed any metrics.
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _item_features() -> Column:
    """Build the discount, log delivery days and log price features. Invalid and missing values become 0."""
    discount = col("discount_percent")
    price = col("unit_price").cast("double")
    delivery_days = datediff("estimated_delivery_end", "order_date")
    return array(
        when(discount.between(0, 100), discount).otherwise(0.0),
        when(delivery_days >= 0, log1p(delivery_days)).otherwise(0.0),
        when(price > 0, log1p(price)).otherwise(0.0),
    )


def _refund_counts_by_fold(training: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product with per-fold item and refund counts for the product and for its category."""
    fold_filters = [col("fold") == fold for fold in range(FOLDS)]
    per_product = (
        training.groupBy("product_id")
        .agg(
            array(*(count_if(in_fold) for in_fold in fold_filters)).alias(
                "product_items"
            ),
            array(
                *(count_if(in_fold & col("refunded")) for in_fold in fold_filters)
            ).alias("product_refunds"),
        )
        .join(products.select("product_id", "category"), "product_id", "full")
    )
    category_aggs = [
        array(*(F.sum(col(f"product_{metric}")[fold]) for fold in range(FOLDS))).alias(
            f"category_{metric}"
        )
        for metric in ("items", "refunds")
    ]
    per_product = materialize(per_product, "records")
    return lookup(
        per_product,
        per_product.groupBy("category").agg(*category_aggs),
        "category",
        "left",
    )


def _feature_vector(base_rate: float) -> Column:
    category_rate = _share("category", lit(base_rate), CATEGORY_PRIOR_ITEMS)
    product_rates = [
        _share("product", category_rate, prior_items)
        for prior_items in PRODUCT_PRIOR_ITEMS
    ]
    return concat(array(category_rate, *product_rates, product_rates[0] ** 2), "terms")


def _share(level: str, prior: Column, prior_items: int) -> Column:
    """Return the out-of-fold refund rate of a product or category, smoothed towards ``prior``."""

    def count_out_of_fold(metric: str) -> Column:
        counts = (
            when(~col("fold").eqNullSafe(fold), col(f"{level}_{metric}")[fold])
            for fold in range(FOLDS)
        )
        return sum(coalesce(count, lit(0)) for count in counts)

    return (count_out_of_fold("refunds") + prior * prior_items) / (
        count_out_of_fold("items") + prior_items
    )
