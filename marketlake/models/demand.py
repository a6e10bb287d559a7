"""Forecast daily demand per category from a marketplace-wide calendar model and each category's own history.

Campaigns affect all categories together, and their effects are far clearer in the total than in any one category's
noisy counts. Each category then gets its own level and weekly seasonality, weighted by backtest performance.
"""

import datetime

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    date_add,
    datediff,
    dayname,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stddev_pop,
)

from marketlake.functions.dates import day_column
from marketlake.functions.items import is_completed
from marketlake.functions.money import total
from marketlake.models import series
from marketlake.sources.parquet import empty_dataframe
from marketlake.workspace import materialize

# Pickle the per-category code by value, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(series)

HORIZON_DAYS = 28
MIN_WEIGHT = 1e-6

# The trend feature is in years, so this L2 penalty shrinks a trend supported by only a few weeks to almost zero.
PENALTY = 1e-3

FORECAST_SCHEMA = {
    "category": "string",
    "forecast_date": "date",
    "actual_units": "bigint",
    "forecast_units": "double",
}


def backtest(
    items: DataFrame,
    products: DataFrame,
    campaigns: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the last ``horizon_days`` of completed units from earlier data and return forecasts with actuals."""
    units = materialize(daily_units(items, products), "units")
    first_day, last_day = units.agg(F.min("day"), F.max("day")).first()
    if first_day is None or (last_day - first_day).days < horizon_days:
        return empty_dataframe(items.sparkSession, FORECAST_SCHEMA)

    cutoff = last_day - datetime.timedelta(days=horizon_days - 1)
    predictions = forecast(
        units.filter(col("day") < cutoff), campaigns, first_day, cutoff, last_day
    )
    return predictions.join(units, ["category", "day"], "left").select(
        "category",
        col("day").alias("forecast_date"),
        coalesce("units", lit(0)).alias("actual_units"),
        "forecast_units",
    )


def daily_units(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the completed ``units`` per ``category`` and ``day``."""
    return (
        items.filter(is_completed() & col("order_date").isNotNull())
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category").dropna(), "product_id")
        .groupBy("category", "day")
        .agg(total("units").alias("units"))
    )


def forecast(
    history: DataFrame,
    campaigns: DataFrame,
    first_day: datetime.date,
    cutoff: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Forecast units per category and day from ``cutoff`` to ``last_day``, given daily units since ``first_day``.

    A category's history has one row per day, so the date range bounds the memory a task needs.
    """
    baseline = _market_baseline(history, campaigns, first_day, cutoff, last_day)
    history_days = (cutoff - first_day).days

    def forecast_category(group: pa.Table) -> pa.Table:
        units = np.bincount(
            group["offset"].to_numpy(), group["units"].to_numpy(), history_days
        )
        predictions = series.blended_forecast(units, baseline)
        forecast_dates = [
            cutoff + datetime.timedelta(days=offset)
            for offset in range(len(predictions))
        ]
        category = pa.repeat(group["category"][0], len(forecast_dates))
        return pa.table(
            {"category": category, "day": forecast_dates, "forecast_units": predictions}
        )

    by_category = history.withColumn("offset", datediff("day", lit(first_day))).groupBy(
        "category"
    )
    return by_category.applyInArrow(
        forecast_category, "category string, day date, forecast_units double"
    )


def _market_baseline(
    history: DataFrame,
    campaigns: DataFrame,
    first_day: datetime.date,
    cutoff: datetime.date,
    last_day: datetime.date,
) -> np.ndarray:
    """Predict relative daily marketplace demand from weekday, campaign and trend features, from ``first_day`` on."""
    age_days = datediff(lit(cutoff), "day")
    weight = greatest(F.pow(0.5, age_days / series.HALF_LIFE_DAYS), lit(MIN_WEIGHT))
    totals = history.groupBy("day").agg(F.sum(greatest("units", lit(0))).alias("units"))
    calendar = (
        _calendar_features(campaigns, first_day, last_day)
        .join(totals, "day", "left")
        .fillna(0, ["units"])
    )
    daily_features = materialize(
        calendar.withColumns({"weight": weight, "trend": -age_days / 365}), "days"
    )

    training = daily_features.filter(col("day") < cutoff)
    stddev = training.agg(stddev_pop("units")).first()[0] or 1
    vocab_size = training.select(explode("traits")).distinct().count()
    stages = [
        CountVectorizer(inputCol="traits", outputCol="flags", vocabSize=vocab_size),
        VectorAssembler(inputCols=["flags", "trend"], outputCol="features"),
        LinearRegression(weightCol="weight", regParam=PENALTY, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(
        training.withColumn("label", col("units") / stddev)
    )
    predictions = (
        model.transform(daily_features)
        .select("day", "prediction")
        .toArrow()
        .sort_by("day")
    )
    return np.maximum(predictions["prediction"].to_numpy(), 0)


def _calendar_features(
    campaigns: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Return each ``day`` with its categorical features (``traits``): the weekday and active campaign types."""
    start_date = day_column(campaigns, "start_date")
    end_date = day_column(campaigns, "end_date")
    campaign_days = campaigns.filter(
        (start_date <= end_date) & (start_date <= last_day) & (end_date >= first_day)
    ).select(
        _explode_date_range(
            greatest(start_date, lit(first_day)), least(end_date, lit(last_day))
        ).alias("day"),
        concat_ws(" ", lit("campaign"), "campaign_type").alias("trait"),
    )
    day = date_add(lit(first_day), col("id").cast("int"))
    offsets = campaigns.sparkSession.range((last_day - first_day).days + 1)
    weekdays = offsets.select(day.alias("day"), dayname(day).alias("trait"))
    return (
        weekdays.union(campaign_days)
        .groupBy("day")
        .agg(collect_set("trait").alias("traits"))
    )


def _explode_date_range(first_day: Column, last_day: Column) -> Column:
    return explode(sequence(first_day, last_day))
