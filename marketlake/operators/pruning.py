"""Pushdown predicates on literals that let a scan skip rows a later join or exact filter would discard."""

import datetime
import operator
from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from marketlake.operators.joins import fits_broadcast
from marketlake.schemas import quoted

MAX_RANGES = 48
MAX_COLLECTED = 10_000
IDS_PER_BUCKET = 4_096


def prune_by_key_ranges(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few ranges covering all ``lookup_keys``, enabling data skipping in files sorted by the key.

    Integer ranges are split at the widest gaps, so one old ID among many new ones does not pull in all IDs in between.
    The table is returned unfiltered if it is small or if the keys are too scattered for ranges to help.
    """
    dtype = dict(lookup_keys.dtypes)[key]
    if dtype not in ("int", "bigint", "string") or fits_broadcast(df):
        return df
    bucket = col(key) if dtype == "string" else floor(col(key) / IDS_PER_BUCKET)
    min_max = (
        lookup_keys.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    buckets = sorted(min_max.select("low", "high").limit(MAX_COLLECTED + 1).collect())
    if len(buckets) > MAX_COLLECTED:
        return df

    splits = range(1, len(buckets))
    if dtype == "string":
        splits = splits[:: ceil(len(buckets) / MAX_RANGES) or 1]
    else:
        splits = sorted(
            splits, key=lambda index: buckets[index - 1].high - buckets[index].low
        )[: MAX_RANGES - 1]
    boundaries = sorted({0, *splits, len(buckets)})
    predicates = (
        col(key).between(buckets[start].low, buckets[end - 1].high)
        for start, end in pairwise(boundaries)
    )
    return df.filter(reduce(operator.or_, predicates, col(key).isNull()))


def date_pushdown_predicate(column: str, start_date: datetime.date) -> Column:
    """Build a predicate matching all date strings in or after the month of ``start_date``, and possibly others.

    It uses only prefix matches, which Parquet and every database can evaluate regardless of collation or string type.
    """
    year = f"{start_date.year:04}"
    later_years = [
        f"{year[:index]}{digit}"
        for index in range(4)
        for digit in range(int(year[index]) + 1, 10)
    ]
    months = sorted(
        {
            f"{year}-{month:0{width}}-"
            for month in range(start_date.month, 13)
            for width in (1, 2)
        }
    )
    return expr(
        " OR ".join(
            f"startswith({quoted(column)}, '{prefix}')"
            for prefix in [*months, " ", *later_years]
        )
    )
