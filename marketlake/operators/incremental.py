"""Incremental load filters that select the source rows missing from a target table.

Progress is derived from the target table itself, so there is no separate state that could get out of sync.
"""

import datetime
import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from marketlake.functions.dates import day_column
from marketlake.operators.joins import fits_broadcast, join_on, lookup
from marketlake.operators.pruning import date_pushdown_predicate, prune_by_key_ranges
from marketlake.workspace import materialize


def get_existing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the distinct target keys that the source rows must be checked against.

    A small source is broadcast to filter a large target during the scan, which avoids shuffling all target keys.
    """
    source_keys = source.select(key)
    target_keys = prune_by_key_ranges(target.select(key), source_keys, key)
    if not fits_broadcast(target_keys) and fits_broadcast(source_keys):
        target_keys = join_on(
            target_keys,
            broadcast(source_keys.distinct()),
            [key],
            "left_semi",
            match_nulls=True,
        )
    return target_keys.distinct()


def filter_new_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in the target. The join is null-safe so null keys are not reloaded on every run."""
    if not fits_broadcast(target.select(key)):
        # The source rows are used several times in this case, so materialize them to query the source only once.
        source = materialize(source, "offer")
    return lookup(
        source,
        get_existing_keys(source, target, key),
        key,
        "left_anti",
        match_nulls=True,
    )


def high_water_mark(target: DataFrame, date_column: str) -> datetime.date | None:
    """Return the latest parseable date in a column, or None if there is none."""
    values = target.select(date_column).distinct()
    return values.agg(F.max(day_column(target, date_column))).first()[0]


def filter_after_watermark(
    source: DataFrame, target: DataFrame, date_column: str
) -> DataFrame:
    """Return rows dated after the target's watermark. This needs no join, but misses late arrivals for that date."""
    return _filter_by_watermark(
        source, date_column, operator.gt, high_water_mark(target, date_column)
    )


def filter_on_or_after_watermark(
    source: DataFrame, target: DataFrame, date_column: str
) -> DataFrame:
    """Return rows dated on or after the target's watermark, including those already loaded for that date."""
    return _filter_by_watermark(
        source, date_column, operator.ge, high_water_mark(target, date_column)
    )


def _filter_by_watermark(
    df: DataFrame, date_column: str, op: Callable, watermark: datetime.date | None
) -> DataFrame:
    row_date = day_column(df, date_column)
    if watermark is None:
        return df.filter(row_date.isNotNull())
    if dict(df.dtypes)[date_column] == "string":
        df = df.filter(date_pushdown_predicate(date_column, watermark))
    return df.filter(op(row_date, watermark))
