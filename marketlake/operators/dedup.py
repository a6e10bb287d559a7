"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from marketlake.schemas import quoted


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, comparing ``order_by`` and then the other columns in order. Nulls sort lowest.

    Partial aggregation removes duplicates within each task before the shuffle, so a hot key shuffles only one row
    per task.
    """
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    sort_columns = [quoted(name) for name in (*order_by, *tiebreakers)]
    if not sort_columns:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_survivor")
    )
    return deduplicated.select(
        *(name if name in keys else f"_survivor.{quoted(name)}" for name in df.columns)
    )
