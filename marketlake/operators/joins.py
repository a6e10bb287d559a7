"""Skew-tolerant fact-to-dimension joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is not true
of a side that was just deduplicated or aggregated by the join key. These joins therefore salt hot keys explicitly.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from marketlake.workspace import computed

ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 2_048
MAX_HOT_KEYS = 4_096


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. Spark reports a very large value when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's broadcast threshold. False if the size is unknown."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(df) <= threshold


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. The dimension is broadcast if it is small enough. Otherwise both
    sides are shuffled, with each hot key salted and its dimension rows replicated to every salt bucket. Pass
    ``skew_of`` to detect hot keys from a DataFrame that has the same ones as the facts but is cheaper to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return join_on(facts, broadcast(dimension), keys, how, match_nulls)

    hot_keys = broadcast(find_hot_keys(facts if skew_of is None else skew_of, keys))
    facts, dimension = (
        join_on(side, hot_keys, keys, "left", match_nulls=True)
        for side in (facts, dimension)
    )
    salted = _add_salt(facts, "_key_rows")
    replicated = _replicate_per_salt(dimension, "_key_rows")
    return join_on(salted, replicated, [*keys, "_slice"], how, match_nulls).drop(
        "_slice", "_key_rows"
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, on: str, size: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner ``lookup`` against a dimension. The facts are shuffled once for all calls.

    Both sides must have each key's fact row count in the ``size`` column, so hot key detection can be skipped.
    """
    keys = [on, "_slice"]
    with computed(
        _add_salt(facts, size).repartition(*keys).sortWithinPartitions(*keys)
    ) as partitioned_facts:
        yield lambda dimension: join_on(
            partitioned_facts, _replicate_per_salt(dimension, size), keys
        ).drop("_slice")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one salt bucket. Any key beyond the limit has under 1/MAX_HOT_KEYS of the rows."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_key_rows"))
        .filter(col("_key_rows") > ROWS_PER_SLICE)
        .orderBy(desc("_key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join, keeping the left side's join keys and column order. ``match_nulls`` makes the join null-safe."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _add_salt(facts: DataFrame, size: str) -> DataFrame:
    # Derive the salt from the input partition ID. Unlike a random salt, it is stable across task retries,
    # and unlike a row hash, it also spreads duplicate rows across buckets.
    return facts.withColumn("_slice", spark_partition_id() % _salt_bucket_count(size))


def _replicate_per_salt(dimension: DataFrame, size: str) -> DataFrame:
    return dimension.withColumn(
        "_slice", explode(sequence(lit(0), _salt_bucket_count(size) - 1))
    ).drop(size)


def _salt_bucket_count(size: str) -> Column:
    return least(
        ceil(coalesce(size, lit(1)) / ROWS_PER_SLICE), lit(MAX_SALT_BUCKETS)
    ).cast("int")
