"""Ranks, running totals and exact quantiles over a whole table, without shuffling it into a single partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    spark_partition_id,
)

from marketlake.functions.money import total
from marketlake.workspace import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in the ``rank`` column.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum of each measure, including the current row. ``order_by`` must have no ties.

    Rows are range-partitioned. Each partition is summed independently and offset by the total of the preceding
    partitions, so only one row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    sums = partitioned.groupBy("_range").agg(
        *(total(value).alias(name) for name, value in measures.items())
    )
    partition_totals = sorted(sums.collect(), key=lambda row: row["_range"])
    partition_ids = lit([row["_range"] for row in partition_totals]).cast("array<int>")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    running_totals = {}
    for name, dtype in sums.drop("_range").dtypes:
        offsets = list(accumulate((row[name] for row in partition_totals), initial=0))[
            :-1
        ]
        offset = map_from_arrays(partition_ids, lit(offsets).cast(f"array<{dtype}>"))[
            col("_range")
        ]
        running_totals[name] = offset + coalesce(
            F.sum(measures[name]).over(window), lit(0)
        )
    return partitioned.withColumns(running_totals).drop("_range")


def exact_quantiles(
    df: DataFrame, columns: Sequence[Column], probabilities: Sequence[Fraction]
) -> list[list]:
    """Return each column's values at ascending rank ``ceil(p * row_count)`` for every probability ``p``.

    Columns must be numeric and contain no nulls. Duplicate values are aggregated before ranking. ``df`` is scanned
    twice, so it should be materialized.
    """
    row_count = df.count()
    if not row_count:
        return [[] for _ in columns]

    # Rank all columns in a single sequence, where each column occupies ``row_count`` consecutive ranks.
    ranks = [
        [index * row_count + max(1, ceil(p * row_count)) for p in probabilities]
        for index in range(len(columns))
    ]
    counts = (
        df.select(posexplode(array(*columns)).alias("column", "value"))
        .groupBy("column", "value")
        .count()
    )
    ranked = with_running_totals(counts, ["column", "value"], {"last": col("count")})
    first_rank = col("last") - col("count") + 1
    last_rank = col("last")
    target_ranks = lit([rank for column_ranks in ranks for rank in column_ranks])
    matched_ranks = F.filter(
        target_ranks, lambda rank: rank.between(first_rank, last_rank)
    )
    value_by_rank = dict(ranked.select(explode(matched_ranks), "value").collect())
    return [[value_by_rank[rank] for rank in column_ranks] for column_ranks in ranks]
