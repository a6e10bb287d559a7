"""Column profiling: completeness and distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from marketlake.functions.money import total
from marketlake.functions.text import empty_as_null
from marketlake.schemas import quoted

# 2^14 registers give HyperLogLog a standard error of 0.8%, in at most 16 KB.
SKETCH_BITS = 14


def exact_profile(df: DataFrame) -> DataFrame:
    """Count each column's rows, populated values (neither null nor empty) and distinct populated values in one scan."""
    values = array(*(_as_text(name, dtype) for name, dtype in df.dtypes))
    frequencies = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count placeholder per column so that the columns of an empty table still appear in the profile.
    placeholders = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"),
        lit(None).cast("string").alias("value"),
        lit(0).alias("count"),
    )
    return (
        frequencies.unionByName(placeholders)
        .groupBy(lit(df.columns)[col("position")].alias("column_name"))
        .agg(
            total("count").alias("row_count"),
            total(when(col("value").isNotNull(), col("count"))).alias("filled_count"),
            count("value").alias("distinct_count"),
        )
    )


def approx_profile(df: DataFrame, group_by: Column) -> DataFrame:
    """Compute exact row and missing counts and an approximate distinct count for each group and column.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    profiles = []
    for name, dtype in df.dtypes:
        value = _comparable(name, dtype)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("missing_count"),
                hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    grouped = df.groupBy(group_by).agg(array(*profiles).alias("profiles"))
    return grouped.select("*", inline("profiles")).drop("profiles")


def _comparable(name: str, dtype: str) -> Column:
    value = col(quoted(name))
    if dtype == "string":
        return empty_as_null(value)
    # Adding zero normalizes -0.0 to 0.0, so the two are not counted as distinct values.
    return value + 0.0 if dtype in ("float", "double") else value


def _as_text(name: str, dtype: str) -> Column:
    return _comparable(name, dtype).cast("string")
