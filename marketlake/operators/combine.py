"""Schema alignment, unions and upserts for tables whose columns may differ in order and type."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from marketlake.functions.dates import day_column
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.schemas import Columns, quoted


def align_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    Missing columns and values that cannot be cast become null. Date strings are parsed leniently.
    """
    dtypes = dict(df.dtypes)
    return df.select(
        *(
            _cast_column(df, name, dtypes.get(name), dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def align_to_schema_strict(
    df: DataFrame, schema: Columns, lenient_columns: Collection[str] = ()
) -> DataFrame:
    """Like ``align_to_schema``, but raise an error on extra columns and on failed or lossy casts.

    The cast check skips ``lenient_columns`` and dates, since an unparseable date is treated as null everywhere.
    """
    dtypes = dict(df.dtypes)
    if extra_columns := [name for name in dtypes if name not in schema]:
        raise ValueError(
            f"The stored table has no column {', '.join(extra_columns)}. Load it in full to add columns."
        )

    def cast_or_raise(name: str, dtype: str) -> Column:
        original = col(quoted(name))
        converted = _cast_column(df, name, dtypes.get(name), dtype)
        if (
            dtypes.get(name, dtype) == dtype
            or dtype in ("date", "string")
            or name in lenient_columns
        ):
            return converted
        is_valid = (
            converted.isNotNull()
            if dtypes[name] == "string"
            else converted.try_cast(dtypes[name]) == original
        )
        cast_error = raise_error(
            lit(f"A value of {name} does not fit the stored type {dtype}.")
        )
        return when(original.isNull() | is_valid, converted).otherwise(cast_error)

    return df.select(
        *(cast_or_raise(name, dtype).alias(name) for name, dtype in schema.items())
    )


def _cast_column(
    df: DataFrame, name: str, source_type: str | None, target_type: str
) -> Column:
    if source_type == target_type:
        return col(quoted(name))
    if source_type is None:
        return lit(None).cast(target_type)
    return (
        day_column(df, name)
        if target_type == "date"
        else col(quoted(name)).try_cast(target_type)
    )


def union_with_source(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union tables by column name, prepending a ``label`` column that identifies each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label), "*") for name, df in tables.items()),
    )


def upsert_by_key(
    base: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``base`` in a single shuffle, returning one row per key. Updates take precedence."""
    combined = base.withColumn("_layer", lit(0)).unionByName(
        updates.withColumn("_layer", lit(1))
    )
    return deduplicate_by_key(combined, keys, ["_layer"]).drop("_layer")
