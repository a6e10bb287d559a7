"""Change detection between full snapshots of a table with one row per key."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)


def join_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots, nesting non-key columns in ``old`` and ``new`` structs (null if absent)."""

    def nest_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            key, struct(*(name for name in df.columns if name != key)).alias(side)
        )

    return nest_values(old, "old").join(nest_values(new, "new"), key, "full")


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. Deletes carry the old values."""
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        join_snapshots(old, new.select(*old.columns), key)
        .filter(~before.eqNullSafe(after))
        .select(
            key,
            change_type.alias("change_type"),
            coalesce(after, before).alias("values"),
        )
        .select(key, "change_type", "values.*")
    )


def compute_scd2_changes(
    history: DataFrame, snapshot: DataFrame, key: str, as_of: datetime.date
) -> DataFrame:
    """Return the SCD Type 2 versions that a full snapshot closes (``valid_to``) and opens (``valid_from``).

    Upserting them by key and ``valid_from`` brings the history up to date; unchanged rows are not rewritten.
    """
    before = col("old")
    after = col("new")
    effective_date = lit(as_of)
    closed_version = before.withField("valid_to", effective_date)
    new_version = after.withField("valid_from", effective_date).withField(
        "valid_to", lit(None).cast("date")
    )
    current = history.filter(col("valid_to").isNull()).select(
        *snapshot.columns, "valid_from"
    )
    return (
        join_snapshots(current, snapshot, key)
        .filter(~before.dropFields("valid_from").eqNullSafe(after))
        .select(key, inline(array_compact(array(closed_version, new_version))))
    )
