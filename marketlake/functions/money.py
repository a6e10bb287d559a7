"""Exact arithmetic on monetary amounts. Sums use decimals, so results don't depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MONEY = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Round half-up to cents, returning null for non-finite amounts or on overflow."""
    return amount.try_cast(MONEY)


def round_to_cents(amount: Column) -> Column:
    """Round a double like ``to_money``, returning a double. Skips the decimal cast for whole cents, the common case."""
    is_whole_cents = (F.abs(amount) < 1e13) & (rint(amount * 100) / 100 == amount)
    return when(is_whole_cents, amount).otherwise(to_money(amount).cast("double"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-up to two places; null if the denominator is 0."""
    return (
        F.round(
            try_divide(
                numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
            ),
            4,
        )
        * 100
    )


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for dashboards. Apply only after all arithmetic and comparisons."""
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
