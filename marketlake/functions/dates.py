"""Date parsing expressions. Invalid dates return null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds, when

SECONDS_PER_DAY = 86_400

# Spark's cast also accepts yyyy, yyyy-MM, signed years and year 0; these patterns reject them.
LENIENT_DAY = r"^ *(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]|\z)"
ISO_DAY = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def lenient_day(text: Column) -> Column:
    """Parse a yyyy-M-d date, ignoring surrounding spaces and any suffix that starts with a space or T."""
    return when(text.rlike(LENIENT_DAY), text.try_cast("date"))


def iso_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(ISO_DAY), text.try_cast("date"))


def day_column(df: DataFrame, col_name: str) -> Column:
    """Return the column as a date. Date columns are not cast, which preserves predicate pushdown."""
    return (
        col(col_name)
        if dict(df.dtypes)[col_name] == "date"
        else lenient_day(col(col_name).cast("string"))
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
