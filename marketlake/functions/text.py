"""Column expressions for string normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, regexp_replace, trim, when


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode case mapping, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no @."""
    return when(text.contains("@"), lower_case(trim(text)))


def phone_digits(text: Column) -> Column:
    """Extract the digits of a phone number, preserving leading zeros. Returns null if there are none."""
    return empty_as_null(regexp_replace(text, "[^0-9]", ""))
