"""Column expressions for CSV record parsing, field casting and type inference."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_csv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    substring,
    when,
)

from marketlake.functions.dates import iso_day
from marketlake.schemas import to_ddl

# The exports follow RFC 4180: quotes are escaped by doubling, and backslashes and surrounding spaces are literal.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Inference is stricter than parsing: a leading zero or plus sign indicates a code or phone number, not a quantity.
PLAIN_INTEGER = r"-?(0|[1-9][0-9]{0,17})"
TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def split_record(record: Column, field_names: Iterable[str]) -> Column:
    """Parse a CSV record into a struct of strings. Missing fields are null and extra fields are ignored."""
    return from_csv(record, to_ddl(dict.fromkeys(field_names, "string")), DIALECT)


def field_count(record: Column) -> Column:
    return regexp_count(regexp_replace(record, QUOTED_FIELD, ""), lit(",")) + 1


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to the given Spark type, returning null if it is empty or malformed.

    Booleans accept boolean strings or integers, where nonzero is true.
    """
    if data_type in ("int", "bigint"):
        return parse_strict_number(text, data_type)
    value = when(text != "", text.try_cast(data_type))
    return (
        coalesce(parse_strict_number(text, data_type), value)
        if data_type == "boolean"
        else value
    )


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Parse a numeric literal, returning null on other input or overflow. For booleans, nonzero integers are true."""
    if data_type == "boolean":
        return parse_strict_number(text, "bigint") != 0
    number = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), number)
    return when(text.rlike(INTEGER), number)


def type_inference_checks(text: Column) -> dict[str, Column]:
    """Return predicates testing whether a non-empty string matches each inferable type, in order of precedence."""
    has_date_prefix = iso_day(substring(text, 1, 10)).isNotNull()
    return {
        "integer": text.rlike(rf"^{PLAIN_INTEGER}\z"),
        "double": text.rlike(rf"^{PLAIN_INTEGER}(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"),
        "date": (length(text) == 10) & has_date_prefix,
        "timestamp": text.rlike(rf"^[0-9-]{{10}}( {TIME_OF_DAY})?\z") & has_date_prefix,
    }
