"""Strict parsing of JSON objects.

By default, Spark's parser ignores content after the first value, repairs invalid UTF-8, and returns null for both
missing fields and type mismatches. These expressions detect those cases.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get_json_object,
    is_valid_utf8,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from marketlake.functions.evaluation import once
from marketlake.schemas import Columns, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
STRING_MARKER = "s"
NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_CORRUPT_RECORD_COLUMN = "_unparsed"


def single_json_text(payload: Column) -> Column:
    """Return the payload as a string if it is valid UTF-8 with no content after its first JSON object, else null.

    A payload whose only closing brace is its last byte has no trailing content. Any other payload is parsed inside
    an array with its hash appended as a sentinel, which is the second element only if the payload is a single value.
    """
    text = payload.cast("string")
    is_flat = ~substring(payload, 1, length(payload) - 1).cast("string").contains("}")
    sentinel = xxhash64(payload).cast("string")
    is_single_value = (
        get_json_object(concat(lit("["), text, lit(","), sentinel, lit("]")), "$[1]")
        == sentinel
    )
    return when(is_valid_utf8(text) & (is_flat | is_single_value), text)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with a marker so "1" and 1 stay distinct when parsed as strings."""
    return regexp_replace(text, STRING_TOKEN, f'"{STRING_MARKER}$1"')


def parse_objects(
    df: DataFrame, payload_col: str, schema: Columns, output_col: str
) -> DataFrame:
    """Add a struct column with the payload's top-level fields and the flags ``well_formed`` and ``mistyped``.

    Duplicate keys use the last value. A numeric or boolean field with the wrong JSON type becomes null without
    affecting other fields. All fields are null unless the payload is a single well-formed object. Only payloads that
    fail the typed parse are parsed a second time, to classify the error.
    """
    non_string_fields = {
        name: data_type for name, data_type in schema.items() if data_type != "string"
    }
    text = col("_text")
    typed = col("_typed")
    marked = col("_marked")
    typed_parse_ok = typed[_CORRUPT_RECORD_COLUMN].isNull()
    well_formed = typed.isNotNull() & marked[_CORRUPT_RECORD_COLUMN].isNull()

    values = {name: typed[name] for name in schema}
    mistyped = lit(False)
    for name, data_type in non_string_fields.items():
        token = marked[STRING_MARKER + name]
        value = _cast_token(token, data_type)
        values[name] = when(typed_parse_ok, values[name]).otherwise(value)
        mistyped |= token.isNotNull() & value.isNull()

    parsed = struct(
        *(when(well_formed, value).alias(name) for name, value in values.items()),
        well_formed.alias("well_formed"),
        mistyped.alias("mistyped"),
    )
    token_schema = {STRING_MARKER + name: "string" for name in schema}
    return (
        df.withColumn("_text", once(single_json_text(col(payload_col))))
        .withColumn("_typed", once(_parse(_quote_numbers(text, schema), schema)))
        .withColumn(
            "_marked",
            once(when(~typed_parse_ok, _parse(mark_strings(text), token_schema))),
        )
        .withColumn(output_col, parsed)
        .drop("_text", "_typed", "_marked")
    )


def field_types(payload: Column) -> Column:
    """Return a (``field_name``, ``json_type``) struct per top-level field, in order and including duplicate keys."""
    fields = from_json(
        mark_strings(single_json_text(payload)),
        "map<string,string>",
        STRICT_JSON_OPTIONS,
    )
    return transform(
        map_entries(fields),
        lambda field: struct(
            substr(field["key"], lit(len(STRING_MARKER) + 1)).alias("field_name"),
            _token_type(field["value"]).alias("json_type"),
        ),
    )


def _quote_numbers(text: Column, schema: Columns) -> Column:
    """Quote numbers in string fields so the parser does not reformat them, e.g. 1e2 as 100.0."""
    key_pattern = "|".join(
        re.escape(name) for name, data_type in schema.items() if data_type == "string"
    )
    return (
        regexp_replace(
            text, rf'("(?:{key_pattern})"\s*+:\s*+)({NUMBER_TOKEN})', '$1"$2"'
        )
        if key_pattern
        else text
    )


def _parse(text: Column, schema: Columns) -> Column:
    options = STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    return from_json(
        text, to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}), options
    )


def _cast_token(token: Column, data_type: str) -> Column:
    if data_type == "boolean":
        return when(token.isin("true", "false"), token == "true")
    return token.try_cast(data_type)


def _token_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(token.startswith(STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )
