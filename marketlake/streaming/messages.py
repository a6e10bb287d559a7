"""Encode and decode order-item messages (one JSON object per item) in both streaming and batch DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json, when

from marketlake.functions.dates import iso_day
from marketlake.functions.json_objects import parse_objects
from marketlake.plans import silver
from marketlake.schemas import ITEM_MESSAGE

# Defaults that the producer writes for missing values, by data type.
SENDER_DEFAULTS = {"bigint": 0, "int": 0, "double": 0.0, "string": "", "boolean": False}
ID_FIELDS = ("order_item_id", "order_id")


def encode(items: DataFrame) -> DataFrame:
    """Serialize each row as a UTF-8 JSON object in ``payload``."""
    return items.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload")
    )


def parse_raw_fields(messages: DataFrame) -> DataFrame:
    """Parse each message into columns, keeping the data types of the message schema."""
    return (
        parse_objects(messages, "payload", ITEM_MESSAGE, "item")
        .select("item.*")
        .select(*ITEM_MESSAGE)
    )


def decode(
    messages: DataFrame,
    fields: Iterable[str] = ITEM_MESSAGE,
    keep: Iterable[Column | str] = ("msg_offset",),
) -> DataFrame:
    """Decode each message into the ``keep`` columns followed by ``fields``, with ``order_date`` parsed as a date.

    Unparseable values become null, and no message is dropped. Only the requested fields are converted.
    """
    schema = {name: ITEM_MESSAGE[name] for name in fields}
    return parse_objects(messages, "payload", schema, "item").select(
        *keep, *_landed_fields(schema)
    )


def silver_items(
    messages: DataFrame,
    fields: Iterable[str] = ITEM_MESSAGE,
    keep: Iterable[str] = ("msg_offset",),
) -> DataFrame:
    """Decode the messages that have both ids and cast ``fields`` to their silver types. Duplicates are kept."""
    return silver.ORDER_ITEMS.typed(
        decode(messages, dict.fromkeys((*ID_FIELDS, *fields)), keep)
    )


def decode_with_reason(messages: DataFrame) -> DataFrame:
    """Like ``decode``, but include the payload and a ``reason`` naming the first failed validation, if any."""
    item = col("item")
    reason = (
        when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(~item["well_formed"], "not_json_object")
        .when(item["mistyped"], "mistyped_field")
        .when(
            ~(is_valid_id(item["order_id"]) & is_valid_id(item["order_item_id"])),
            "missing_id",
        )
        .when(
            (item["order_date"] != "") & iso_day(item["order_date"]).isNull(),
            "bad_date",
        )
    )
    parsed = parse_objects(messages, "payload", ITEM_MESSAGE, "item")
    return parsed.select(
        "msg_offset", reason.alias("reason"), "payload", *_landed_fields(ITEM_MESSAGE)
    )


def is_valid_id(value: Column) -> Column:
    """Return whether an id is neither null nor the producer's sentinel for a missing value."""
    return value.isNotNull() & (value != SENDER_DEFAULTS["bigint"])


def _landed_fields(names: Iterable[str]) -> list[Column]:
    item = col("item")
    return [
        (iso_day(item[name]) if name == "order_date" else item[name]).alias(name)
        for name in names
    ]
