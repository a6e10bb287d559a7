"""Publish order-item CSV exports to the item topic."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim

from marketlake.functions.csv_records import split_record, parse_strict_number
from marketlake.functions.evaluation import once
from marketlake.schemas import ITEM_MESSAGE
from marketlake.sources.csv_exports import with_record
from marketlake.sources.protocols import Sink, Topic
from marketlake.streaming.messages import ID_FIELDS, SENDER_DEFAULTS, encode


def split_records(
    lines: DataFrame, header: Collection[str] = ITEM_MESSAGE, default_ids: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into typed items and raw lines rejected for a malformed or overflowing number.

    Fields that are empty or not in ``header`` get the producer's defaults. If ``default_ids`` is false, missing ids
    stay null, so downstream cleaning drops those items instead of merging them all under id 0.
    """
    fields = {
        name: col("_fields")[name] if name in header else lit("")
        for name in ITEM_MESSAGE
    }
    numeric_cols = [name for name, dtype in ITEM_MESSAGE.items() if dtype != "string"]
    typed_cols = [
        (
            parse_strict_number(trim(fields[name]), dtype)
            if name in numeric_cols
            else fields[name]
        ).alias(name)
        for name, dtype in ITEM_MESSAGE.items()
    ]
    records = (
        with_record(lines)
        .withColumn("_fields", once(split_record(col("record"), header)))
        .withColumn("_values", once(struct(*typed_cols)))
    )

    values = col("_values")
    parse_failures = (
        (coalesce(fields[name], lit("")) != "") & values[name].isNull()
        for name in numeric_cols
    )
    is_malformed = reduce(operator.or_, parse_failures)
    defaults = {name: SENDER_DEFAULTS[dtype] for name, dtype in ITEM_MESSAGE.items()}
    if not default_ids:
        defaults |= dict.fromkeys(ID_FIELDS)
    filled_cols = [
        coalesce(values[name], lit(default)).alias(name)
        for name, default in defaults.items()
    ]
    return records.filter(~is_malformed).select(*filled_cols), records.filter(
        is_malformed
    ).select(*lines.columns)


def publish_order_items(
    lines: DataFrame,
    topic: Topic,
    reject_sink: Sink,
    header: Collection[str] = ITEM_MESSAGE,
    default_ids: bool = True,
) -> None:
    """Publish one unkeyed message per valid record and store the rejected lines. Blocks until delivery completes.

    Rejected lines are written first because that write is idempotent and publishing is not.
    """
    items, rejected = split_records(lines, header, default_ids)
    reject_sink.replace(rejected)
    topic.publish(encode(items))
