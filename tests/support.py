"""Helpers for building small inputs and comparing results."""

import datetime
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.schemas import Columns

EXTRACT_COLUMNS = schemas.BY_ENTITY | {
    "order_items_later": schemas.ORDER_ITEMS,
    "customers_later": schemas.CUSTOMERS,
    "item_messages": schemas.ENVELOPE,
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "entity": "string",
        "line_text": "string",
    },
    "app_users": {"user_id": "string", "name": "string", "email": "string"},
    "topic_records": schemas.PARTITION_RECORD,
    "refund_claims": {
        "claim_id": "bigint",
        "order_item_id": "bigint",
        "claim_date": "string",
        "decision": "string",
    },
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

VALID_ITEM = {
    "order_item_id": 1,
    "order_id": 1,
    "product_id": "P1",
    "quantity": 1,
    "unit_price": 10.0,
    "unit_price_after_discount": 10.0,
    "line_total": 10.0,
    "discount_percent": 0.0,
    "commission_amount": 1.0,
    "maintenance_amount": 0.5,
    "shipping_fee_item": 2.0,
    "estimated_delivery_start": "2025-03-02",
    "estimated_delivery_end": "2025-03-04 00:00:00",
    "item_status": "Completed",
    "is_campaign": False,
    "product_campaign_id": None,
    "customer_id": "C1",
    "order_date": "2025-03-01",
}

FIRST_SENT_AT = datetime.datetime(2025, 3, 1)

day = datetime.date.fromisoformat


def item(order_item_id: int | None, **overrides) -> dict:
    """Build a raw order item from valid defaults and the given field overrides."""
    return VALID_ITEM | {"order_item_id": order_item_id} | overrides


def sent_at(minutes: float) -> datetime.datetime:
    """Return the time ``minutes`` after the first message as a naive UTC datetime, as in collected results."""
    return FIRST_SENT_AT + datetime.timedelta(minutes=minutes)


def message(offset: int, payload: dict | bytes | None, minutes: float = 0) -> dict:
    body = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "msg_time": sent_at(minutes).replace(tzinfo=datetime.UTC),
        "payload": body,
    }


def record(
    partition: int,
    offset: int,
    payload: dict | bytes | None,
    minutes: float,
    delay: float = 0,
) -> dict:
    """Build a topic partition record whose append time is ``delay`` minutes after its event time."""
    append_time = sent_at(minutes + delay).replace(tzinfo=datetime.UTC)
    return message(offset, payload, minutes) | {
        "msg_partition": partition,
        "append_time": append_time,
    }


def arrow_table(columns: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing values with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def write_extracts(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write Parquet extracts to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in EXTRACT_COLUMNS.items():
        pq.write_table(
            arrow_table(columns, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in EXTRACT_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls first and timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
