"""Pass columns to NumPy code in size-bounded blocks. A value is never truncated or split across blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_SIZE = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_per_document(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of the ``result`` struct, which is evaluated once per row."""
    return docs.select(document_id(), result.alias("result")).select(
        "doc_id", "result.*"
    )


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a string or array column as an Arrow UDF. It must return one value per input value."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_blocks(batch))

    return arrow_udf(map_blocks, from_arrow_type(return_type))(column)


def iter_blocks(values: pa.Array) -> Iterator[pa.Array]:
    return (values[block_slice] for block_slice in iter_block_slices(values))


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices covering at most ``BLOCK_SIZE`` bytes or list elements. An oversized value gets its own slice."""
    offsets, start = _offsets(values), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BLOCK_SIZE, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, along with their offsets."""
    offsets = _offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(struct_type: pa.StructType, *columns) -> pa.Array:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)
