"""Deterministic, size-limited samples of full texts for training the classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from marketlake.llm.batches import sanitized_text
from marketlake.workspace import materialize

MAX_LABELS = 1_000


def fold_id(n_folds: int) -> Column:
    """Assign each row to a fold by hashing its ``doc_id``. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sampling_key() -> Column:
    """Hash ``doc_id`` to a number in [0, 1), so that a retried task samples the same rows."""
    return shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 11) / float(1 << 53)


def sample_texts(
    docs: DataFrame, max_rows: int, max_bytes: int, label: Column | None = None
) -> pa.Table:
    """Sample distinct ``label`` and ``text`` rows in a deterministic order, up to ``max_rows`` and ``max_bytes``.

    Both limits are totals, split equally across labels. Rows with a null label are dropped.
    """
    label = lit("") if label is None else label.cast("string")
    labelled = docs.select(
        label.alias("label"),
        sampling_key().alias("lot"),
        sanitized_text().alias("text"),
    ).dropna(subset="label")
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} labels.")
    rows_per_label, bytes_per_label = (
        limit // max(len(label_counts), 1) for limit in (max_rows, max_bytes)
    )

    sampled = labelled.where(
        col("lot")
        < _lookup_by_label(
            {name: rows_per_label / count for name, count in label_counts}
        )
    )
    sampled = sampled.select(
        "label",
        xxhash64("text").alias("turn"),
        octet_length("text").alias("bytes"),
        "text",
    )
    sampled = materialize(
        sampled.where(col("bytes") <= bytes_per_label).distinct(), "sample"
    )

    sizes = (
        sampled.drop("text")
        .orderBy("turn", "label")
        .limit(2 * max_rows)
        .toArrow()
        .to_pandas()
    )
    by_label = sizes.groupby("label")["bytes"]
    within_limits = sizes[
        (by_label.cumsum() <= bytes_per_label) & (by_label.cumcount() < rows_per_label)
    ]
    selected = sampled.where(
        col("turn")
        <= _lookup_by_label(within_limits.groupby("label")["turn"].max().to_dict())
    )
    return (
        selected.toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
        .select(["label", "text"])
    )


def _lookup_by_label(values: dict[str, float]) -> Column:
    if not values:
        return lit(None)
    return try_element_at(
        create_map(*(lit(part) for pair in values.items() for part in pair)),
        col("label"),
    )
