"""Exact deduplication using Patricia tries that map each full text to its canonical document.

Each input task first pre-aggregates its duplicates into one partial group per text, so even a text that makes up a
third of the corpus is shuffled only about once per task. Partial groups are partitioned by length and content hash,
then merged. A trie that exceeds its memory limit spills whole subtrees to the shared directory for another pass.
Final groups are joined back to the documents on text digest and input task, a join key that avoids skew.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.batches import (
    BLOCK_SIZE,
    iter_block_slices,
    document_id,
    sanitized_text,
)
from marketlake.llm.selection import broadcast_if_small
from marketlake.llm.trie import ENTRY_BYTES, PatriciaTrie
from marketlake.workspace import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 64 << 20

# Record types: group member, partial group and final group. They share one shuffle so the corpus is read only once.
_MEMBER, _CLAIM, _VERDICT = range(3)
_RECORD_SCHEMA = pa.schema(
    {
        "kind": pa.int8(),
        "digest": pa.binary(),
        "tasks": pa.list_(pa.int32()),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_chars": pa.int32(),
        "copies": pa.int64(),
        "key": pa.binary(),
    }
)


@dataclass(slots=True)
class _Owner:
    """Aggregation state for one text: its canonical row so far, its row count and the input tasks that contain it."""

    digest: bytes
    tasks: list[int]
    doc_id: int | None
    text_hash: int
    n_chars: int
    copies: int

    def rank(self) -> tuple:
        return -self.n_chars, self.doc_id is None, self.doc_id, self.text_hash

    def merge(self, other: "_Owner") -> "_Owner":
        if other.rank() < self.rank():
            self.doc_id, self.text_hash, self.n_chars = (
                other.doc_id,
                other.text_hash,
                other.n_chars,
            )
        self.copies += other.copies
        if other.tasks != self.tasks[-1:]:
            self.tasks += other.tasks
        return self

    def record(self, kind: int, key: bytes | None = None) -> tuple:
        return (
            kind,
            self.digest,
            sorted(set(self.tasks)),
            self.doc_id,
            self.text_hash,
            self.n_chars,
            self.copies,
            key,
        )


def exact_duplicates(
    docs: DataFrame, ignored: bytes = WHITE_SPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each row.

    Texts are duplicates if they are identical after removing the ``ignored`` ASCII characters. ``digest`` is the
    SHA-256 of that normalized text, and ``text_hash`` distinguishes original texts that share an ID. The row with the
    longest original text is canonical, with ties broken by smallest ID, nulls last. Null, empty and blank texts are
    equal. Identical rows each count toward ``group_size`` and get the same result. Texts are compared in full
    regardless of length, and empty input returns no rows.
    """
    text = sanitized_text()
    rows = docs.select(
        spark_partition_id(),
        document_id(),
        xxhash64(text),
        length(text),
        text.cast("binary"),
    )
    records = rows.mapInArrow(
        partial(_deduplicate_partition, ignored=ignored, limit=trie_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )

    kind = col("kind")
    pass_results = []
    repartition_args = []
    while True:
        partition_key = xxhash64(
            "digest",
            when(kind == _MEMBER, struct("doc_id", "tasks")),
            lit(len(pass_results)),
        )
        partitioned = records.repartition(
            *repartition_args, length("key"), partition_key
        )
        pass_results.append(
            materialize(
                partitioned.mapInArrow(
                    partial(_merge_partial_groups, limit=trie_bytes), partitioned.schema
                ),
                "owners",
            )
        )
        records = pass_results[-1].where(kind == _CLAIM)
        (spilled_bytes,) = records.agg(F.sum(length("key") + ENTRY_BYTES)).first()
        if not spilled_bytes:
            break
        repartition_args = [2 * spilled_bytes // trie_bytes + 1]

    task_records = reduce(DataFrame.union, pass_results).withColumn(
        "task", explode("tasks")
    )
    final_groups = task_records.where(kind == _VERDICT).select(
        "digest",
        "task",
        col("doc_id").alias("keep_id"),
        col("text_hash").alias("keep_hash"),
        "copies",
    )
    members = task_records.where(kind == _MEMBER).select(
        "digest", "task", "doc_id", "text_hash"
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return members.join(final_groups, ["digest", "task"]).select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        is_canonical.alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, ignored: bytes = WHITE_SPACE) -> DataFrame:
    """Keep one canonical row per text, with all its columns, even if several rows share its ID and text."""
    duplicates = exact_duplicates(docs, ignored).where(col("group_size") > 1)
    duplicate_counts = duplicates.groupBy("doc_id", "text_hash", "kept").count()
    drop_keys = materialize(
        duplicate_counts.where(~col("kept") | (col("count") > 1)), "surplus"
    )

    keyed_docs = docs.select(
        document_id(),
        xxhash64(sanitized_text()).alias("text_hash"),
        struct("*").alias("row"),
    )
    join_condition = [
        keyed_docs.doc_id.eqNullSafe(drop_keys.doc_id),
        keyed_docs.text_hash == drop_keys.text_hash,
    ]
    deduped = keyed_docs.join(
        broadcast_if_small(drop_keys), join_condition, "left_anti"
    )
    repeated_canonical_keys = drop_keys.where("kept")
    if not repeated_canonical_keys.isEmpty():
        repeated_docs = keyed_docs.join(
            broadcast_if_small(repeated_canonical_keys), join_condition, "left_semi"
        )
        deduped = deduped.union(
            repeated_docs.groupBy("doc_id", "text_hash").agg(
                max_by("row", to_json("row"))
            )
        )
    return deduped.select("row.*")


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], ignored: bytes, limit: int
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple]:
        trie = PatriciaTrie(_Owner.merge)
        for task, doc_id, text_hash, n_chars, text in _iter_rows(batches):
            key = text.translate(None, ignored)
            group = _Owner(
                hashlib.sha256(key).digest(), [task], doc_id, text_hash, n_chars, 1
            )
            yield group.record(_MEMBER)
            trie.insert(key, group)
            if trie.weight > limit:
                yield from (group.record(_CLAIM, key) for key, group in trie.items())
                trie = PatriciaTrie(_Owner.merge)
        yield from (group.record(_CLAIM, key) for key, group in trie.items())

    return _to_record_batches(iter_records())


def _merge_partial_groups(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple]:
        trie = PatriciaTrie(_Owner.merge)
        for record in _iter_rows(batches):
            kind, *fields, key = record
            if kind == _MEMBER or not trie.insert(key, _Owner(*fields)):
                yield record
            while trie.weight > limit and (subtree := trie.spill()):
                yield from (group.record(_CLAIM, key) for key, group in subtree)
        yield from (group.record(_VERDICT) for _, group in trie.items())

    return _to_record_batches(iter_records())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for block_slice in iter_block_slices(batch.columns[-1]):
            yield from zip(
                *(column[block_slice].to_pylist() for column in batch.columns)
            )


def _to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[-1] or b"") + ENTRY_BYTES
        if buffered_bytes > BLOCK_SIZE:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
