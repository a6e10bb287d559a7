"""Convert documents to word shingle sets, pruned for a set similarity join.

A shingle is identified by a 64-bit hash, and a set by its size and the 64-bit sum of its shingles, so identical sets
are deduplicated up front. Shingle frequencies are counted across the corpus. A shingle unique to one set cannot add
to any overlap, so it only counts towards the set size, and a set with too many unique shingles cannot match another.

Postings, the (set, shingle) pairs, are shuffled as packed arrays, one row per bucket. The most common shingles would
skew their bucket. They are already known to be shared, so they skip counting and are partitioned by set instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    segment_ids,
    segment_sums,
)
from marketlake.llm.batches import (
    iter_block_slices,
    document_id,
    list_array,
    sanitized_text,
)
from marketlake.llm.words import NOT_SPACE, split_words
from marketlake.workspace import materialize

# Approximate number of postings a task holds in memory at once.
POSTINGS_PER_BUCKET = 2_000_000
MAX_PARTITIONS = 100_000

# A shingle is common if at least this many sets in a batch contain it. Any that overflow the table are counted as usual.
COMMON_IN_BATCH = 8
COMMON_TABLE_SIZE = 200_000

_STATS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "digest", "size", "shingle", "holders")}
)
_PACKED_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "digest": pa.list_(pa.int64()),
        "size": pa.list_(pa.int32()),
        "run": pa.list_(pa.int32()),
        "shingle": pa.list_(pa.int64()),
        "level": pa.list_(pa.int8()),
    }
)
_SETS_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "scanned": pa.float64(),
    }
)

_LEVELS_PER_DOUBLING = 3


class ShingleSets(NamedTuple):
    """``members`` has each row's ``doc_id``, ``digest`` and ``size``; ``owners`` has each set's minimum id, ``set_id``.

    ``joinable`` has the candidate sets for the join: their shared ``shingles``, sorted rarest first in a global
    order, and ``scanned``, the length of the longest posting list among their prefix shingles.
    """

    members: DataFrame
    owners: DataFrame
    joinable: DataFrame


@dataclass
class _Postings:
    digest: np.ndarray
    size: np.ndarray
    shingle: np.ndarray
    level: np.ndarray

    def take(self, indices: np.ndarray) -> "_Postings":
        return _Postings(
            self.digest[indices],
            self.size[indices],
            self.shingle[indices],
            self.level[indices],
        )

    def pack(self, buckets: np.ndarray) -> pa.Table:
        """Pack the postings into one row per bucket, run-length encoding the set digest and size."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        buckets = buckets[order]
        postings = self.take(order)
        bucket_offsets = run_offsets(buckets)
        set_offsets = run_offsets(buckets, postings.digest, postings.size)
        per_run = (
            postings.digest[set_offsets[:-1]],
            postings.size[set_offsets[:-1]],
            np.diff(set_offsets).astype(np.int32),
        )
        columns = [
            list_array(values, np.searchsorted(set_offsets, bucket_offsets))
            for values in per_run
        ]
        columns += [
            list_array(values, bucket_offsets)
            for values in (postings.shingle, postings.level)
        ]
        return pa.table([buckets[bucket_offsets[:-1]], *columns], schema=_PACKED_SCHEMA)


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> ShingleSets:
    """Build the sets of ``width``-word shingles for a join on a Jaccard similarity of at least ``percent``."""
    texts = docs.select(document_id(), sanitized_text().alias("text"))
    stats = materialize(
        texts.mapInArrow(
            partial(_compute_shingle_stats, width=width),
            from_arrow_schema(_STATS_SCHEMA),
        ),
        "sets",
    )
    members = stats.where(col("size").isNotNull()).select("doc_id", "digest", "size")
    valid_members = members.where((col("size") > 0) & col("doc_id").isNotNull())
    representatives = valid_members.groupBy("digest", "size").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )

    shingle_counts = (
        stats.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    top_shingles = (
        shingle_counts.orderBy(desc("holders"), "shingle")
        .limit(COMMON_TABLE_SIZE)
        .toArrow()
    )
    common = pd.Series(
        _frequency_level(top_shingles["holders"].to_numpy()),
        top_shingles["shingle"].to_numpy(),
    )
    n_postings = members.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        n_postings // POSTINGS_PER_BUCKET + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def filter_shared(packed: pa.Table) -> pa.Table:
        shared = _filter_shared_postings(_unpack(packed), common)
        return shared.pack(shared.digest % buckets)

    def assemble(packed: pa.Table, bucket_representatives: pa.Table) -> pa.Table:
        return _assemble_sets(_unpack(packed), bucket_representatives, percent)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Hash partitioning would give some tasks several buckets and others none.
        return df.repartitionById(min(buckets, MAX_PARTITIONS), "bucket").groupBy(
            "bucket"
        )

    bucketed = texts.mapInArrow(
        partial(_partition_postings, width=width, common=common, buckets=buckets),
        from_arrow_schema(_PACKED_SCHEMA),
    )
    grouped_postings = group_by_bucket(
        group_by_bucket(bucketed).applyInArrow(filter_shared, bucketed.schema)
    )
    grouped_ids = group_by_bucket(
        representatives.withColumn("bucket", pmod("digest", lit(buckets)).cast("int"))
    )
    joinable = grouped_postings.cogroup(grouped_ids).applyInArrow(
        assemble, from_arrow_schema(_SETS_SCHEMA)
    )
    return ShingleSets(members, representatives, materialize(joinable, "joinable"))


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their count. Short texts are zero-padded to one shingle."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    counts = np.diff(words.bounds)
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    hashes = mix64(padded)
    for shift in range(1, width):
        hashes = mix64(hashes[:-1] + padded[shift:])

    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct = run_offsets(segment_ids(offsets), shingles)[:-1]
    return shingles[distinct], np.diff(np.searchsorted(distinct, offsets))


def _set_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Table, _Postings]]:
    """Yield document digests and sizes with the postings of their distinct sets, in roughly bucket-sized batches."""

    def flush_buffer() -> tuple[pa.Table, _Postings]:
        ids, shingles, sizes = zip(*buffer)
        buffer.clear()
        shingles, sizes = np.concatenate(shingles), np.concatenate(sizes)
        digests = segment_sums(shingles, lengths_to_offsets(sizes))
        is_first = (
            ~pd.DataFrame({"digest": digests, "size": sizes}).duplicated().to_numpy()
        )
        shingles = shingles[np.repeat(is_first, sizes)]
        set_keys = (
            np.repeat(values[is_first], sizes[is_first])
            for values in (digests, sizes.astype(np.int32))
        )
        members = pa.table(
            {"doc_id": pa.concat_arrays(ids), "digest": digests, "size": sizes}
        )
        return members, _Postings(*set_keys, shingles, np.zeros(len(shingles), np.int8))

    buffer, buffer_size = [], 0
    for batch in batches:
        for rows in iter_block_slices(batch["text"]):
            shingles, sizes = _shingles(batch["text"][rows], width)
            buffer.append((pa.concat_arrays([batch["doc_id"][rows]]), shingles, sizes))
            buffer_size += len(shingles) + len(sizes)
            if buffer_size >= POSTINGS_PER_BUCKET // 2:
                yield flush_buffer()
                buffer_size = 0
    if buffer:
        yield flush_buffer()


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for members, postings in _set_batches(batches, width):
        shingles, set_counts = np.unique(postings.shingle, return_counts=True)
        common = pa.table({"shingle": shingles, "holders": set_counts}).filter(
            set_counts >= COMMON_IN_BATCH
        )
        yield from pa.concat_tables(
            [members, common], promote_options="default"
        ).to_batches()


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, common: pd.Series, buckets: int
) -> Iterator[pa.RecordBatch]:
    for _, postings in _set_batches(batches, width):
        is_common = common.index.get_indexer(postings.shingle) >= 0
        yield from postings.pack(
            np.where(is_common, postings.digest, postings.shingle) % buckets
        ).to_batches()


def _unpack(packed: pa.Table) -> _Postings:
    digest, size, run_lengths, shingle, level = (
        pc.list_flatten(column).to_numpy() for column in packed.columns[1:]
    )
    return _Postings(
        np.repeat(digest, run_lengths), np.repeat(size, run_lengths), shingle, level
    )


def _filter_shared_postings(postings: _Postings, common: pd.Series) -> _Postings:
    """Keep the postings of shingles that occur in more than one distinct set, and assign their frequency levels."""
    postings.level = np.append(common.to_numpy(), np.int8(0))[
        common.index.get_indexer(postings.shingle)
    ]
    duplicates = _duplicate_indices(postings.shingle)
    duplicates = duplicates[postings.level[duplicates] == 0]
    offsets = run_offsets(postings.shingle[duplicates])
    set_keys = postings.digest[duplicates] + postings.size[duplicates]
    is_shared = np.minimum.reduceat(set_keys, offsets[:-1]) != np.maximum.reduceat(
        set_keys, offsets[:-1]
    )
    postings.level[duplicates] = np.repeat(
        is_shared * _frequency_level(np.diff(offsets)), np.diff(offsets)
    )
    return postings.take(np.flatnonzero(postings.level))


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once, grouped by value."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    return order[np.append(equals_next, False) | np.append(False, equals_next)]


def _assemble_sets(
    postings: _Postings, representatives: pa.Table, percent: int
) -> pa.Table:
    postings = postings.take(
        np.lexsort((postings.shingle, postings.level, postings.size, postings.digest))
    )
    postings = postings.take(
        run_offsets(postings.digest, postings.size, postings.shingle)[:-1]
    )
    offsets = run_offsets(postings.digest, postings.size)
    digests = postings.digest[offsets[:-1]]
    sizes = postings.size[offsets[:-1]].astype(np.int64)
    representative_keys = pd.MultiIndex.from_arrays(
        [representatives["digest"].to_numpy(), representatives["size"].to_numpy()]
    )
    representative_rows = representative_keys.get_indexer(
        pd.MultiIndex.from_arrays([digests, sizes])
    )

    min_overlap = -(-percent * sizes // 100)
    selected = np.flatnonzero(
        (np.diff(offsets) >= min_overlap) & (sizes > 1) & (representative_rows >= 0)
    )
    lengths = np.diff(offsets)[selected]
    shingles = list_array(
        postings.shingle[concat_ranges(offsets[selected], lengths)],
        lengths_to_offsets(lengths),
    )
    max_list_lengths = 2 ** (
        postings.level[offsets[selected + 1] - min_overlap[selected]]
        / _LEVELS_PER_DOUBLING
    )
    return pa.table(
        [
            representatives["set_id"].to_numpy()[representative_rows[selected]],
            sizes[selected],
            shingles,
            max_list_lengths,
        ],
        schema=_SETS_SCHEMA,
    )


def _frequency_level(holders: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(holders) * _LEVELS_PER_DOUBLING, 127).astype(np.int8)
