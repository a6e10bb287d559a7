"""Exact similarity join within a tile, a bounded group of sets that fits in one task's memory."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.arrays import lengths_to_offsets, run_offsets, segment_ids

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})

_LISTS_PER_BATCH = 1024


def find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Link each set flagged in ``probes`` to the tile's sets with a Jaccard similarity of at least ``percent``.

    Returns the connected components as at most one edge per set, pointing to the minimum id in its component.
    """
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    probes = np.flatnonzero(tile["probes"].to_numpy())
    roots = np.arange(len(ids))
    for probe, overlaps in zip(probes, _count_overlaps(tile["shingles"], probes)):
        matched_roots = roots[
            overlaps * np.int64(100 + percent) >= percent * (sizes + sizes[probe])
        ]
        if (matched_roots != roots[probe]).any():
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[matched_roots] = merge_mask[roots[probe]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    is_non_root = ids != ids[roots]
    return pa.table([ids[is_non_root], ids[roots[is_non_root]]], schema=EDGE_SCHEMA)


def _count_overlaps(sets: pa.ChunkedArray, probes: np.ndarray) -> np.ndarray:
    """Count the shingles each probe shares with every other set, scanning the tile's posting lists in batches."""
    shingles = pc.list_flatten(sets).to_numpy()
    order = np.argsort(shingles)
    set_indices = segment_ids(
        lengths_to_offsets(pc.list_value_length(sets).to_numpy())
    )[order]
    lengths = np.diff(run_offsets(shingles[order]))
    set_indices = set_indices[np.repeat(lengths > 1, lengths)]
    offsets = lengths_to_offsets(lengths[lengths > 1])

    overlaps = np.zeros((len(probes), len(sets)), np.int32)
    for start in range(0, len(offsets) - 1, _LISTS_PER_BATCH):
        batch_offsets = offsets[start : start + _LISTS_PER_BATCH + 1]
        incidence = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        incidence[
            set_indices[batch_offsets[0] : batch_offsets[-1]],
            segment_ids(batch_offsets),
        ] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int32)
    return overlaps
