"""Vectorized byte-pair encoding (BPE) merges for batches of words, stored as flat arrays of symbol ids."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from marketlake.llm.arrays import lengths_to_offsets

# The vectorized path takes one round per merge, so its cost is quadratic in word length. Longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 200

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Maps pairs of adjacent pieces to their merged piece and merge rank. Pieces with equal scores share a rank."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1]
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        pieces = np.fromiter(merges.values(), np.int64)
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._pieces = np.append(pieces, -1).astype(np.int32)
        self._ranks = np.append(ranks[pieces], _NO_MERGE).astype(np.int32)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within words of the given lengths. Each piece replaces its first symbol; the rest become -1."""
        merged = np.full(len(symbols), -1, np.int32)
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= MAX_VECTORIZED_WORD_LENGTH
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            merged[start:end] = self._merge_long_word(symbols[start:end].tolist())
        indices = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_in_rounds(symbols[indices], indices, lengths[is_short], merged)
        return merged

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        indices: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge each word's leftmost best-ranked pair per round, moving words with no merges left to ``out``."""
        pairs = self._find(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self._ranks[pairs].astype(np.int64) << 32 | np.arange(len(pairs)),
                offsets[:-1],
            )
            active = best >> 32 != _NO_MERGE
            keep_mask = np.repeat(active, lengths)
            finished = np.flatnonzero(~keep_mask)
            out[indices[finished]] = symbols[finished]

            left = best[active] & 0xFFFFFFFF
            symbols[left] = self._pieces[pairs[left]]
            pairs[left] = -1
            with_next = left[left + 2 < offsets[1:][active]]
            with_prev = left[left > offsets[:-1][active]]
            pairs[with_next] = self._find(symbols[with_next], symbols[with_next + 2])
            pairs[with_prev - 1] = self._find(
                symbols[with_prev - 1], symbols[with_prev]
            )

            keep_mask[left + 1] = False
            keep = np.flatnonzero(keep_mask)
            symbols = symbols[keep]
            indices = indices[keep]
            pairs = pairs[keep]
            lengths = lengths[active] - 1

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge a single word using a heap, in the same merge order as ``_merge_in_rounds``."""
        size, heap, pair_cache = len(symbols), [], {}
        next_index = list(range(1, size + 2))
        prev_index = list(range(-1, size))

        def push_pair(left: int, right: int) -> None:
            if left < 0 or right >= size:
                return
            pair = symbols[left], symbols[right]
            if pair not in pair_cache:
                key = pair[0] << 32 | pair[1]
                row = self._pairs.get_loc(key) if key in self._pairs else -1
                pair_cache[pair] = int(self._ranks[row]), int(self._pieces[row])
            rank, piece = pair_cache[pair]
            if rank != _NO_MERGE:
                heapq.heappush(heap, (rank, left, right, pair, piece))

        for left in range(size - 1):
            push_pair(left, left + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = piece, -1
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_pair(prev_index[left], left)
                push_pair(left, next_index[left])
        return symbols

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge table row for each pair, or -1 (the no-merge sentinel row) if there is none."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
