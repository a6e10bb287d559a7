"""Vectorised word tokenization and hashing for a batch of texts, without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlake.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from marketlake.llm.batches import flat_bytes


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``; ``bounds`` holds the word offsets that delimit each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining = np.repeat(self.lengths, chunk_counts) - offsets
        chunks = self._replace(
            starts=np.repeat(self.starts, chunk_counts) + offsets, lengths=remaining
        ).first_eight_bytes()
        prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining.view(np.uint64)))
        return np.diff(
            prefix_sums[lengths_to_offsets(chunk_counts)[1:] - 1], prepend=np.uint64(0)
        )

    def first_eight_bytes(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of bytes in the ``word_bytes`` byte class."""
    data, text_offsets = flat_bytes(texts)
    in_word = np.concatenate([[False], byte_class_mask(data, word_bytes), [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word & ~prev_in_word
    is_end = prev_in_word & ~next_in_word
    is_start[text_offsets], is_end[text_offsets] = (
        next_in_word[text_offsets],
        prev_in_word[text_offsets],
    )
    starts = np.flatnonzero(is_start)
    return Words(
        data,
        starts,
        np.flatnonzero(is_end) - starts,
        np.searchsorted(starts, text_offsets),
    )
