"""Vectorised SentencePiece BPE encoding and decoding that matches the library's output on blocks of texts.

The library is only used to load the model. The distinct words of each block are merged in vectorised rounds, and
their token ids are then copied to every occurrence. There is no shuffle, and a task holds the vocabulary and one block.
"""

import os
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from marketlake.llm.arrays import lengths_to_offsets, concat_ranges
from marketlake.llm.batches import (
    binary_array,
    apply_in_blocks,
    code_points,
    flat_bytes,
    list_array,
    select_per_document,
    struct_array,
    sanitized_text,
)
from marketlake.llm.merges import MergeTable

SPACE_MARKER = "▁"

_ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "packed_ids": pa.binary(), "decoded": pa.string()}
)

# Detects unsupported models: one that normalises, collapses whitespace or is not BPE encodes this text differently.
_PROBE_TEXT = "  Unbelievably ﬁne\tＡ̊,   internationalization 12345 \U0001f9ea\n "


class PieceModel:
    """A SentencePiece BPE model with byte fallback, a dummy prefix space and no normalisation."""

    def __init__(self, processor: SentencePieceProcessor):
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.unknown_id = processor.unk_id()
        self.is_byte = np.array(processor.is_byte(all_ids))
        is_text = ~(
            self.is_byte | processor.is_control(all_ids) | processor.is_unknown(all_ids)
        )
        vocab = {
            pieces[piece_id]: piece_id for piece_id in np.flatnonzero(is_text).tolist()
        }
        self.byte_ids = np.flatnonzero(self.is_byte).astype(np.int32)
        if len(self.byte_ids) != 256 or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                "The model must fall back on bytes, and its pieces must not span words."
            )

        self.merges = MergeTable(vocab, np.array(processor.get_score(all_ids)))
        char_to_id = {
            ord(piece.replace(SPACE_MARKER, " ")): piece_id
            for piece, piece_id in vocab.items()
            if len(piece) == 1
        }
        self.letter_ids = np.full(max(char_to_id) + 2, self.unknown_id, np.int32)
        self.letter_ids[list(char_to_id)] = list(char_to_id.values())

        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if has_text else b""
            for piece, has_text in zip(pieces, is_text)
        ]
        self.opens_with_space = np.array(
            [surface.startswith(b" ") for surface in surfaces]
        )
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for value, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([value])
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_bounds = lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, wrapped in the BOS and EOS ids."""
        words, text_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        word_tokens, word_offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_indices]
        ids = word_tokens[concat_ranges(word_offsets[word_indices], lengths)]
        offsets = lengths_to_offsets(lengths)[text_offsets]
        with_bos_eos = np.insert(
            ids,
            np.repeat(offsets, 2)[1:-1],
            np.tile([self.begin_id, self.end_id], len(texts)),
        )
        return list_array(with_bos_eos, offsets + 2 * np.arange(len(offsets)))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null and out-of-vocabulary ids decode as the unknown piece."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.is_byte)), ids, self.unknown_id
        ).astype(np.int64)
        starts = self.surface_bounds[ids]
        lengths = np.diff(self.surface_bounds)[ids]

        non_empty = np.append(np.flatnonzero(lengths), len(ids))
        first_pieces = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        first_pieces = first_pieces[first_pieces < offsets[1:]]
        prefixed_pieces = first_pieces[self.opens_with_space[ids[first_pieces]]]
        starts[prefixed_pieces] += 1
        lengths[prefixed_pieces] -= 1

        data = self.surface_bytes[concat_ranges(starts, lengths)]
        piece_offsets = lengths_to_offsets(lengths)
        try:
            # A control token ends a run of byte pieces, so the bytes on each side of it must be valid UTF-8.
            binary_array(
                data, piece_offsets[np.union1d(offsets, np.flatnonzero(lengths == 0))]
            ).cast(pa.string())
        except pa.ArrowInvalid:
            surfaces = list(
                zip(self.is_byte[ids], binary_array(data, piece_offsets).to_pylist())
            )
            return pa.array(
                [
                    _decode_with_replacement(surfaces[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.string(),
            )
        return binary_array(data, piece_offsets[offsets]).view(pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        encoded = self.encode(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        packed = binary_array(encoded.values.to_numpy().astype("<u4"), 4 * offsets)
        return struct_array(
            _ROUND_TRIP_TYPE, np.diff(offsets), packed, self.decode(encoded)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flat_bytes(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(char_offsets, byte_offsets)
        merged = self.merges.merge(
            self.letter_ids.take(code_points(data), mode="clip"), np.diff(word_offsets)
        )

        unknown = np.flatnonzero(merged == self.unknown_id)
        counts = (merged >= 0).astype(np.int64)
        counts[unknown] = char_offsets[unknown + 1] - char_offsets[unknown]
        ids = np.repeat(merged, counts)
        ids[ids == self.unknown_id] = self.byte_ids[
            data[concat_ranges(char_offsets[unknown], counts[unknown])]
        ]
        return ids, lengths_to_offsets(counts)[word_offsets]


def load_model(file_name: str, model_dir: str | None = None) -> PieceModel:
    """Load a model from a local directory, by default ``$TOKENIZER_DIR``. Unsupported models raise ``ValueError``."""
    processor = SentencePieceProcessor(
        model_file=os.path.join(model_dir or os.environ["TOKENIZER_DIR"], file_name)
    )
    model = PieceModel(processor)
    if model.encode(pa.array([_PROBE_TEXT]))[0].as_py()[1:-1] != processor.encode(
        _PROBE_TEXT
    ):
        raise ValueError(
            f"{file_name} is not a byte-pair model that leaves text as it is."
        )
    return model


def encode(text: Column, model: PieceModel) -> Column:
    """Encode a text column as arrays of token ids. A null or empty text yields only the BOS and EOS ids."""
    valid_text = coalesce(make_valid_utf8(text), lit(""))
    return apply_in_blocks(model.encode, valid_text, pa.list_(pa.int32()))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode arrays of token ids. A null array yields an empty string, and each invalid UTF-8 byte becomes U+FFFD."""
    return apply_in_blocks(model.decode, ids, pa.string())


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian uint32) and the ``decoded`` text for each row.

    A null text is treated as empty. Rows are encoded independently and without truncation, so duplicate rows and
    null ids need no special handling. Empty input returns no rows.
    """
    return select_per_document(
        docs, apply_in_blocks(model.round_trip, sanitized_text(), _ROUND_TRIP_TYPE)
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split before each run of spaces. No piece spans such a boundary."""
    data, offsets = flat_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[1:] &= data != ord(" ")
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _decode_with_replacement(surfaces: list[tuple[bool, bytes]]) -> str:
    runs = (
        b"".join(data for _, data in run)
        for _, run in groupby(surfaces, key=lambda surface: surface[0])
    )
    return re.sub(
        "[\udc80-\udcff]",
        "�",
        "".join(run.decode(errors="surrogateescape") for run in runs),
    )
