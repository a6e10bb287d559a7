"""Language identification with averaged hashed subword embeddings and a linear softmax (Joulin et al., 2016).

The model is trained with SGD on a bounded sample, split into fragments so that training also covers short texts.
Part of the sample is held out to calibrate a length-dependent softmax temperature and a rejection threshold. Text
that mixes known languages has low document-level but high word-level confidence, so it is not rejected. Inference
reads every document in full and needs no shuffle.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketlake.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from marketlake.llm.batches import (
    iter_blocks,
    apply_in_blocks,
    code_points,
    select_per_document,
    struct_array,
    sanitized_text,
)
from marketlake.llm.samples import sample_texts
from marketlake.llm.words import LETTERS, Words, split_words

UNDETERMINED = "und"

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 8 << 20

# Minimum accuracy on the calibration fragments that are not rejected.
TARGET_ACCURACY = 0.98
# A text is also rejected when less than this fraction of its characters appear in the sample.
MIN_KNOWN_CHARACTER_RATIO = 0.5

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_FRAGMENT_WORDS = 48
FRAGMENT_CHARACTERS = 1_000
FRAGMENTS_PER_STEP = 64
MIN_STEPS = 600
LEARNING_RATE = 2.0
CALIBRATION_EVERY = 8

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_NO_SUBWORD = 1 << BUCKET_BITS


class _TextScores(NamedTuple):
    """Per-text logits, subword count, mean word score and fraction of known characters."""

    logits: np.ndarray
    lengths: np.ndarray
    word_score: np.ndarray
    known_share: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    characters: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    least_score: float = 0.0

    def predict(self, texts: pa.Array) -> pa.Array:
        logits, lengths, word_score, known_ratio = self.evidence(texts)
        probabilities = self.probabilities(logits, lengths)
        determined = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], object)[
            np.where(determined, probabilities.argmax(1), -1)
        ]
        unknown_script = known_ratio < MIN_KNOWN_CHARACTER_RATIO
        scores = (
            determined * probabilities.max(1) * np.where(unknown_script, known_ratio, 1)
        )
        low_confidence = np.maximum(scores, word_score) < self.least_score
        return struct_array(
            _PREDICTION_TYPE,
            labels,
            scores,
            ~determined | unknown_script | low_confidence,
        )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * lengths[:, None] ** self.length_power)

    def evidence(self, texts: pa.Array) -> _TextScores:
        """Compute the scores of each text, embedding each distinct word in the block only once."""
        words = _words(texts)
        word_ids, unique_hashes = pd.factorize(words.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        characters, subwords, offsets = _subwords(words, unique_indices)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(word_values.take(word_ids, axis=0), words.bounds)

        counts = segment_sums(
            sum((buckets != _NO_SUBWORD).astype(np.int32) for buckets in subwords),
            offsets,
        )
        embedding_sums = segment_sums(
            sum(self.embeddings.take(buckets, axis=0) for buckets in subwords), offsets
        )
        word_scores = self.probabilities(
            embedding_sums @ self.weights / counts[:, None], counts
        ).max(1)
        lengths = np.maximum(sum_per_text(counts), 1)
        known_counts = sum_per_text(
            segment_sums(np.isin(characters, self.characters), offsets)
        )
        return _TextScores(
            logits=sum_per_text(embedding_sums) @ self.weights / lengths[:, None],
            lengths=lengths,
            word_score=sum_per_text(word_scores * counts) / lengths,
            known_share=known_counts
            / np.maximum(sum_per_text(np.diff(offsets) - 2), 1),
        )


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a language-balanced sample, capped at ``sample_rows`` and ``sample_bytes``.

    Rows with a null ``lang`` are ignored. If no row is labeled, the model predicts undetermined for every text.
    """
    sample = sample_texts(docs, sample_rows, sample_bytes, col("lang")).to_pandas()
    sample["target"], languages = pd.factorize(sample["label"], sort=True)
    held_out = (
        sample.groupby("target").cumcount() % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
    )
    rng = np.random.default_rng(seed)

    characters = sorted(
        {
            ord(character)
            for text in sample["text"]
            for character in set(text.lower()) - {" "}
        }
    )
    embeddings, weights = _train_sgd(
        *_split_into_fragments(sample[~held_out], rng), max(len(languages), 1), rng
    )
    model = LanguageModel(
        list(languages), np.array(characters, np.uint32), embeddings, weights
    )
    return _calibrate_threshold(model, *_split_into_fragments(sample[held_out], rng))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its ``score`` and a ``rejected`` flag for each row.

    Text that is null or has no letters is rejected as ``und`` with score 0. Ties go to the alphabetically first
    language. Each row is scored independently on its full text, so duplicate rows and null ids need no special
    handling. Empty input returns no rows.
    """
    return select_per_document(docs, _prediction_column(model))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose language is confidently identified, unchanged."""
    return docs.where(~_prediction_column(model).rejected)


def _prediction_column(model: LanguageModel) -> Column:
    return apply_in_blocks(model.predict, sanitized_text(), _PREDICTION_TYPE)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS)


def _subwords(
    words: Words, indices: np.ndarray | slice
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the space-padded words' code points, the bucket at each position per n-gram length, and word offsets."""
    starts = words.starts[indices]
    lengths = words.lengths[indices]
    padded_offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(padded_offsets[-1], ord(" "), np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(starts, lengths)
    ]
    characters = code_points(padded)
    offsets = np.append(np.flatnonzero(characters == ord(" "))[::2], len(characters))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(characters)
    )

    hashes = np.zeros(len(characters), np.uint64)
    subwords = []
    for shift in range(MAX_SUBWORD_LENGTH):
        hashes = hashes * np.uint64(0x110017) + np.roll(characters, -shift)
        is_valid = remaining_chars > shift if shift else characters != ord(" ")
        subwords.append(
            np.where(is_valid, hash_to_buckets(hashes, BUCKET_BITS), _NO_SUBWORD)
        )
    return characters, subwords, offsets


def _split_into_fragments(
    sample: pd.DataFrame, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments of 1 to ``MAX_FRAGMENT_WORDS`` words, each labeled with its text's language.

    Long fragments, as in scripts without spaces, are split further to bound the cost of a training step.
    """
    fragments, targets = [], []
    for text, target in zip(sample["text"], sample["target"]):
        words, start = text.split(), 0
        while start < len(words):
            end = start + round(MAX_FRAGMENT_WORDS ** rng.random())
            segment = " ".join(words[start:end])
            for offset in range(0, len(segment), FRAGMENT_CHARACTERS):
                fragments.append(segment[offset : offset + FRAGMENT_CHARACTERS])
                targets.append(target)
            start = end
    return pa.array(fragments, pa.string()), np.array(targets, np.int64)


def _train_sgd(
    fragments: pa.Array, targets: np.ndarray, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and weights. Embeddings are zero-initialized, so unseen subwords carry no signal."""
    embeddings = np.zeros((_NO_SUBWORD + 1, EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(EMBEDDING_DIM, num_classes)).astype(np.float32)
    steps = max(len(targets) // FRAGMENTS_PER_STEP, MIN_STEPS) if len(targets) else 0
    for step, batch in enumerate(
        np.resize(rng.permutation(len(targets)), (steps, FRAGMENTS_PER_STEP))
    ):
        words = _words(fragments.take(batch))
        _, subwords, offsets = _subwords(words, slice(None))
        buckets = np.concatenate(subwords)
        rows = np.tile(segment_ids(offsets[words.bounds]), MAX_SUBWORD_LENGTH)
        columns, active = pd.factorize(buckets[buckets != _NO_SUBWORD])
        counts = np.bincount(
            rows[buckets != _NO_SUBWORD] * len(active) + columns,
            minlength=len(batch) * len(active),
        )
        counts = counts.reshape(len(batch), len(active)).astype(np.float32)
        frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)

        # Use einsum because these products are too small to justify the threading overhead of matmul.
        mean_embeddings = np.einsum("fs,sd->fd", frequencies, embeddings[active])
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        errors *= LEARNING_RATE * (1 - step / steps)
        embeddings[active] -= np.einsum("fs,fd->sd", frequencies, errors @ weights.T)
        weights -= mean_embeddings.T @ errors / len(batch)

    # With fewer languages than dimensions, QR reduces the embedding size without changing the logits.
    basis, weights = np.linalg.qr(weights)
    return embeddings @ basis, weights


def _calibrate_threshold(
    model: LanguageModel, fragments: pa.Array, targets: np.ndarray
) -> LanguageModel:
    if not len(targets):
        return model
    logits, lengths, *_ = map(
        np.concatenate, zip(*map(model.evidence, iter_blocks(fragments)))
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, lengths)[np.arange(len(targets)), targets]
            + 1e-9
        ).mean()

    candidates = (
        replace(model, sharpness=inverse_temperature, length_power=power)
        for inverse_temperature in np.geomspace(0.01, 4, 24)
        for power in np.linspace(0, 1, 6)
    )
    model = min(candidates, key=log_loss)

    probabilities = model.probabilities(logits, lengths)
    confidence_order = np.argsort(-probabilities.max(1), kind="stable")
    accuracy = np.cumsum(
        (probabilities.argmax(1) == targets)[confidence_order]
    ) / np.arange(1, len(targets) + 1)
    if accuracy[-1] >= TARGET_ACCURACY:
        return model
    last_accepted = confidence_order[
        np.flatnonzero(accuracy >= TARGET_ACCURACY).max(initial=0)
    ]
    return replace(
        model,
        least_score=min(float(probabilities[last_accepted].max()), TARGET_ACCURACY),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
