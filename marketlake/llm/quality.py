"""A weakly supervised text quality classifier, trained from heuristic labelling functions.

Overlapping labelling functions each vote good or bad, or abstain. Vote patterns are counted over the whole corpus,
and expectation-maximisation (Dawid and Skene, 1979) estimates each labeller's confusion matrix from those counts.
The resulting soft labels train a linear model on hashed features, which also scores the texts on which the
labellers abstain or disagree.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import (
    hash_to_buckets,
    mix64,
    segment_ids,
    segment_sums,
    sigmoid,
)
from marketlake.llm.batches import (
    iter_blocks,
    apply_in_blocks,
    document_id,
    flat_bytes,
    sanitized_text,
)
from marketlake.llm.linear import SparseRows, adam, stack_rows
from marketlake.llm.samples import sample_texts
from marketlake.llm.words import NOT_SPACE, split_words

SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 16 << 20

BAD, ABSTAIN, GOOD = range(3)

# Caps the number of vote patterns collected to the driver at 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12
EM_STEPS = 100

BUCKET_BITS = 17
STEPS = 120
LEARNING_RATE = 0.5
WEIGHT_PENALTY = 0.02

# Smoothing: every text is scored with this many extra neutral words, so that a few words cannot dominate its score.
NEUTRAL_WORDS = 8
_NEUTRAL = 1 << BUCKET_BITS

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(7)
_BYTES_BY_CLASS = {
    _SPACE: b" \t\n\x0b\x0c\r",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".",
    _PUNCTUATION: b",;:?'\"()-",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class in _BYTES_BY_CLASS
            if value in _BYTES_BY_CLASS[byte_class]
        ),
        _SYMBOL,
    )
    for value in range(256)
)


class TextProfile:
    """Byte classes and per-word attributes of a block of texts, used by the labellers and for feature extraction."""

    def __init__(self, texts: pa.Array):
        data, self.byte_bounds = flat_bytes(texts)
        self.kinds = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        self.words = words = split_words(texts, NOT_SPACE)
        self.rows = segment_ids(words.bounds)
        self.n_words = np.diff(words.bounds)
        self.hashes = words.hashes()
        self.first, self.last = (
            self.kinds[words.starts],
            self.kinds[words.starts + words.lengths - 1],
        )
        self.middle = self.kinds[words.starts + (words.lengths - 1) // 2]

        word_keys = self.hashes + self.rows.view(np.uint64)
        previous_keys = np.where(
            np.diff(self.rows, prepend=-1) == 0, np.roll(word_keys, 1), np.uint64(0)
        )
        self.stutters = word_keys == previous_keys
        self.word_recurs = pd.Index(word_keys).duplicated()
        self.pair_recurs = pd.Index(mix64(previous_keys) + word_keys).duplicated()

    def byte_share(self, byte_class: int) -> np.ndarray:
        non_space_bytes = segment_sums(self.words.lengths, self.words.bounds)
        return segment_sums(self.kinds == byte_class, self.byte_bounds) / np.maximum(
            non_space_bytes, 1
        )

    def word_share(self, word_mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_mask, self.words.bounds) / np.maximum(self.n_words, 1)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good on a low ``flaw`` metric and bad on a high one. Abstains between the thresholds and on short texts."""

    name: str
    flaw: Callable[[TextProfile], np.ndarray]
    good_up_to: float
    bad_from: float
    least_words: int = 4

    def vote(self, profile: TextProfile) -> np.ndarray:
        metric = self.flaw(profile)
        conditions = [
            profile.n_words < self.least_words,
            metric >= self.bad_from,
            metric <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


def _is_non_prose_word(profile: TextProfile) -> np.ndarray:
    return (profile.middle != _LOWER) | (profile.last == _SYMBOL)


LABELLERS = (
    LabellingFunction(
        "symbols", lambda profile: profile.byte_share(_SYMBOL), 0.02, 0.08
    ),
    LabellingFunction(
        "capitals", lambda profile: profile.byte_share(_UPPER), 0.15, 0.4
    ),
    LabellingFunction(
        "digits", lambda profile: profile.byte_share(_DIGIT), 0.1, 0.5, least_words=20
    ),
    LabellingFunction(
        "decorated words",
        lambda profile: profile.word_share(profile.last == _SYMBOL),
        0.05,
        0.25,
    ),
    LabellingFunction(
        "stuttering", lambda profile: profile.word_share(profile.stutters), 0.08, 0.3
    ),
    LabellingFunction(
        "recurring phrases",
        lambda profile: profile.word_share(profile.pair_recurs),
        0.35,
        0.6,
    ),
    LabellingFunction(
        "few plain words",
        lambda profile: profile.word_share(
            _is_non_prose_word(profile) | profile.stutters
        ),
        0.2,
        0.4,
    ),
    LabellingFunction(
        "little new prose",
        lambda profile: profile.word_share(
            _is_non_prose_word(profile) | profile.pair_recurs
        ),
        0.3,
        0.45,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """``behaviour[true_class, labeller, vote]`` is the probability of a vote given bad (0) or good (1) text."""

    good_share: float
    behaviour: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        log_lik_bad, log_lik_good = np.log(
            self.behaviour[:, np.arange(votes.shape[1]), votes]
        ).sum(2)
        return sigmoid(
            log_lik_good - log_lik_bad + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy when it does not abstain."""
        joint_bad = (1 - self.good_share) * self.behaviour[0]
        joint_good = self.good_share * self.behaviour[1]
        return (joint_bad[:, BAD] + joint_good[:, GOOD]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        profile = TextProfile(texts)
        word_scores = sum(
            self.weights[buckets] for buckets in _feature_buckets(profile)
        )
        sums = (
            segment_sums(word_scores, profile.words.bounds)
            + NEUTRAL_WORDS * self.weights[_NEUTRAL]
        )
        return pa.array(
            sigmoid(sums / (profile.n_words + NEUTRAL_WORDS)) * (profile.n_words > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLERS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the label model on all documents, then the scorer on a sample capped by row count and byte size."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined.")
    place_values = 3 ** np.arange(len(labellers))

    def apply_labellers(profile: TextProfile) -> np.ndarray:
        return np.column_stack([labeller.vote(profile) for labeller in labellers])

    pattern = apply_in_blocks(
        lambda texts: pa.array(apply_labellers(TextProfile(texts)) @ place_values),
        sanitized_text(),
        pa.int64(),
    )
    patterns, counts = (
        column.to_numpy()
        for column in docs.groupBy(pattern.alias("votes")).count().toArrow().columns
    )
    label_model = fit_label_model(patterns[:, None] // place_values % 3, counts)

    sample = sample_texts(docs, sample_rows, sample_bytes)["text"].combine_chunks()
    blocks = [
        (_feature_matrix(profile), label_model.posterior(apply_labellers(profile)))
        for profile in map(TextProfile, iter_blocks(sample))
    ]
    weights = np.zeros(_NEUTRAL + 1)
    if blocks:
        features = stack_rows(block[0] for block in blocks)
        labels = np.concatenate([block[1] for block in blocks])

        def gradient(weights: np.ndarray) -> np.ndarray:
            errors = sigmoid(features.times(weights)) - labels
            return (
                features.transposed_times(errors, len(weights))
                + WEIGHT_PENALTY * weights
            )

        weights = adam(gradient, weights, STEPS, LEARNING_RATE)
    return QualityModel(label_model, weights)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their counts.

    Texts with few bad votes are initialised as good, which also determines which latent class is the good one.
    """
    one_hot_votes = np.eye(3)[votes]
    prob_good = np.clip(1 - 3 * (votes == BAD).mean(1), 0, 1)
    for _ in range(EM_STEPS):
        class_counts = np.stack([1 - prob_good, prob_good]) * counts
        vote_counts = np.einsum("tp,plv->tlv", class_counts, one_hot_votes) + 0.5
        model = LabelModel(
            (class_counts[1].sum() + 0.5) / (class_counts.sum() + 1),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prob_good = model.posterior(votes)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is good, for each row.

    A null, empty or blank text scores 0. A model fitted on no rows scores all other texts 0.5. Duplicate rows and
    null ids need no special handling, and empty input returns no rows.
    """
    return docs.select(
        document_id(),
        apply_in_blocks(model.score, sanitized_text(), pa.float64()).alias("score"),
    )


def _feature_buckets(profile: TextProfile) -> list[np.ndarray]:
    """Hash three features of each word into buckets: its identity, its shape and its repetition flags."""
    shape = (
        profile.first
        + 8 * profile.middle.astype(np.uint64)
        + 64 * profile.last.astype(np.uint64)
    )
    repetition = (
        np.uint64(512)
        + profile.word_recurs
        + profile.pair_recurs
        + np.uint64(4) * profile.stutters
    )
    return [
        hash_to_buckets(values, BUCKET_BITS)
        for values in (profile.hashes, shape, repetition)
    ]


def _feature_matrix(profile: TextProfile) -> SparseRows:
    occurrences = [
        profile.rows << 32 | buckets for buckets in _feature_buckets(profile)
    ]
    occurrences.append(
        np.repeat(np.arange(len(profile.n_words)), NEUTRAL_WORDS) << 32 | _NEUTRAL
    )
    cells, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows = (cells >> 32).astype(np.int32)
    frequencies = counts / (profile.n_words[rows] + NEUTRAL_WORDS)
    return SparseRows(
        len(profile.n_words),
        rows,
        cells.astype(np.int32),
        frequencies.astype(np.float32),
    )
