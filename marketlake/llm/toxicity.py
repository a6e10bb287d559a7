"""A toxicity classifier trained by positive-unlabelled (PU) learning, without any labelled negatives.

It minimises the non-negative PU risk of Kiryo et al. (2017). Unlabelled texts are treated as negatives, and the loss
caused by the toxic texts among them is estimated from the confirmed positives and subtracted. A negative corrected
risk indicates overfitting, so that step performs gradient ascent on it instead.

Features are hashed words and word prefixes, so unseen forms of a known stem still match. Only features significantly
more frequent among the positives (cues) get a weight, which keeps long clean texts from accumulating spurious evidence.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm.arrays import mix64, segment_ids, sigmoid
from marketlake.llm.batches import (
    iter_blocks,
    apply_in_blocks,
    document_id,
    sanitized_text,
)
from marketlake.llm.linear import SparseRows, adam, stack_rows
from marketlake.llm.samples import sample_texts
from marketlake.llm.words import LETTERS, split_words

POSITIVE_ROWS, POSITIVE_BYTES = 5_000, 16 << 20
UNLABELLED_ROWS = 10_000
UNLABELLED_BYTES = 32 << 20

STEM_BYTES = (4, 5, 6, 7, 8)

# A cue's document frequency in toxic texts must exceed that in the corpus by this many standard errors, and its
# estimated precision (the toxic fraction of the texts containing it) must reach this threshold.
CUE_SIGNIFICANCE = 3.5
CUE_PRECISION = 0.5
# Keep only each toxic text's most significant cues; otherwise harmless words from a widely copied text would qualify.
CUES_PER_TEXT = 12

STEPS = 700
LEARNING_RATE = 0.3
WEIGHT_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    cues: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _cue_feature_matrix(texts, self.cues).times(self.weights) + self.bias
            )
        )


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    positive_limits: tuple[int, int] = (POSITIVE_ROWS, POSITIVE_BYTES),
    unlabelled_limits: tuple[int, int] = (UNLABELLED_ROWS, UNLABELLED_BYTES),
) -> ToxicityModel:
    """Fit the model on samples capped by (rows, bytes) limits. ``prior`` is the toxic fraction of the unlabelled texts.

    Texts are deduplicated. If either input is empty or the prior is 0, the model scores every text 0.
    """
    positive_texts = sample_texts(positives, *positive_limits)["text"].combine_chunks()
    unlabelled_texts = sample_texts(unlabelled, *unlabelled_limits)[
        "text"
    ].combine_chunks()
    if not (len(positive_texts) and len(unlabelled_texts) and prior):
        return ToxicityModel(pd.Index([], np.uint64), np.zeros(0), -np.inf)

    cues = _find_cues(positive_texts, unlabelled_texts, prior)
    positive_features, unlabelled_features = (
        stack_rows(_cue_feature_matrix(block, cues) for block in iter_blocks(texts))
        for texts in (positive_texts, unlabelled_texts)
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        return _risk_gradient(params, positive_features, unlabelled_features, prior)

    initial_params = np.append(np.zeros(len(cues)), np.log(prior))
    fitted_params = adam(
        gradient,
        initial_params,
        STEPS,
        LEARNING_RATE,
        least=np.append(np.zeros(len(cues)), -np.inf),
    )
    return ToxicityModel(cues, fitted_params[:-1], float(fitted_params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on that row's full text.

    Null or empty texts, and texts without a cue, get the lowest score. Duplicate rows and null ids need no special
    handling, and empty input returns no rows.
    """
    return docs.select(
        document_id(),
        apply_in_blocks(model.score, sanitized_text(), pa.float64()).alias("score"),
    )


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all words and word prefixes, the row index of each hash, and each text's word count."""
    words = split_words(pc.utf8_lower(texts), LETTERS)
    rows = segment_ids(words.bounds)
    prefixes = words.first_eight_bytes()
    hashes, row_indices = [words.hashes()], [rows]
    for length in STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= length)
        hashes.append(mix64(prefixes[long_enough] & np.uint64((1 << 8 * length) - 1)))
        row_indices.append(rows[long_enough])
    return np.concatenate(hashes), np.concatenate(row_indices), np.diff(words.bounds)


def _cue_feature_matrix(texts: pa.Array, cues: pd.Index) -> SparseRows:
    """Return cue counts normalised by the square root of text length (the scale of random noise), saturating at 2."""
    hashes, row_indices, n_words = _features(texts)
    columns = cues.get_indexer(hashes)
    cells, counts = np.unique(
        row_indices[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows = cells >> 32
    return SparseRows(
        len(texts),
        rows,
        cells & 0xFFFFFFFF,
        2 * np.tanh(6 * counts / np.sqrt(n_words[rows] + 50)),
    )


def _find_cues(positives: pa.Array, unlabelled: pa.Array, prior: float) -> pd.Index:
    candidates = pd.Index(
        np.unique(
            np.concatenate(
                [pd.unique(_features(block)[0]) for block in iter_blocks(positives)]
            )
        )
    )
    positive_counts, unlabelled_counts = (
        sum(
            np.bincount(
                _cue_feature_matrix(block, candidates).columns,
                minlength=len(candidates),
            )
            for block in iter_blocks(texts)
        )
        for texts in (positives, unlabelled)
    )
    pooled_rate = (positive_counts + unlabelled_counts) / (
        len(positives) + len(unlabelled)
    )
    std_error = np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(positives) + 1 / len(unlabelled))
    )
    positive_rate = positive_counts / len(positives)
    unlabelled_rate = unlabelled_counts / len(unlabelled)
    z_scores = (positive_rate - unlabelled_rate) / np.maximum(std_error, 1e-9)
    eligible = (
        (positive_counts > 1)
        & (z_scores > CUE_SIGNIFICANCE)
        & (prior * positive_rate >= CUE_PRECISION * unlabelled_rate)
    )

    ranked = candidates[eligible][np.argsort(-z_scores[eligible], kind="stable")]
    features = stack_rows(
        _cue_feature_matrix(block, ranked) for block in iter_blocks(positives)
    )
    rank_in_text = np.arange(len(features.rows)) - np.searchsorted(
        features.rows, features.rows
    )
    return ranked[np.unique(features.columns[rank_in_text < CUES_PER_TEXT])]


def _risk_gradient(
    params: np.ndarray, positives: SparseRows, unlabelled: SparseRows, prior: float
) -> np.ndarray:
    weights, bias = params[:-1], params[-1]

    def compute_risk(features: SparseRows, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient when every row is assigned ``label``."""
        losses = sigmoid(-label * (features.times(weights) + bias))
        logit_grads = -label * losses * (1 - losses) / features.count
        return losses.mean(), np.append(
            features.transposed_times(logit_grads, len(weights)), logit_grads.sum()
        )

    (unlabelled_clean_risk, unlabelled_grad), (positive_clean_risk, positive_grad) = (
        compute_risk(unlabelled, -1),
        compute_risk(positives, -1),
    )
    clean_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_clean_risk - prior * positive_clean_risk < 0:
        return -clean_grad
    return (
        prior * compute_risk(positives, 1)[1]
        + clean_grad
        + np.append(np.full(len(weights), WEIGHT_PENALTY / unlabelled.count), 0)
    )
