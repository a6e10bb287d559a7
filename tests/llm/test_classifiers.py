"""Tests for the quality and toxicity classifiers and their sampling. All toxic and low-quality text is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketlake.llm import jobs, quality, toxicity
from marketlake.llm.samples import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import sorted_rows


def test_sampling_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    spark,
):
    rows = [
        (doc_id, f"text {doc_id:05}", "common" if doc_id % 100 else "rare")
        for doc_id in range(2_000)
    ]
    rows += [
        (5_000, "huge " * 1_000, "rare"),
        (5_001, "unlabelled", None),
        *[(5_002, "repeated", "rare")] * 5,
    ]
    samples = [
        sample_texts(make_documents(spark, rows, partitions), 100, 600, col("lang"))
        for partitions in (1, 7)
    ]
    assert samples[0].to_pylist() == samples[1].to_pylist()
    assert Counter(samples[0]["label"].to_pylist()) == {"common": 30, "rare": 21}


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((30_000, 1)) < 0.75
    votes = np.where(
        (rng.random((30_000, 5)) < accuracies) == is_good, quality.GOOD, quality.BAD
    )
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_quality_predictions_match_unseen_labels(spark, medium_data):
    predicted = dict(
        sorted_rows(jobs.predict_quality(spark, medium_data).drop("score"))
    )
    confusion_matrix = Counter(
        (label, predicted[doc_id])
        for doc_id, label, _ in read_rows(medium_data, "labels")
    )
    assert confusion_matrix[1, 0] <= 0.01 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]


def test_detects_toxicity_in_held_out_documents_without_label_leakage(
    spark, large_data, tmp_path
):
    scored = sorted_rows(jobs.predict_toxicity(spark, large_data))
    labels = read_rows(large_data, "labels")
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scored if is_held_out
    }
    confusion_matrix = Counter(
        (toxic, held_out[doc_id]) for doc_id, _, toxic in labels if doc_id in held_out
    )
    assert confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]

    flipped_labels = [
        (doc_id, good, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, good, toxic in labels
    ]
    data_dir = write_corpus(
        tmp_path, documents=read_rows(large_data), labels=flipped_labels
    )
    assert sorted_rows(jobs.predict_toxicity(spark, data_dir)) == scored


def test_toxicity_model_detects_unlabelled_positives(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        insults = [
            f"grok{suffix}" for suffix in rng.choices("abcdefgh", k=2 * is_toxic)
        ]
        return " ".join([generate_text(rng, 40), *insults])

    positives = make_documents(
        spark, [(doc_id, make_text(True)) for doc_id in range(40)]
    )
    unlabelled = make_documents(
        spark, [(doc_id, make_text(doc_id % 3 == 0)) for doc_id in range(600)]
    )
    model = toxicity.fit_toxicity_model(positives, unlabelled, prior=1 / 3)
    scored = toxicity.score_toxicity(unlabelled, model).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 == 0) for row in scored)


@pytest.mark.parametrize("job", [jobs.predict_quality, jobs.predict_toxicity])
def test_classifiers_handle_edge_case_rows_and_empty_input(
    spark, tmp_path_factory, job
):
    labels = [
        (doc_id, None, toxic)
        for (doc_id, _), toxic in zip(EDGE_CASE_ROWS, [1, 1, 0, 1, None, 0] * 2)
    ]
    scored = job(
        spark,
        write_corpus(
            tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_ROWS, labels=labels
        ),
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.predicted for row in scored if row.doc_id in (9001, 9002, 9003)} == {0}
    assert len({row.score for row in scored if row.doc_id == 9004}) == 1
    assert job(spark, write_corpus(tmp_path_factory.mktemp("none"))).collect() == []
