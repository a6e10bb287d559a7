import random
from dataclasses import replace

import pytest

from marketlake.llm import jobs
from marketlake.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows, write_corpus
from tests.support import get_physical_plan, sorted_rows


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit_language_model(
        spark.read.parquet(f"{medium_data}/documents.parquet").filter("doc_id < 700")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows = read_rows(medium_data)
    result_df = jobs.predict_languages(spark, medium_data)
    predictions = {row.doc_id: row for row in result_df.collect()}
    correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang, *_ in rows
        if predictions[doc_id].held_out
    ]
    assert len(correct) > 150 and sum(correct) >= 0.99 * len(correct)
    assert sum(row.rejected for row in predictions.values()) <= 0.005 * len(rows)
    assert "Exchange" not in get_physical_plan(result_df)

    relabelled = [
        (doc_id, text, "xx" if predictions[doc_id].held_out else lang)
        for doc_id, text, lang, *_ in rows
    ]
    rerun_df = jobs.predict_languages(
        spark, write_corpus(tmp_path, documents=reversed(relabelled))
    )
    assert sorted_rows(rerun_df.drop("score")) == sorted_rows(result_df.drop("score"))


def test_single_word_scores_are_calibrated_and_rejection_does_not_reduce_accuracy(
    spark, medium_data, model
):
    rng = random.Random(1)
    held_out_rows = [row for row in read_rows(medium_data) if row[0] >= 700]
    rows = [
        (doc_id, rng.choice(text.split()), lang)
        for doc_id, (_, text, lang, *_) in enumerate(held_out_rows * 10)
    ]
    predictions = (
        identify_languages(make_documents(spark, rows), model)
        .filter("lang_pred != 'und'")
        .collect()
    )
    correct = [row.lang_pred == rows[row.doc_id][2] for row in predictions]
    accepted_correct = [
        is_correct for is_correct, row in zip(correct, predictions) if not row.rejected
    ]
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        sum(correct) / len(correct), abs=0.05
    )
    assert sum(accepted_correct) / len(accepted_correct) >= sum(correct) / len(correct)


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, medium_data, model):
    _, text, lang, *_ = read_rows(medium_data)[0]
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, text * 500),
            (2, "12 + 3 € …"),
            (3, "Совсем другой язык " * 50),
        ],
    )
    rows = identify_languages(docs, model).collect()
    predictions = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 3 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {predictions[doc_id][1:] for doc_id in (2, 9001, 9002, 9003)} == {
        ("und", 0.0, True)
    }
    assert (predictions[1].lang_pred, predictions[1].rejected) == (lang, False)
    assert predictions[3].rejected and predictions[3].lang_pred in model.languages

    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns and accepted_df.count() == sum(
        not row.rejected for row in rows
    )


def test_accepts_mix_of_known_languages_but_rejects_ambiguous_words(
    spark, medium_data, model
):
    rows = read_rows(medium_data)
    english, german = (
        " ".join(row[1] for row in rows if row[2] == lang).split()
        for lang in ("en", "de")
    )
    mixed_rows = [
        (n_english, " ".join(english[:n_english] + german[: 400 - n_english]))
        for n_english in range(0, 400, 5)
    ]
    ambiguous_rows = list(enumerate(["de", "en", "in", "la", "que"], -5))
    predictions = identify_languages(
        make_documents(spark, mixed_rows + ambiguous_rows),
        replace(model, least_score=0.75),
    ).collect()
    low_confidence_ids = {row.doc_id for row in predictions if row.score < 0.75}
    assert min(low_confidence_ids) < 0 < max(low_confidence_ids)
    assert {row.doc_id for row in predictions if row.rejected} == {
        doc_id for doc_id in low_confidence_ids if doc_id < 0
    }


def test_unlabelled_or_empty_input_identifies_no_languages(spark):
    docs = make_documents(spark, [(1, "some words", None)])
    model = fit_language_model(docs)
    assert sorted_rows(identify_languages(docs, model)) == [(1, "und", 0.0, True)]
    assert (
        identify_languages(
            make_documents(spark, []), fit_language_model(make_documents(spark, []))
        ).collect()
        == []
    )


def test_fits_model_on_edge_case_rows(spark):
    docs = make_documents(
        spark, [(doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs, fit_language_model(docs)).collect()
    } == {"en", "und"}
