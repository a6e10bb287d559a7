import random
from collections import Counter

import corpus_pipeline
from marketlake.workspace import materialize
from tests.llm.corpus import make_documents, generate_text, write_corpus


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    syllables = {
        "aa": "ba ne ri to mu sel kan dor pi lo",
        "bb": "zu wex qua fy gho shi vy ach jo ux",
    }
    clean_rows = [
        (i, generate_text(rng, 200, syllables[lang]), lang)
        for i, lang in enumerate(list(syllables) * 30)
    ]
    clean_rows += [
        (100, generate_text(rng, 60_000), None),
        (None, generate_text(rng, 80), "aa"),
    ]
    question = generate_text(rng, 20)
    dropped_by_stage = {
        "language_id": [
            (200, None, "aa"),
            (201, "", None),
            (202, "123 456", "bb"),
            (203, "совсем другой язык", None),
        ],
        "exact_dedup": [
            (210, clean_rows[0][1].replace(". ", "."), "aa"),
            (211, clean_rows[1][1], "bb"),
            clean_rows[2],
        ],
        "jaccard_join": [
            (220, f"{clean_rows[4][1]} bane rito", "aa"),
            (221, clean_rows[5][1].upper(), "bb"),
        ],
        "decontamination": [
            (230, f"{generate_text(rng, 100)} {question.upper()}", "aa")
        ],
        "sentencepiece": [],
    }
    rows = clean_rows + sum(dropped_by_stage.values(), [])
    data_dir, docs = write_corpus(
        tmp_path, benchmark=[(1, question), (None, None)]
    ), make_documents(spark, rows)
    expected_ids = Counter(row[0] for row in rows)
    expected_dtypes = docs.dtypes

    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        expected_ids -= Counter(row[0] for row in dropped_by_stage[name])
        assert (
            Counter(row.doc_id for row in docs.select("doc_id").collect())
            == expected_ids
        )
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in docs.collect())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
