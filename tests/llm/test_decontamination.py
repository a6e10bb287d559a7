import hashlib
import random
import re
from collections import Counter

from marketlake.llm import jobs
from marketlake.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TABLES,
    make_documents,
    read_rows,
    write_corpus,
)
from tests.support import make_df, sorted_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(docs: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    expected = Counter()
    for doc_id, text, *_ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        ] += 1
    return expected


def generate_overlapping_texts(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and benchmark items from a tiny vocabulary so that n-grams of all lengths overlap."""
    rng = random.Random(seed)

    def random_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(word_count)
        )

    items = [(item_id, random_text(rng.randint(5, 14))) for item_id in range(12)]
    return [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(80)], items


def test_matches_brute_force_on_sample_data(spark, medium_data):
    actual = Counter(
        sorted_rows(jobs.find_benchmark_passages(spark, medium_data).drop("spans"))
    )
    assert actual == brute_force(
        read_rows(medium_data), read_rows(medium_data, "benchmark")
    )
    assert any(row[-1] for row in actual)


def test_matches_brute_force_on_overlapping_ngrams_and_edge_cases(spark, tmp_path):
    docs, items = generate_overlapping_texts(1)
    docs = docs + EDGE_CASE_ROWS
    items = [
        *items,
        items[0],
        (20, None),
        (21, "?!"),
        (22, "Very same"),
        (23, "w199999"),
    ]
    result_df = jobs.find_benchmark_passages(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert Counter(sorted_rows(result_df.drop("spans"))) == brute_force(docs, items)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "\U0001f9ea Quiz -- WHAT   is\n2+2? Not fourteen but: four!"
    columns = {"item_id": "string", "question": "string", "answer": "string"}
    benchmark = make_df(
        spark, columns, [("q1", "What is 2 + 2", "Four"), (None, "quiz", None)]
    )
    overlap = benchmark_overlap(
        make_documents(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "Quiz -- WHAT   is\n2+2",
        "four",
    ]
    assert (overlap.item_ids, overlap.n_hit) == (["", "q1"], 6)


def test_splitting_benchmark_across_automata_preserves_results(spark):
    rows, items = generate_overlapping_texts(2)
    docs = make_documents(spark, rows + rows[:5] + EDGE_CASE_ROWS[:9])
    benchmark = make_df(spark, TABLES["benchmark"], items)
    unsplit_rows = benchmark_overlap(docs, benchmark).collect()
    split_rows = benchmark_overlap(docs, benchmark, automaton_text_bytes=120).collect()
    assert Counter(map(repr, split_rows)) == Counter(map(repr, unsplit_rows))

    clean_df = drop_contaminated(docs, benchmark, automaton_text_bytes=120)
    assert clean_df.columns == docs.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row.doc_id for row in unsplit_rows if not row.n_hit
    )


def test_empty_tables(spark):
    empty_benchmark = make_df(spark, TABLES["benchmark"], [])
    assert sorted_rows(
        benchmark_overlap(make_documents(spark, [(1, "two words")]), empty_benchmark)
    ) == [(1, 2, [], [], 0)]
    assert benchmark_overlap(make_documents(spark, []), empty_benchmark).count() == 0
