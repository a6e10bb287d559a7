"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from marketlake.llm import jobs
from marketlake.llm.personal_data import find_personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows, write_corpus
from tests.support import sorted_rows


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            if text and (kind != "email" or "@" in text)
            else []
        )
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_seed_patterns_match_brute_force_on_fuzzed_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        "1.2",
        "0255.",
        "256",
        "4111 1111 ",
        "11111111",
        "\U0001f9ea",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=120))) for doc_id in range(500)]
    rows += [*EDGE_CASE_ROWS, (9100, "é a@b.example 10.0.0.1 " * 10_000)]
    result_df = jobs.find_personal_data(spark, write_corpus(tmp_path, documents=rows))
    expected = [brute_force(*row) for row in rows]
    assert Counter(sorted_rows(result_df.select(result_df.columns[:6]))) == Counter(
        expected
    )
    assert all(
        any(row[column_index] for row in expected) for column_index in range(1, 5)
    )


def test_spurious_contexts_in_sample_data_yield_no_new_matches(spark, medium_data):
    expected = [(*brute_force(*row[:2]), 0) for row in read_rows(medium_data)]
    assert sorted_rows(
        jobs.find_personal_data(spark, medium_data).drop("spans")
    ) == sorted(expected)


def test_bootstraps_patterns_from_seeds_over_multiple_passes(spark, at_scale):
    texts = [f"Tel: +1 202 555 {number:04}" for number in range(400)]
    texts += [
        f"{prefix}: (202) 556-{number:04}"
        for number in range(60)
        for prefix in ("Tel", "Fax")
    ]
    texts += [
        "Fax: 557.0199",
        "Tel: 2024-01-01",
        "Order 556-77777",
        "7" * 100_000,
        "1.1+" * 100_000,
    ]
    texts += [f"day{number} 2024-01-01" for number in range(20)]
    docs = make_documents(spark, enumerate(texts))

    def find_bootstrapped_matches(num_passes: int) -> set[tuple[str, str]]:
        rows = find_personal_data(docs, num_passes).collect()
        return {
            (s.kind, texts[row.doc_id][s.start : s.end])
            for row in rows
            for s in row.spans
            if not s.seed
        }

    local_numbers = {("phone", f"(202) 556-{number:04}") for number in range(60)}
    assert find_bootstrapped_matches(1) == local_numbers
    assert find_bootstrapped_matches(3) == local_numbers | {("phone", "557.0199")}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.find_personal_data(spark, write_corpus(tmp_path)).collect() == []
