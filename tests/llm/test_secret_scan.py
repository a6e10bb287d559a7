import hashlib
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_extract_all,
    substring_index,
)

from marketlake.llm import jobs
from marketlake.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows, write_corpus
from tests.support import sorted_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def fake_secret(seed: int, length: int = 24) -> str:
    """Return a random alphanumeric string. All credentials in these tests are fake."""
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == pattern_index for span in spans)
        for pattern_index in range(len(REFERENCE_PATTERNS))
    )
    serialized_spans = ",".join(span[2] for span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_brute_force_on_sample_fuzzed_and_edge_case_rows(
    spark, medium_data, tmp_path
):
    rng = random.Random(1)
    # Synthetic fragments that produce overlapping, adjacent and too-short matches.
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7Q7Q7",
        "0a1b2c3d" * 2,
        " ",
        "\n",
        "\U0001f9ea",
    ]
    fuzzed_rows = [
        (10_000 + i, "".join(rng.choices(fragments, k=80))) for i in range(300)
    ]
    rows = [
        *read_rows(medium_data),
        *fuzzed_rows,
        *EDGE_CASE_ROWS,
        (9100, f"é token={'0a1b' * 8} " * 20_000),
    ]
    result_df = jobs.find_secrets(spark, write_corpus(tmp_path, documents=rows))
    base_spans = array_join(
        regexp_extract_all(
            "spans", lit(rf"({'|'.join(REFERENCE_PATTERNS)}):\d+:\d+"), 0
        ),
        ",",
    )
    assert Counter(
        sorted_rows(result_df.select(*result_df.columns[:5], base_spans))
    ) == Counter(brute_force(*r[:2]) for r in rows)


def test_owner_count_distinguishes_copied_examples_from_live_credentials(
    spark, at_scale
):
    example_text, live_text = (
        f"secret={fake_secret(seed)} Bearer {fake_secret(seed + 1)} {fake_secret(seed + 10, 40)}"
        for seed in (1, 3)
    )
    rows = [
        (doc_id, example_text, None, f"owner{doc_id % 5}/repo{doc_id % 2}")
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, live_text, None, f"acme/repo{doc_id % 12}")
        for doc_id in range(100, 140)
    ]
    rows += [(200, f"passwd: changeme-now db://app:{fake_secret(5)}@host", None, None)]
    source = col("source")
    result_rows = scan_secrets(
        make_documents(spark, rows), source, substring_index(source, "/", 1)
    ).collect()
    findings = {
        row.doc_id: [
            (s.kind, s.n_owners, s.n_repositories, s.verdict) for s in row.secrets
        ]
        for row in result_rows
    }
    assert findings[0] == [("assign", 5, 10, "example")]
    assert findings[100] == [
        (kind, 1, 12, "live") for kind in ("assign", "bearer", "opaque")
    ]
    assert findings[200] == [("assign", 1, 1, "placeholder"), ("url", 1, 1, "live")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.find_secrets(spark, write_corpus(tmp_path)).collect() == []
