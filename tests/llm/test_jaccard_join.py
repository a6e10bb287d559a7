import random
from collections import Counter
from itertools import combinations

import pytest

from marketlake.llm import jaccard_join, jobs, shingle_sets
from marketlake.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows
from tests.support import sorted_rows


def brute_force(rows: list[tuple], width: int, percent: int) -> Counter:
    doc_shingles = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        doc_shingles.append(
            (doc_id, {tuple(words[start : start + width]) for start in starts})
        )
    component_ids = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (id_a, a), (id_b, b) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None and pair[1]], 2
    ):
        if (
            2 * len(a) > len(b)
            and 2 * len(b) > len(a)
            and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        ):
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in doc_shingles
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts of varying length with chains of edited copies, so many pairs fall near the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for length in (3, 6, 9, 12, 16, 24, 40, 60, 150):
        variants = [[f"w{rng.randrange(40)}" for _ in range(length)]]
        for _ in range(120 if length == 60 else 25):
            words = list(rng.choice(variants[:1] * 20 + variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 2)] = [
                    f"W{rng.randrange(40)}"
                ] * rng.randint(0, 1)
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return [(i - 50, text) for i, text in enumerate(texts)]


def test_matches_brute_force_on_sample_data(spark, medium_data):
    actual = Counter(sorted_rows(jobs.find_similar_documents(spark, medium_data)))
    assert actual == brute_force(read_rows(medium_data), 4, 85)


@pytest.mark.parametrize(
    ("boundary", "width", "percent"), [(0, 4, 85), (20, 2, 70), (10_000, 5, 80)]
)
def test_connected_components_are_exact_for_any_size_boundary(
    spark, boundary, width, percent
):
    rows = generate_near_duplicates(boundary)
    result_df = find_similar_groups(
        make_documents(spark, rows), width, percent, boundary
    )
    assert Counter(sorted_rows(result_df)) == brute_force(rows, width, percent)


def test_groups_spanning_multiple_tiles_stay_connected(spark, monkeypatch, at_scale):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    monkeypatch.setattr(shingle_sets, "POSTINGS_PER_BUCKET", 3_000)
    monkeypatch.setattr(shingle_sets, "COMMON_TABLE_SIZE", 20)
    rows = generate_near_duplicates(7)
    assert Counter(
        sorted_rows(find_similar_groups(make_documents(spark, rows), 4, 85))
    ) == brute_force(rows, 4, 85)


def test_edge_cases_and_similarity_exactly_at_threshold(spark):
    words = [f"t{i}" for i in range(23)]
    threshold_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:])),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *threshold_rows,
        (4, "AND also\twith quite another"),
        (5, EDGE_CASE_ROWS[-1][1][500:]),
        (6, EDGE_CASE_ROWS[7][1]),
    ]
    actual = Counter(
        sorted_rows(find_similar_groups(make_documents(spark, rows), 4, 85))
    )
    assert actual == brute_force(rows, 4, 85)
    assert {
        (2, 17, 1),
        (3, 16, 3),
        (9005, 2, 4),
        (9001, 0, 9001),
        (None, 2, None),
    } <= actual.keys()


def test_size_boundary_increases_when_small_sets_would_scan_long_posting_lists(spark):
    def compute_boundary(scan_cost: float) -> int:
        rows = [(size, list(range(size)), scan_cost) for size in (20, 50, 5_000)]
        return choose_size_boundary(
            spark.createDataFrame(
                rows, "size long, shingles array<long>, scanned double"
            ),
            85,
        )

    assert [
        compute_boundary(2.0),
        compute_boundary(1_000.0),
        compute_boundary(100_000.0),
    ] == [0, 21, 51]


def test_deduplication_keeps_smallest_id_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (4, "other"),
            (5, None),
            (6, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs.withColumnRenamed("label", "node"))
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [None, 2, 4, 5, 6]
    assert len(deduplicated_df.columns) == len(docs.columns)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(make_documents(spark, [])).collect() == []
