import operator
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from marketlake.definitions import definition
from marketlake.llm import jobs
from marketlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from marketlake.llm.trie import PatriciaTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_result, sorted_rows


@given(st.lists(st.text("ab\x00", max_size=5).map(str.encode) | st.none()))
def test_each_key_is_counted_either_in_trie_or_in_spill(operations):
    trie = PatriciaTrie(operator.add)
    spilled = Counter()
    for key in operations:
        if key is None:
            spilled.update(dict(trie.spill()))
        elif not trie.insert(key, 1):
            spilled[key] += 1
    in_memory = Counter(dict(trie.items()))
    expected = Counter(key for key in operations if key is not None)
    assert in_memory + spilled == expected
    assert not in_memory.keys() & spilled.keys()
    assert bool(in_memory) == bool(expected)


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab c"),
        (2, "a b\tc"),
        (3, "a\nb c"),
        (None, "a b c"),
        (4, "Abc"),
        (5, "a bc"),
        (6, "ab"),
    ]
    assert sorted_rows(
        exact_duplicates(make_documents(spark, rows)).drop("digest", "text_hash")
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_matches_sql_on_sample_edge_case_and_empty_corpora(
    spark, medium_data, tmp_path_factory
):
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_ROWS
    )
    for data_dir in (
        medium_data,
        edge_case_dir,
        write_corpus(tmp_path_factory.mktemp("none")),
    ):
        assert_same_result(
            jobs.find_exact_duplicates(spark, data_dir),
            run_sql(definition("exact_duplicates"), data_dir),
        )


def test_spilling_subtrees_preserves_results(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(120)]
    docs = make_documents(
        spark,
        [
            (doc_id, rng.choice(texts) if doc_id % 3 else texts[0])
            for doc_id in range(600)
        ],
    )
    assert sorted_rows(exact_duplicates(docs, trie_bytes=8_000)) == sorted_rows(
        exact_duplicates(docs)
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (1, "one id with this  text")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [
        None,
        1,
        9003,
        9004,
        9005,
        9006,
        9007,
        9008,
    ]
    assert (
        deduplicated_df.filter("doc_id = 9005").first().text
        == "and also with quite another"
    )
