import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from marketlake.operators import joins
from marketlake.operators.changes import diff_snapshots
from marketlake.operators.combine import align_to_schema, upsert_by_key
from marketlake.operators.components import connected_components, shared_link_edges
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import fits_broadcast, find_hot_keys, join_on, lookup
from marketlake.operators.profile import exact_profile
from marketlake.operators.ranking import (
    exact_quantiles,
    top_per_group,
    with_running_totals,
)
from tests.support import day, make_df, get_physical_plan, sorted_rows, settings

KEY_VALUE_COLUMNS = {"key": "bigint", "value": "string"}


def test_deduplicate_keeps_max_row_ordering_nulls_first_and_strings_by_code_point(
    spark,
):
    rows = [
        (1, None),
        (1, ""),
        (2, "Z"),
        (2, "a"),
        (3, "ｚ"),
        (3, "🎁"),
        (None, "x"),
        (None, "y"),
        (4, None),
    ]
    expected = [(None, "y"), (1, ""), (2, "a"), (3, "🎁"), (4, None)]
    assert (
        sorted_rows(
            deduplicate_by_key(make_df(spark, KEY_VALUE_COLUMNS, rows), ["key"])
        )
        == expected
    )
    assert (
        sorted_rows(
            deduplicate_by_key(
                make_df(spark, KEY_VALUE_COLUMNS, rows[::-1] * 2).repartition(3),
                ["key"],
            )
        )
        == expected
    )


def test_upsert_prefers_increment_and_matches_columns_by_name(spark):
    base_df = make_df(spark, KEY_VALUE_COLUMNS, [(1, "one"), (2, "two")])
    increment_df = make_df(spark, KEY_VALUE_COLUMNS, [(2, None), (3, "three")]).select(
        "value", "key"
    )
    assert sorted_rows(upsert_by_key(base_df, increment_df, ["key"])) == [
        (1, "one"),
        (2, None),
        (3, "three"),
    ]


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how, match_nulls):
    keys = [1] * 40 + [None] * 30 + [9] * 20 + [2, 3, 4]
    fact_df = make_df(spark, KEY_VALUE_COLUMNS, [(key, "copy") for key in keys])
    dim_df = make_df(
        spark,
        {"key": "bigint", "name": "string"},
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")],
    )
    expected_df = join_on(fact_df, dim_df, ["key"], how, match_nulls)
    actual_df = lookup(fact_df, dim_df, "key", how, match_nulls)
    assert (actual_df.columns, sorted_rows(actual_df)) == (
        expected_df.columns,
        sorted_rows(expected_df),
    )


def test_lookup_distributes_hot_key_across_partitions(spark, at_scale):
    fact_df = spark.range(0, 3200, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    joined_df = lookup(fact_df, spark.range(10).toDF("key"), "key")
    assert (
        max(
            Counter(
                row[0] for row in joined_df.select(spark_partition_id()).collect()
            ).values()
        )
        <= 1600
    )


def test_number_of_broadcast_hot_keys_is_capped(spark, at_scale, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    fact_df = make_df(
        spark, KEY_VALUE_COLUMNS, [(key,) for key in range(1, 12) for _ in range(key)]
    )
    assert sorted_rows(find_hot_keys(fact_df, ["key"])) == [(10, 10), (11, 11)]
    assert (
        lookup(fact_df, spark.range(12).toDF("key"), "key").count() == fact_df.count()
    )


def test_fits_broadcast_respects_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(spark.range(10))


def test_align_to_schema_reorders_casts_and_adds_missing_columns(spark):
    source_df = make_df(
        spark,
        {"extra": "int", "on": "string", "id": "double"},
        [(0, " 2025-3-1", 7.0), (0, "2025", 1e30)],
    )
    aligned_df = align_to_schema(
        source_df, {"id": "bigint", "on": "date", "note": "string"}
    )
    assert aligned_df.dtypes == [("id", "bigint"), ("on", "date"), ("note", "string")]
    assert sorted_rows(aligned_df) == [(None, None, None), (7, day("2025-03-01"), None)]


def test_diff_snapshots_uses_null_safe_comparison(spark):
    old_df = make_df(
        spark, KEY_VALUE_COLUMNS, [(1, None), (2, None), (3, "gone"), (5, "a")]
    )
    new_df = make_df(
        spark, KEY_VALUE_COLUMNS, [(1, None), (2, ""), (4, None), (5, "A")]
    )
    expected = [
        (2, "update", ""),
        (3, "delete", "gone"),
        (4, "insert", None),
        (5, "update", "A"),
    ]
    assert sorted_rows(diff_snapshots(old_df, new_df, "key")) == expected


def test_exact_profile_counts_values_and_reports_columns_of_empty_table(spark):
    columns = {"text": "string", "a.number": "double"}
    rows = [("a", 0.0), ("A", -0.0), ("a", None), ("", 1.5), (None, 1.5)]
    assert sorted_rows(exact_profile(make_df(spark, columns, rows))) == [
        ("a.number", 5, 4, 2),
        ("text", 5, 3, 2),
    ]
    assert sorted_rows(exact_profile(make_df(spark, columns, []))) == [
        ("a.number", 0, 0, 0),
        ("text", 0, 0, 0),
    ]


def test_running_totals_match_cumulative_sums_and_avoid_single_partition(
    spark, at_scale
):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice([5, 5, rng.randint(-9, 99)]), row_id) for row_id in range(500)
    )
    df = make_df(
        spark, {"amount": "bigint", "id": "bigint"}, rng.sample(rows, len(rows))
    )
    ranked_df = with_running_totals(
        df, ["amount", "id"], {"rank": lit(1), "sum": col("amount")}
    )
    sums = accumulate(amount for amount, _ in rows)
    assert sorted_rows(ranked_df) == [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, sums), start=1)
    ]
    assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("size", [1, 4, 203])
def test_exact_quantiles_match_nearest_rank_method(spark, at_scale, size):
    rng = random.Random(size)
    rows = [(rng.randint(0, 3), rng.randint(-500, 500)) for _ in range(size)]
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    actual = exact_quantiles(
        make_df(spark, {"a": "int", "b": "bigint"}, rows),
        [col("a"), col("b")],
        probabilities,
    )
    assert actual == [
        [sorted(column)[ceil(p * size) - 1] for p in probabilities]
        for column in zip(*rows)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("group", col("id") < 90)
    top_df = top_per_group(df, ["group"], [desc("id")], 2, "rank")
    assert sorted_rows(top_df) == [
        (88, True, 2),
        (89, True, 1),
        (98, False, 2),
        (99, False, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99, spoke) for spoke in range(50, 99)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    expected = [
        (2, 1),
        (3, 1),
        *((node, 50) for node in range(51, 100)),
        *((node, 100) for node in range(101, 400)),
    ]
    assert sorted_rows(components_df) == expected


def test_high_degree_link_produces_one_edge_per_node(spark, at_scale):
    links_df = make_df(
        spark,
        {"node": "bigint", "link": "string"},
        [*((node, "hub") for node in range(200)), (500, "own")],
    )
    assert sorted_rows(shared_link_edges(links_df)) == [
        (node, 0) for node in range(200)
    ]
