"""Compare basket counts and PageRank with brute force, using a tiny block size so most baskets count as large."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from marketlake.operators import baskets as basket_operators
from marketlake.operators.baskets import Baskets
from marketlake.operators.centrality import pagerank
from tests.support import make_df, sorted_rows


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    rng = random.Random(8)
    random_baskets = [rng.sample(range(14), rng.randint(1, 7)) for _ in range(60)]
    chained_baskets = [[item, item + 1] for item in range(100, 105)]
    return [
        list(range(30)),
        list(range(5, 40)),
        *random_baskets,
        *chained_baskets,
        [200, 201],
        [300],
    ]


@pytest.fixture
def baskets(spark, contents, at_scale, monkeypatch) -> Baskets:
    monkeypatch.setattr(basket_operators, "BLOCK_ITEMS", 3)
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets.of(
        make_df(spark, {"order": "bigint", "product": "bigint"}, rows + rows[::7]),
        "order",
        "product",
    )


def count_itemsets(contents, size) -> Counter:
    return Counter(
        itemset for items in contents for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (3, 2), (4, 4)])
def test_frequent_itemsets(baskets, contents, min_baskets, max_size):
    itemset_counts = sum(
        (count_itemsets(contents, size) for size in range(2, max_size + 1)), Counter()
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= min_baskets
    )
    assert any(len(itemset) == max_size for itemset, _ in expected)
    assert sorted_rows(baskets.frequent_sets(min_baskets, max_size)) == expected


def test_neighbour_counts(baskets, contents):
    expected = Counter(item for pair in count_itemsets(contents, 2) for item in pair)
    assert sorted_rows(baskets.neighbour_counts()) == sorted(expected.items())


def test_pagerank_matches_exact_solution_within_tolerance(baskets, contents):
    edges = count_itemsets(contents, 2)
    items = sorted({item for pair in edges for item in pair})
    weights = np.zeros((len(items), len(items)))
    for (src, dst), count in edges.items():
        weights[items.index(src), items.index(dst)] = weights[
            items.index(dst), items.index(src)
        ] = count
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(items), 0.15 / len(items)))

    scores = dict(sorted_rows(pagerank(baskets)))
    assert scores == pytest.approx(dict(zip(items, exact_scores)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_counts_are_exact_for_basket_too_large_for_pair_enumeration(spark):
    large_df = spark.range(100_000).select(
        lit(0).cast("bigint").alias("order"), col("id").alias("product")
    )
    small_df = make_df(
        spark,
        {"order": "bigint", "product": "bigint"},
        [(1, 7), (1, 8), (2, 7), (2, 8), (2, -1)],
    )
    baskets = Baskets.of(large_df.union(small_df), "order", "product")
    assert sorted_rows(baskets.frequent_sets(3, 4)) == [([7, 8], 3)]
    assert sorted_rows(baskets.neighbour_counts().groupBy("neighbours").count()) == [
        (2, 1),
        (99_999, 99_998),
        (100_000, 2),
    ]


def test_avoids_pair_enumeration_for_large_baskets_with_little_overlap(spark):
    disjoint_df = spark.range(400_000).select(
        (col("id") % 8).alias("order"), col("id").alias("product")
    )
    singletons_df = disjoint_df.select(
        (col("product") * 2 + 100).alias("order"), "product"
    )
    shared_df = make_df(
        spark,
        dict(disjoint_df.dtypes),
        [(order, product) for order in range(8) for product in (-2, -1)],
    )
    order_lines_df = (
        disjoint_df.union(singletons_df)
        .union(singletons_df.withColumn("order", col("order") + 1))
        .union(shared_df)
    )
    assert sorted_rows(
        Baskets.of(order_lines_df, "order", "product").frequent_sets(3, 2)
    ) == [([-2, -1], 8)]


def test_counts_many_large_baskets_exactly_without_pair_enumeration(spark):
    # Each 5,000-product basket shares its last two products with the next. Two more products appear in every basket.
    order = col("id") % 100
    position = floor(col("id") / 100)
    chained_df = spark.range(500_000).select(
        order.alias("order"), (order * 4_998 + position).alias("product")
    )
    shared_df = make_df(
        spark,
        dict(chained_df.dtypes),
        [(order, product) for order in range(100) for product in (-2, -1)],
    )
    baskets = Baskets.of(chained_df.union(shared_df), "order", "product")
    assert sorted_rows(baskets.frequent_sets(3, 3)) == [([-2, -1], 100)]
    degree_distribution_df = baskets.neighbour_counts().groupBy("neighbours").count()
    assert sorted_rows(degree_distribution_df) == [
        (5_001, 499_604),
        (9_999, 198),
        (499_803, 2),
    ]


def test_pagerank_is_empty_without_cooccurring_items(spark):
    assert pagerank(
        Baskets.of(spark.range(3).withColumn("product", lit(1)), "id", "product")
    ).isEmpty()
