"""Compare sketch-based reports with exact results on the largest sample and on edge-case rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from marketlake.analytics import jobs
from marketlake.definitions import definition
from marketlake.quality.jobs import approx_profile_order_items
from tests.support import sorted_rows, run_sql


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def exact_result(query_name: str, data_dir: str) -> list[tuple]:
    return sorted_rows(run_sql(definition(query_name), data_dir))


def approx_count(count: int, abs_tolerance: int):
    return pytest.approx(count, rel=0.05, abs=abs_tolerance)


def test_buyers_per_seller(spark, data):
    expected = [
        (seller, items, approx_count(buyers, 2))
        for seller, items, buyers in exact_result("exact_buyers_per_seller", data)
    ]
    assert sorted_rows(jobs.approx_buyers_per_seller(spark, data)) == expected


def test_active_customers(spark, data):
    expected = [
        (day, *(approx_count(count, 3) for count in counts))
        for day, *counts in exact_result("exact_active_customers", data)
    ]
    assert sorted_rows(jobs.approx_active_customers(spark, data)) == expected


def test_column_profile(spark, data):
    expected = [
        (*counts, approx_count(distinct, 3))
        for *counts, distinct in exact_result("exact_profile_order_items", data)
    ]
    assert sorted_rows(approx_profile_order_items(spark, data)) == expected


def test_best_selling_products(spark, data):
    counts = dict(exact_result("items_per_product", data))
    total = sum(counts.values())
    estimates = dict(sorted_rows(jobs.approx_best_selling_products(spark, data)))
    assert estimates.keys() >= {
        product for product, count in counts.items() if count >= 0.003 * total
    }
    for product, estimate in estimates.items():
        assert counts[product] >= 0.002 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_order_value_quantiles(spark, data):
    values_by_month = defaultdict(list)
    for month, value in exact_result("order_values", data):
        values_by_month[month].append(value)
    actual = sorted_rows(jobs.approx_order_value_quantiles(spark, data))
    assert [(month, count) for month, count, *_ in actual] == [
        (month, len(values)) for month, values in values_by_month.items()
    ]
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(values_by_month[month], estimate) + 1
            max_rank = bisect_right(values_by_month[month], estimate)
            rank_tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
