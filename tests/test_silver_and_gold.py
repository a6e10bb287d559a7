"""Tests for silver cleaning rules and gold reports. All names and email addresses are fictitious."""

import pytest

from marketlake import schemas
from marketlake.plans import gold, jobs, silver
from marketlake.plans.silver import Tables
from tests.support import (
    EXTRACT_COLUMNS,
    day,
    make_df,
    item,
    get_physical_plan,
    sorted_rows,
)


def cleaned(spark, entity, rows):
    return silver.RULES[entity].clean(make_df(spark, schemas.BY_ENTITY[entity], rows))


def make_silver_items(spark, *item_overrides):
    return cleaned(
        spark,
        "order_items",
        [
            item(item_id, **overrides)
            for item_id, overrides in enumerate(item_overrides)
        ],
    )


def test_items_require_both_ids_and_are_deduplicated_on_cleaned_values(spark):
    rows = [
        item(None),
        item(1, order_id=None),
        item(0, line_total=10.004, order_date="2025-9-1"),
        item(0, line_total=9.996, order_date="2025-10-01"),
        item(0, line_total=10.0, order_date="unknown"),
    ]
    deduplicated_df = cleaned(spark, "order_items", rows).select(
        "order_item_id", "line_total", "order_date"
    )
    assert sorted_rows(deduplicated_df) == [(0, 10, day("2025-10-01"))]


def test_cleaning_preserves_extra_columns(spark):
    raw_df = make_df(
        spark,
        schemas.CUSTOMERS | {"loyalty.tier": "int"},
        [{"customer_id": "", "loyalty.tier": 3}],
    )
    cleaned_df = silver.CUSTOMERS.clean(raw_df)
    assert cleaned_df.columns == [
        "customer_id",
        "full_name",
        "city",
        "dob",
        "registration_date",
        "loyalty.tier",
    ]
    assert sorted_rows(cleaned_df) == [("", None, None, None, None, 3)]


@pytest.mark.parametrize("entity", silver.RULES)
def test_cleaning_is_idempotent(spark, awkward_data, entity):
    cleaned_df = Tables.open(spark, awkward_data).cleaned(entity)
    assert repr(
        sorted_rows(silver.RULES[entity].clean(cleaned_df.union(cleaned_df)))
    ) == repr(sorted_rows(cleaned_df))


def test_users_are_trimmed_validated_and_deduplicated(spark):
    rows = [
        ("1", " Ana ", " ANA@Mail.example "),
        ("1", " Ana ", " ANA@Mail.example "),
        ("1", "Zoe", "no address"),
        ("2", "Bo", None),
        ("3", "\tCy", "@"),
        (None, "Di", "di@mail.example"),
    ]
    users_df = silver.clean_users(make_df(spark, EXTRACT_COLUMNS["app_users"], rows))
    assert sorted_rows(users_df) == [
        ("1", "Ana", "ana@mail.example"),
        ("3", "\tCy", "@"),
    ]
    assert sorted_rows(silver.clean_users(users_df)) == sorted_rows(users_df)


def test_daily_sales_include_all_statuses_and_skip_items_with_null_amounts(spark):
    items_df = make_silver_items(
        spark,
        {"item_status": "Cancelled"},
        {"shipping_fee_item": None},
        {"order_date": None},
        {"order_date": "2025-03-02", "line_total": None},
    )
    assert sorted_rows(gold.daily_sales(items_df)) == [
        (None, 12.0),
        (day("2025-03-01"), 12.0),
        (day("2025-03-02"), None),
    ]


def test_commission_groups_by_product_name_and_excludes_unknown_products(spark):
    items_df = make_silver_items(
        spark, *({"product_id": product} for product in ("P1", "P2", "P3", "P9"))
    )
    products_df = cleaned(
        spark,
        "products",
        [("P1", "Lamp"), ("P2", "Lamp"), ("P3", "lamp"), ("P4", "Unsold")],
    )
    assert sorted_rows(
        gold.commission_by_product(gold.product_sales(items_df, products_df))
    ) == [("Lamp", 2.0), ("lamp", 1.0)]


def test_city_report_counts_distinct_customers_and_orders(spark):
    completed_items = [{"order_id": order} for order in (1, 1, 2, 3)]
    items_df = make_silver_items(
        spark, *completed_items, {"order_id": 4, "item_status": "Refunded"}
    )
    customers_df = cleaned(
        spark, "customers", [("C1", "Ana", "Alba"), ("C2", "Bo", "Brix")]
    )
    assert sorted_rows(gold.completed_orders_by_city(items_df, customers_df)) == [
        ("Alba", 1, 3)
    ]


def test_return_rate_is_rounded_to_two_decimals_before_threshold_check(spark):
    units = {
        "half": (1, 1),
        "50.004": (50_004, 49_996),
        "50.005": (50_005, 49_995),
        "no units": (1, -1),
    }
    sales = [
        {"product_id": product, "item_status": status, "quantity": quantity}
        for product, quantities in units.items()
        for status, quantity in zip(("Refunded", "Cancelled"), quantities)
    ]
    products_df = cleaned(spark, "products", [(product, "Lamp") for product in units])
    report_df = gold.high_return_products(
        gold.product_sales(make_silver_items(spark, *sales), products_df)
    )
    assert sorted_rows(report_df) == [("50.005", "Lamp", 50.01, 2.0, 1.0)]


def test_below_average_report_excludes_sellers_at_mean_or_without_sales(spark):
    sales = {"A": 0.1, "B": 0.1, "C": 0.2, "D": 0.4, "E": None, "unknown": 99.0}
    items_df = make_silver_items(
        spark,
        *(
            {"product_id": seller, "line_total": total}
            for seller, total in sales.items()
        ),
    )
    products_df = cleaned(
        spark, "products", [(seller, None, None, seller) for seller in sales]
    )
    sellers_df = cleaned(spark, "sellers", [(seller, "Shop") for seller in "ABCDEF"])
    report_df = gold.below_average_sellers(
        gold.product_sales(items_df, products_df), sellers_df
    )
    assert sorted_rows(report_df) == [("Shop", 0.1), ("Shop", 0.1)]


def test_lake_report_prunes_unused_columns(spark, small_data, tmp_path):
    jobs.run_sources_to_gold(spark, small_data, str(tmp_path))
    report_df = jobs.daily_sales(spark, str(tmp_path))
    expected_schema = (
        "line_total:decimal(18,2),shipping_fee_item:decimal(18,2),order_date:date"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in get_physical_plan(report_df)
    assert sorted_rows(report_df) == sorted_rows(jobs.daily_sales(spark, small_data))
