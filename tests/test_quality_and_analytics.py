"""Edge case tests with hand-calculated expected results. All contact details are fictitious."""

import datetime

import pytest

from marketlake.analytics import jobs as analytics
from marketlake.quality import jobs as quality
from tests.support import day, item, message, sorted_rows, write_extracts

MINIMAL_TABLES = {
    "customers": [("C1", "Ana", "Alba")],
    "products": [("P1", "Lamp", "Home", "S1")],
    "sellers": [{"seller_id": "S1", "city": "Brix"}],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: sorted_rows(
        job(spark, write_extracts(tmp_path, **MINIMAL_TABLES | tables))
    )


def date_plus_days(days: int) -> str:
    return str(day("2025-03-01") + datetime.timedelta(days=days))


def test_line_total_tolerance_is_one_cent_per_unit(run):
    items = [
        item(1, quantity=3, line_total=30.03),
        item(2, quantity=3, line_total=30.04),
        item(3, quantity=None),
    ]
    assert run(quality.validate_order_items, order_items=items) == [
        (2, "total_mismatch")
    ]


def test_low_volume_check_flags_empty_and_partial_days_but_not_normally_quiet_weekdays(
    run,
):
    counts = {days: 3 if days % 7 == 2 else 40 for days in range(35)} | {10: 0, 34: 15}
    items = [
        item(100 * days + n, order_date=date_plus_days(days))
        for days, count in counts.items()
        for n in range(count)
    ]
    assert run(quality.thin_order_days, order_items=items) == [
        (day(date_plus_days(10)), 0, 40),
        (day(date_plus_days(34)), 15, 40),
    ]


def test_low_volume_check_flags_every_day_of_long_outage_and_ignores_outlier_date(run):
    loaded_days = [*range(14), *range(94, 108)]
    items = [
        item(100 * days + n, order_date=date_plus_days(days))
        for days in loaded_days
        for n in range(20)
    ]
    result = run(
        quality.thin_order_days, order_items=[*items, item(-1, order_date="2099-01-01")]
    )
    assert result == [(day(date_plus_days(days)), 0, 20) for days in range(14, 94)]


def test_lateness_uses_first_message_per_item(run):
    events = [
        (item(1), 0),
        (item(1), 9),
        (item(2), 2),
        (item(3, order_date=date_plus_days(1)), 0),
        (item(4), 0),
        (item(0), 5),
    ]
    messages = [
        message(offset, payload, days * 24 * 60)
        for offset, (payload, days) in enumerate(events)
    ]
    assert run(quality.message_lateness, item_messages=messages) == [
        (-1, 1, 0.25),
        (0, 2, 0.75),
        (2, 1, 1.0),
    ]


def test_product_starting_exactly_at_abc_threshold_falls_in_next_class(run):
    sales = {"P1": 0.8, "P2": 0.15, "P3": 0.05, "P4": 0.0}
    items = [
        item(item_id, product_id=product, line_total=sales[product])
        for item_id, product in enumerate(sales)
    ]
    result = run(
        analytics.product_abc_classes,
        order_items=items,
        products=[(product,) for product in sales],
    )
    assert [(product, abc_class) for product, *_, abc_class in result] == [
        ("P1", "A"),
        ("P2", "B"),
        ("P3", "C"),
    ]


def test_seller_is_idle_at_ninety_days_since_last_sale_or_with_no_sales(run):
    items = [
        item(1),
        item(2, product_id="P2", order_date=date_plus_days(1)),
        item(3, item_status="", order_date=date_plus_days(90)),
    ]
    result = run(
        analytics.idle_sellers,
        order_items=items,
        products=[("P1", None, None, "S1"), ("P2", None, None, "S2")],
        sellers=[
            {"seller_id": seller, "status": "Active"} for seller in ("S1", "S2", "S3")
        ],
    )
    assert result == [
        ("S1", None, 1, day(date_plus_days(0)), 90),
        ("S3", None, 0, None, None),
    ]


def test_price_history_starts_new_period_on_reverted_price_but_not_on_sales_gap(run):
    prices = [(0, 5.0), (9, 5.0), (10, 4.0), (10, 6.0), (11, 5.0)]
    items = [
        item(n, order_date=date_plus_days(days), unit_price=price)
        for n, (days, price) in enumerate(prices)
    ]
    result = run(analytics.product_price_history, order_items=items)
    assert [
        (start_date.day, end_date.day, price, days)
        for _, start_date, end_date, price, days in result
    ] == [
        (1, 10, 5, 2),
        (11, 11, 6, 1),
        (12, 12, 5, 1),
    ]


def test_deliveries_are_distributed_over_every_day_of_multi_decade_window(run):
    items = [
        item(1),
        item(
            2,
            estimated_delivery_start=date_plus_days(2),
            estimated_delivery_end=date_plus_days(10_001),
        ),
    ]
    result = run(analytics.deliveries_due_per_day, order_items=items)
    assert [due for _, _, due, _ in result] == [1, 2, 2] + [1] * 9_998
    assert sum(
        expected_deliveries for *_, expected_deliveries in result
    ) == pytest.approx(2)


def test_copurchase_rank_is_highest_for_central_product(run):
    order_lines = [
        (1, "A"),
        (1, "B"),
        (1, "B"),
        (2, "B"),
        (2, "C"),
        (2, ""),
        (3, "alone"),
    ]
    items = [
        item(item_id, order_id=order, product_id=product)
        for item_id, (order, product) in enumerate(order_lines)
    ]
    leaf_rank = pytest.approx(19 / 74, rel=0.01)
    central_rank = pytest.approx(36 / 74, rel=0.01)
    assert run(analytics.product_copurchase_rank, order_items=items) == [
        ("A", 1, leaf_rank),
        ("B", 2, central_rank),
        ("C", 1, leaf_rank),
    ]


def test_campaign_performance_counts_enrolled_items_and_includes_campaigns_without_sales(
    run,
):
    discount_fields = {
        "product_campaign_id": 7,
        "quantity": 3,
        "unit_price_after_discount": 8.0,
        "line_total": 24.0,
    }
    items = [
        item(1, **discount_fields),
        item(1, product_campaign_id=6),
        item(2, item_status="Refunded", **discount_fields),
    ]
    result = run(
        analytics.campaign_performance,
        order_items=[*items, item(3)],
        product_campaigns=[(7, "P1", 1), (7, "P1", 2), (6, "P1", 1)],
        campaigns=[(1, "Spring"), (2, "Autumn"), (2, "Fall")],
    )
    assert result == [(1, "Spring", 0, 0, 0, 0), (2, "Fall", 2, 1, 24, 6)]


def test_best_active_offer_has_highest_discount_then_lowest_campaign_id(run):
    campaign_periods = {1: (0, 9), 2: (5, 9), 3: (5, 20), 4: (0, 20)}
    result = run(
        analytics.campaign_eligibility,
        order_items=[
            item(days, order_date=date_plus_days(days), discount_percent=10.0)
            for days in (-1, 0, 9, 10, 21)
        ],
        product_campaigns=[
            (1, "P1", 1, 10.0),
            (2, "P1", 2, 30.0),
            (3, "P1", 3, 30.0),
            (4, "P1", 4, 101.0),
        ],
        campaigns=[
            (campaign_id, "", "", date_plus_days(start), date_plus_days(end))
            for campaign_id, (start, end) in campaign_periods.items()
        ],
    )
    assert result == [
        (0, 1, 10, 10, False),
        (9, 2, 30, 10, True),
        (10, 3, 30, 10, True),
    ]


def test_cohort_retention_counts_all_customers_and_distinct_monthly_buyers(run):
    customers = [
        {"customer_id": f"C{n}", "registration_date": "2025-01-31"} for n in range(4)
    ]
    items = [
        item(1),
        item(2),
        item(3, order_date="2025-02-01", customer_id="C2"),
        item(4, customer_id="C2"),
    ]
    items += [
        item(5, order_date="2024-12-31"),
        item(6, customer_id="C3", item_status="Cancelled"),
    ]
    result = run(analytics.cohort_retention, order_items=items, customers=customers)
    assert result == [
        (day("2025-01-01"), 1, 1, 4, 0.25),
        (day("2025-01-01"), 2, 2, 4, 0.5),
    ]


def test_rollup_keeps_unknown_products_and_counts_distinct_orders_per_level(run):
    items = [
        item(1),
        item(2, product_id="gone", line_total=None),
        item(3, item_status="Refunded"),
    ]
    march = day("2025-03-01")
    assert run(analytics.sales_rollup, order_items=items) == [
        (0, None, None, None, 2, 1, 10),
        (1, march, None, None, 2, 1, 10),
        (2, march, None, None, 1, 1, 0),
        (2, march, "Home", None, 1, 1, 10),
        (3, march, None, "Alba", 1, 1, 0),
        (3, march, "Home", "Alba", 1, 1, 10),
    ]


def test_rolling_window_spans_seven_calendar_days(run):
    items = [
        item(days, order_date=date_plus_days(days), line_total=total)
        for days, total in ((0, 1.0), (6, 2.0), (7, 4.0))
    ]
    result = run(
        analytics.seller_sales_trend, order_items=[*items, item(9, order_date=None)]
    )
    assert [row[2:] for row in result] == [(1, 1, 1), (2, 3, 3), (4, 6, 7)]


def test_seller_statement_charges_fees_only_on_completed_items(run):
    items = [
        item(1),
        item(2, item_status="Refunded"),
        item(3, item_status="Cancelled"),
        item(4, order_date=""),
    ]
    assert run(analytics.seller_monthly_statement, order_items=items) == [
        ("S1", None, 10, 0, 1, 0.5, 8.5),
        ("S1", day("2025-03-01"), 10, 10, 1, 0.5, 8.5),
    ]


def test_route_delivery_quantiles_are_not_interpolated(run):
    items = [
        item(item_id, estimated_delivery_end=date_plus_days(days))
        for item_id, days in enumerate([-1, 0, 2, 4, 30])
    ]
    assert run(analytics.delivery_promise_by_route, order_items=items) == [
        ("Brix", "Alba", 4, 9, 2, 30)
    ]


def test_orphan_references_are_reported_per_foreign_key_with_affected_sales(run):
    items = [
        item(1, product_id="p1"),
        item(2, product_id="P2", customer_id=None),
        item(3, product_id="P2"),
    ]
    assert run(
        quality.orphan_references,
        order_items=items,
        products=[("P2", "", "", "S9"), ("P3", "", "", "S9")],
    ) == [
        ("item_customer", None, 1, 10),
        ("item_product", "p1", 1, 10),
        ("product_seller", "S9", 2, 20),
    ]


def test_only_duplicates_with_different_values_are_conflicts(run):
    customers = [
        ("C1", "Ana", None),
        ("C1", "Ana", None),
        ("C1", "ana", ""),
        (None, "Bo"),
        (None, "Cy"),
    ]
    result = run(
        quality.conflicting_duplicates,
        order_items=[item(1), item(1)],
        customers=customers,
    )
    assert result == [("customers", "C1", 3, 2, "full_name,city")]


def test_headers_backfill_only_missing_item_fields(run):
    items = [
        item(1),
        item(2, customer_id="", order_date="unknown"),
        item(3, order_id=2, customer_id=None),
    ]
    headers = [(1, "C7", "2025-03-09"), (1, "C8", "2025-3-2")]
    assert run(
        quality.backfill_items_from_headers, order_items=items, order_headers=headers
    ) == [
        (1, 1, "C1", day("2025-03-01"), False),
        (2, 1, "C8", day("2025-03-09"), True),
        (3, 2, None, day("2025-03-01"), False),
    ]


def test_payments_are_reconciled_to_the_cent(run):
    items = [item(item_id, order_id=item_id) for item_id in (1, 2, 3)]
    headers = [
        {"order_id": order, "amount_paid": paid}
        for order, paid in ((1, 12.004), (2, 12.005), (4, 5.0))
    ]
    assert run(
        quality.reconcile_order_payments, order_items=items, order_headers=headers
    ) == [
        (2, "amount_differs", 12, 12.01),
        (3, "no_header", 12, None),
        (4, "no_items", None, 5),
    ]


def test_stream_is_reconciled_with_database_only_for_dates_it_covers(run):
    payloads = [item(1, item_status="Refunded"), item(1), item(2), item(5)]
    result = run(
        quality.reconcile_stream_with_database,
        order_items=[item(1), item(2), item(3), item(4, order_date=date_plus_days(-1))],
        order_items_later=[item(2, line_total=11.0)],
        item_messages=[
            message(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    assert result == [
        (2, "differs", "Completed", "Completed", 11, 10),
        (3, "missing_in_stream", "Completed", None, 10, None),
        (5, "missing_in_database", None, "Completed", None, 10),
    ]
