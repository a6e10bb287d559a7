"""Tests for the jobs that process help desk refund claims."""

import numpy as np
import pytest

from marketlake.models.jobs import estimate_claim_rates
from marketlake.quality.jobs import audit_refund_claims
from tests.support import item, sorted_rows, write_extracts


def test_audit_reports_each_incorrectly_paid_claim_once(spark, tmp_path):
    items = [
        item(1),
        item(2, item_status="Refunded"),
        item(3, item_status="Cancelled"),
        item(4),
    ]
    claims = [
        (10, 1, "2025-03-09", "Granted"),
        (11, 1, "2025-3-5", " granted "),
        (12, 1, "2025-02-01", "Granted"),
        (13, 1, "unknown", "Granted"),
        (14, 2, "2025-03-05", "Granted"),
        (14, 2, "2025-03-05", "Open"),
        (15, 3, "2025-03-05", "Granted"),
        (16, 3, "2025-03-05", "Denied"),
        (17, None, "2025-03-05", "Granted"),
        (18, 99, "2025-03-05", "Granted"),
        *[(19, 4, None, "Granted")] * 2,
    ]
    findings_df = audit_refund_claims(
        spark, write_extracts(tmp_path, order_items=items, refund_claims=claims)
    )
    assert sorted_rows(findings_df.select("claim_id", "finding", "line_total")) == [
        (10, "repeated_claim", 10.0),
        (12, "before_order", 10.0),
        (13, "repeated_claim", 10.0),
        (14, "already_refunded", 10.0),
        (15, "cancelled_item", 10.0),
        (17, "unknown_item", None),
        (18, "unknown_item", None),
    ]


def write_claim_extracts(folder, customer_counts: list[tuple[int, int]]) -> str:
    """Write extracts with one customer per (order count, claimed order count) pair."""
    orders = [
        (f"C{i:04}", order_index < n_claimed)
        for i, (n_orders, n_claimed) in enumerate(customer_counts)
        for order_index in range(n_orders)
    ]
    return write_extracts(
        folder,
        order_items=[
            item(i, order_id=i, customer_id=customer_id)
            for i, (customer_id, _) in enumerate(orders)
        ],
        customers={(customer_id,) for customer_id, _ in orders},
        refund_claims=[(i, i) for i, (_, has_claim) in enumerate(orders) if has_claim]
        * 2,
    )


def test_estimated_rates_have_lower_error_than_raw_rates_or_global_mean(
    spark, tmp_path, at_scale
):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(0.5, 6, 800)
    order_counts = rng.geometric(0.12, 800)
    claim_counts = rng.binomial(order_counts, true_rates)
    estimates_df = estimate_claim_rates(
        spark, write_claim_extracts(tmp_path, list(zip(order_counts, claim_counts)))
    )
    estimates_df = estimates_df.toPandas().sort_values("customer_id")

    def sum_squared_errors(rates) -> float:
        return ((rates - true_rates) ** 2).sum()

    assert (estimates_df.order_count == order_counts).all() and (
        estimates_df.claimed_orders == claim_counts
    ).all()
    assert sum_squared_errors(estimates_df.expected_rate) < 0.7 * min(
        sum_squared_errors(claim_counts / order_counts),
        sum_squared_errors(true_rates.mean()),
    )
    assert estimates_df.needs_review.sum() >= 5
    assert (true_rates[estimates_df.needs_review] > true_rates.mean()).all()


@pytest.mark.parametrize(
    ("records", "rate"),
    [([], None), ([(3, 0), (1, 0)], 0.0), ([(4, 1)], 0.25), ([(1, 1), (1, 0)], 0.5)],
)
def test_falls_back_to_global_rate_without_evidence_that_customers_differ(
    spark, tmp_path, records, rate
):
    estimates_df = estimate_claim_rates(spark, write_claim_extracts(tmp_path, records))
    assert sorted_rows(estimates_df.select("expected_rate", "needs_review")) == [
        (rate, False)
    ] * len(records)
