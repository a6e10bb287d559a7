"""Test the ML jobs against simple baselines on held-out data, and on small datasets with known results."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from marketlake import schemas
from marketlake.definitions import definition, expand_definitions
from marketlake.models import demand, jobs, listings, refund_risk, suggestions
from marketlake.models.jobs import TRAINING_CUTOFF
from marketlake.plans.silver import Tables
from tests.support import make_df, item, sorted_rows, run_sql, write_extracts


def table(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expand_definitions(query), data_dir).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("size", ["medium_data", "large_data"])
def test_refund_risk_is_competitive_with_product_refund_rate_baseline(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    labelled = table(
        "SELECT order_item_id, product_id, order_date, item_status = 'Refunded' AS outcome FROM $silver_order_items "
        "WHERE item_status IN ('Completed', 'Refunded') AND order_date IS NOT NULL",
        data_dir,
    )
    train = labelled[labelled.order_date < TRAINING_CUTOFF]
    holdout = labelled[labelled.order_date >= TRAINING_CUTOFF]
    scored = holdout.merge(
        jobs.predict_refunds(spark, data_dir).toPandas(),
        how="outer",
        validate="one_to_one",
    )
    base_rate = train.outcome.mean()
    product_rates = scored.product_id.map(
        train.groupby("product_id").outcome.mean()
    ).fillna(base_rate)

    assert scored.refunded.equals(scored.outcome)
    baseline_auc = area_under_curve(product_rates, scored.outcome)
    assert (
        area_under_curve(scored.refund_probability, scored.outcome)
        >= baseline_auc - 0.02
    )
    assert ((scored.refund_probability - scored.outcome) ** 2).mean() < (
        (base_rate - scored.outcome) ** 2
    ).mean()


def test_holdout_labels_do_not_leak_into_refund_risk(spark, awkward_data):
    tables = Tables.open(spark, awkward_data)
    is_holdout_refund = (col("order_date") >= TRAINING_CUTOFF) & (
        col("item_status") == "Refunded"
    )
    status = when(is_holdout_refund, "Completed").otherwise(col("item_status"))
    altered_items_df = tables.items.withColumn("item_status", status)
    original_scores, altered_scores = (
        dict(
            sorted_rows(
                refund_risk.refund_probabilities(
                    items_df, tables.products, TRAINING_CUTOFF
                ).drop("refunded")
            )
        )
        for items_df in (tables.items, altered_items_df)
    )
    assert original_scores == pytest.approx(altered_scores)
    assert original_scores
    assert all(0 <= probability <= 1 for probability in original_scores.values())


@pytest.mark.parametrize(
    "job", [jobs.predict_refunds, jobs.forecast_category_demand, jobs.segment_customers]
)
def test_models_run_in_session_with_observed_metrics(spark, small_data, job):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert job(spark, small_data).collect()


def test_refund_probability_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_extracts(tmp_path, order_items=[item(1, order_date="2025-08-01")])
    assert sorted_rows(jobs.predict_refunds(spark, data_dir)) == [(1, False, 0.5)]


def test_forecast_beats_mean_and_seasonal_naive_baselines(spark, large_data):
    sales = table(
        "SELECT category, order_date, quantity FROM $completed_items JOIN $silver_products USING (product_id)",
        large_data,
    )
    units = sales.pivot_table("quantity", "order_date", "category", "sum", fill_value=0)
    units = units.reindex(
        pd.date_range(units.index.min(), units.index.max()).date, fill_value=0
    )
    history = units.to_numpy()[:-28]
    actual = units.to_numpy()[-28:]
    result = (
        jobs.forecast_category_demand(spark, large_data)
        .toPandas()
        .pivot(index="forecast_date", columns="category")
    )

    def sum_squared_errors(forecast) -> float:
        return ((forecast - actual) ** 2).sum()

    assert (result.actual_units.to_numpy() == actual).all()
    baselines = history.mean(axis=0), np.tile(history[-7:], (4, 1))
    assert sum_squared_errors(result.forecast_units.to_numpy()) < min(
        map(sum_squared_errors, baselines)
    )


@pytest.mark.parametrize(
    ("pattern", "length"),
    [
        *(
            (pattern, 200)
            for pattern in (
                "opposite weeks",
                "raised three weeks ago",
                "raised last week",
                "steady",
            )
        ),
        ("raised last week", 14),
        ("raised ten days ago", 21),
        ("opposite trends", 60),
    ],
)
def test_forecast_is_competitive_with_baselines_across_demand_patterns(
    spark, pattern, length
):
    days = np.arange(length + 28)
    start_date = datetime.date(2025, 1, 6)
    is_weekend = days % 7 >= 5
    days_ago = length - days
    steady = np.full(len(days), 100)
    mean_demand = {
        "opposite weeks": [
            np.where(is_weekend, 500, 40),
            np.where(is_weekend, 20, 230),
        ],
        "raised three weeks ago": [
            np.where(days_ago <= 21, 400, 150) * np.where(is_weekend, 1.3, 1),
            steady,
        ],
        "raised ten days ago": [np.where(days_ago <= 10, 400, 150), steady],
        "raised last week": [np.where(days_ago <= 7, 400, 150)],
        "opposite trends": [100 + days / 2, 400 - days / 2],
        "steady": [steady] * 4,
    }[pattern]
    units = np.random.default_rng(1).poisson(mean_demand)
    history = units[:, :length]
    actual = units[:, length:]
    rows = [
        (str(category), start_date + datetime.timedelta(int(offset)), int(qty))
        for (category, offset), qty in np.ndenumerate(history)
    ]
    history_df = make_df(
        spark, {"category": "string", "day": "date", "units": "bigint"}, rows
    )
    date_bounds = (
        start_date + datetime.timedelta(offset) for offset in (0, length, length + 27)
    )
    forecast_rows = sorted_rows(
        demand.forecast(history_df, make_df(spark, schemas.CAMPAIGNS, []), *date_bounds)
    )

    forecast = np.reshape([row[2] for row in forecast_rows], actual.shape)
    baselines = history.mean(axis=1, keepdims=True), np.tile(history[:, -7:], 4)
    assert ((forecast - actual) ** 2).sum() <= 1.1 * min(
        ((baseline - actual) ** 2).sum() for baseline in baselines
    )


def test_forecast_captures_rare_campaign_uplift_among_300_types(spark):
    dates = [
        datetime.date(2024, 1, 1) + datetime.timedelta(offset) for offset in range(400)
    ]
    # The first 299 campaign types run for two days with no uplift. The last has only one day of training data.
    spans = [(i, i + 1, f"type {i}") for i in range(299)] + [
        (360, 360, "rare"),
        (390, 390, "rare"),
    ]
    campaigns = [
        (0, "", campaign_type, str(dates[start]), str(dates[end]))
        for start, end, campaign_type in spans
    ]
    sales = [
        ("Home", dates[offset], 900 if offset == 360 else 100) for offset in range(372)
    ]
    history_df = make_df(
        spark, {"category": "string", "day": "date", "units": "bigint"}, sales
    )
    forecast_df = demand.forecast(
        history_df,
        make_df(spark, schemas.CAMPAIGNS, campaigns),
        dates[0],
        dates[372],
        dates[399],
    )
    assert [row.day for row in forecast_df.where("forecast_units > 500").collect()] == [
        dates[390]
    ]


def test_horizon_sales_do_not_leak_into_forecast(spark, awkward_data):
    tables = Tables.open(spark, awkward_data)
    original_forecast = demand.backtest(
        tables.items, tables.products, tables.raw("campaigns")
    ).toPandas()
    in_horizon = col("order_date") >= original_forecast.forecast_date.min()
    altered_items_df = tables.items.withColumn(
        "quantity", when(in_horizon, 500).otherwise(col("quantity"))
    )
    altered_forecast = demand.backtest(
        altered_items_df, tables.products, tables.raw("campaigns")
    ).toPandas()

    merged = original_forecast.merge(
        altered_forecast, "outer", ["category", "forecast_date"]
    )
    assert len(merged) == 28 * original_forecast.category.nunique()
    assert np.allclose(merged.forecast_units_x, merged.forecast_units_y)
    assert merged.forecast_units_x.between(0, 1e9).all()


@pytest.mark.parametrize(
    ("quantity", "last_day", "rows"),
    [(3, "2025-03-28", 0), (3, "2025-03-29", 28), (0, "2025-09-01", 28)],
)
def test_forecast_requires_only_one_day_of_history(
    spark, tmp_path, quantity, last_day, rows
):
    items = [item(1, quantity=quantity), item(2, order_date=last_day)]
    data_dir = write_extracts(
        tmp_path, order_items=items, products=[("P1", "Lamp", "Home")]
    )
    forecasts = [
        row[-1] for row in sorted_rows(jobs.forecast_category_demand(spark, data_dir))
    ]
    assert forecasts == [pytest.approx(quantity, abs=0.1)] * rows


def test_segments_converge_with_lower_inertia_than_spend_quintiles(spark, medium_data):
    scores = run_sql(definition("customer_value_scores"), medium_data).to_pandas()
    segmented = scores.merge(
        jobs.segment_customers(spark, medium_data).toPandas(), validate="one_to_one"
    )
    features = np.log1p(
        segmented[["recency_days", "order_count", "spend"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segmented.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert len(segmented) == len(scores)
    assert list(centroids.sort_values("spend").index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == segmented.segment).mean() >= 0.95
    assert compute_inertia(segmented.segment) < compute_inertia(segmented.spend_score)


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    items = [item(i, customer_id=f"C{i}", line_total=-5.0) for i in range(3)]
    data_dir = write_extracts(
        tmp_path, order_items=items, customers=[(f"C{i}",) for i in range(3)]
    )
    assert sorted_rows(jobs.segment_customers(spark, data_dir)) == [
        (f"C{i}", 0, 1, -5.0, 0) for i in range(3)
    ]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_data):
    purchases = table(
        "SELECT customer_id, product_id, order_date FROM $completed_items JOIN $silver_products USING (product_id) "
        "JOIN $silver_customers USING (customer_id) WHERE order_date IS NOT NULL",
        large_data,
    )
    train = purchases[purchases.order_date < TRAINING_CUTOFF]
    history = train.groupby("customer_id").product_id.agg(set)
    holdout = (
        purchases[purchases.order_date >= TRAINING_CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recommendations = (
        jobs.recommend_products(spark, large_data)
        .toPandas()
        .groupby("customer_id")
        .product_id.agg(set)
    )

    assert recommendations.index.equals(history.index)
    assert all(
        len(recs) == 10 and not recs & purchased
        for recs, purchased in zip(recommendations, history)
    )
    hits = baseline_hits = 0
    for customer in history.index.intersection(holdout.index):
        purchased = history[customer]
        hits += bool(holdout[customer] & recommendations[customer])
        baseline_hits += bool(
            holdout[customer]
            & set(
                [p for p in popular[: len(purchased) + 10] if p not in purchased][:10]
            )
        )
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(spark, at_scale, monkeypatch):
    monkeypatch.setattr(suggestions, "POSITIONS_PER_ROW", 4)
    rng = random.Random(9)
    categories = {f"P{i:02}": rng.choice(["Toys", "Home", "", None]) for i in range(31)}
    history = {
        f"C{i}": set(rng.choices(list(categories), range(1, 32), k=rng.randint(1, 9)))
        for i in range(40)
    }
    history |= {"nearly all": set(list(categories)[2:]), "all": set(categories)}
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )

    expected = []
    for customer, products in history.items():
        category_counts = Counter(categories[product] for product in products)
        base_weight = suggestions.CATALOGUE_WEIGHT / buyer_counts.total()
        weights = {
            name: category_counts[name] / total + base_weight
            for name, total in category_totals.items()
        }
        ranked = sorted(
            buyer_counts.keys() - products,
            key=lambda p: (-buyer_counts[p] * weights[categories[p]], p),
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(ranked[:3], start=1)
        ]

    rows = [
        (customer, product, categories[product])
        for customer, products in history.items()
        for product in products
    ]
    purchases_df = make_df(
        spark, dict.fromkeys(("customer_id", "product_id", "category"), "string"), rows
    )
    assert sorted_rows(suggestions.suggest(purchases_df, n=3)) == sorted(expected)


def test_listing_matching_groups_spelling_variants_but_not_distinct_products(
    spark, at_scale
):
    # The misspelt names are synthetic.
    long_name = " ".join(f"part{i}" for i in range(2000))
    groups = [
        [
            "Zénor quiet kettle, red",
            " ZENOR  quiet kettle red ",
            "Zenor quiet ketle red",
            "Zenor quiet kettel red",
        ],
        ["Zenor quiet kettle, blue", " | ".join(["Zenor quiet kettle, blue"] * 300)],
        ["Mavik soft shirt S", "Mavk soft shirt S", "Mavk soft shrit S"],
        ["Mavik soft shirt M"],
        ["Mavik soft skirt S"],
        ["Mavik blender"] * 9,
        ["Desk lamp", "desk lamp", "Desk lmap"],
        ["Steel kettle", "Steel kettke"],
        ["กาต้มน้ำ", "กาต้มน้ำ", "กาต้มน้ำ", "กาต้น้ำ"],
        *(
            ["Black cover"],
            ["Back cover"],
            ["Phone 12"],
            ["Phone 12+"],
            ["C++ guide"],
            ["C# guide"],
        ),
        ["Cable 12345"],
        ["Cable 1234"],
        [f"{long_name} blender", f"{long_name} blnder"],
        [f"{long_name} toaster"],
        [None],
        [None],
        ["!!"],
    ]
    rows = [
        (f"P{group:02}{index}", name)
        for group, names in enumerate(groups)
        for index, name in enumerate(names)
    ]
    actual = defaultdict(list)
    for _, name, *article in sorted_rows(
        listings.group_into_articles(make_df(spark, schemas.PRODUCTS, rows))
    ):
        actual[tuple(article)].append(name)
    assert actual == {
        (f"P{group:02}0", names[0], len(names)): names
        for group, names in enumerate(groups)
    }


def test_identical_names_in_different_categories_are_not_grouped(spark):
    rows = [
        ("P1", "Scale", "Kitchen"),
        ("P2", "Scale", "Health"),
        ("P3", "scale", "Health"),
    ]
    articles_df = listings.group_into_articles(
        make_df(spark, schemas.PRODUCTS, rows)
    ).select("product_id", "article_id")
    assert sorted_rows(articles_df) == [("P1", "P1"), ("P2", "P2"), ("P3", "P2")]


def test_repeated_refunds_are_flagged_but_one_large_refunded_order_is_not(
    spark, tmp_path
):
    orders = [
        (f"C{i}", "Refunded" if j == 0 else "Completed", 1)
        for i in range(30)
        for j in range(10)
    ]
    orders += (
        [("serial", "Refunded", 1)] * 8
        + [("unlucky", "Refunded", 40)]
        + [("fickle", "Cancelled", 1)] * 4
    )
    lines = [
        (order, customer, status)
        for order, (customer, status, size) in enumerate(orders)
        for _ in range(size)
    ]
    items = [
        item(item_id, order_id=order, customer_id=customer, item_status=status)
        for item_id, (order, customer, status) in enumerate(lines)
    ]
    data_dir = write_extracts(
        tmp_path,
        order_items=items,
        customers=[(customer,) for customer, _, _ in orders],
    )
    flagged_df = jobs.detect_refund_abuse(spark, data_dir).select("party_id", "signal")
    assert sorted_rows(flagged_df) == [
        ("fickle", "cancellations"),
        ("serial", "refunds"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_refunds,
        jobs.forecast_category_demand,
        jobs.segment_customers,
        jobs.recommend_products,
        jobs.match_duplicate_listings,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
