"""Evaluate the models on held-out data and check that they handle insufficient training data."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import year

from ordermill.analytics.queries import customer_rfm
from ordermill.learning import queries
from ordermill.learning.cancellation import CancellationModel, compute_roc_auc
from ordermill.learning.categories import CategoryModel
from ordermill.learning.forecast import forecast_orders
from ordermill.learning.rules import rules_to_checks, suggest_rules
from ordermill.learning.segments import segment_customers
from ordermill.quality.checks import build_standard_checks, find_violating_rows
from ordermill.sources.snapshot import read_snapshot
from ordermill.vocabulary import CATEGORIES
from tests.comparison import to_multiset, to_tuples
from tests.rows import clean_orders, make_mart_orders, raw_orders


def test_segments_are_compact_and_converged(spark, any_dir):
    segments_df = queries.customer_segments(spark, any_dir)
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        customer_rfm(spark, any_dir).select(*segments_df.columns[:4])
    )
    data = np.array([row[1:] for row in to_tuples(segments_df)], dtype=float)
    points, labels = np.log1p(np.maximum(data[:, :3], 0)), data[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("distinct_points", [0, 1, 5])
def test_assigns_one_segment_per_distinct_point(spark, distinct_points):
    amounts = [1] * 50 * bool(distinct_points) + list(range(1, distinct_points + 1))
    orders_df = clean_orders(
        spark,
        *(
            {"customer_id": f"c{n}", "total_amount": Decimal(a)}
            for n, a in enumerate(amounts)
        ),
    )
    pairs = set(
        to_tuples(
            segment_customers(orders_df, date(2024, 1, 1)).select("monetary", "segment")
        )
    )
    assert sorted(segment for _, segment in pairs) == list(range(distinct_points))


def test_predicts_categories_for_held_out_rows(spark, data_dir):
    predictions = queries.impute_category(spark, data_dir).collect()
    raw_rows = read_snapshot(spark, data_dir, "raw_orders").collect()
    named_rows = [row for row in raw_rows if (row.product_name or "").strip(" ")]
    pre_holdout_rows = [
        row
        for row in named_rows
        if row.received_at and row.received_at.date() < queries.HOLDOUT_START
    ]
    held_out_rows = set(named_rows) - {
        row for row in pre_holdout_rows if row.product_category in CATEGORIES
    }
    assert sorted(row.ingest_seq for row in predictions) == sorted(
        row.ingest_seq for row in held_out_rows
    )
    assert all(
        row.predicted_category in CATEGORIES and 0 <= row.confidence <= 1
        for row in predictions
    )
    distinct_predictions = {
        (row.product_name.strip(" ").lower(), row.predicted_category, row.confidence)
        for row in predictions
    }
    assert len(distinct_predictions) == len(
        {prediction[0] for prediction in distinct_predictions}
    )
    is_correct = [
        row.product_category == row.predicted_category
        for row in predictions
        if row.product_category in CATEGORIES
    ]
    assert np.mean(is_correct) >= 0.9


def test_unseen_names_fall_back_to_tokens_then_class_priors(spark):
    category_by_name = {
        "мяч a": "Спорт",
        "мяч b": "Спорт",
        "атлас a": "Книги",
        "атлас c": "Книги",
        "словарь d": "Книги",
    }
    training_rows = [
        {"product_name": name, "product_category": category}
        for name, category in category_by_name.items()
    ]
    model = CategoryModel.fit(raw_orders(spark, *training_rows))
    unseen_df = raw_orders(spark, {"product_name": " МЯЧ z"}, {"product_name": "\t"})
    assert [
        row.predicted_category for row in sorted(model.predict(unseen_df).collect())
    ] == ["Спорт", "Книги"]
    untrained_predictions_df = CategoryModel.fit(raw_orders(spark)).predict(unseen_df)
    assert [
        row.confidence for row in untrained_predictions_df.collect()
    ] == pytest.approx([0.2, 0.2])


def test_cancelled_orders_get_higher_risk_scores(spark, data_dir):
    scored_df = queries.cancellation_risk(spark, data_dir)
    holdout_df = read_snapshot(spark, data_dir, "clean_orders").where(
        "order_date >= '2024-07-01' AND status IS NOT NULL"
    )
    labels_df = holdout_df.selectExpr(
        "order_id", "order_date", "status IN ('cancelled', 'отменен')"
    )
    assert to_multiset(scored_df.drop("risk")) == to_multiset(labels_df)
    cancelled, risk = map(
        np.array, zip(*to_tuples(scored_df.select("cancelled", "risk")), strict=True)
    )
    auc = (np.sign(risk[cancelled][:, None] - risk[~cancelled]).mean() + 1) / 2
    assert auc >= 0.68
    assert compute_roc_auc(scored_df) == pytest.approx(auc, abs=0.001)
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.03)


def test_rare_region_gets_its_own_risk_score(spark):
    orders_df = spark.range(200_000).selectExpr(
        "if(id % 1000 = 0, 'Чита', 'Тверь') AS region",
        "if(id % 1000 = 0 OR id % 10 = 1, 'cancelled', 'new') AS status",
        "'Книги' AS product_category",
        "2 AS quantity",
        "5.00 AS price",
    )
    risk_by_region = dict(
        to_tuples(
            orders_df.select(
                "region", CancellationModel.fit(orders_df).risk()
            ).distinct()
        )
    )
    assert risk_by_region["Чита"] > 0.7 and risk_by_region["Тверь"] == pytest.approx(
        0.1, abs=0.01
    )


@pytest.mark.parametrize("training", ["false", "status = 'new'", "true"])
def test_risk_is_valid_probability_for_any_training_set(spark, odd_dir, training):
    orders_df = read_snapshot(spark, odd_dir, "clean_orders")
    risks_df = orders_df.select(CancellationModel.fit(orders_df.where(training)).risk())
    assert all(0 <= risk <= 1 for (risk,) in to_tuples(risks_df))


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data_dir):
    orders_df = read_snapshot(spark, data_dir, "clean_orders")
    daily_counts = to_multiset(orders_df.select("product_category", "order_date"))
    rows = sorted(to_tuples(queries.forecast_daily_orders(spark, data_dir)))
    day_pairs = [
        (date(2025, 1, 1 + offset), date(2024, 12, 25 + offset % 7))
        for offset in range(28)
    ]
    assert [row[:4] for row in rows] == [
        (
            category,
            day,
            daily_counts[category, day],
            daily_counts[category, same_weekday],
        )
        for category in sorted(CATEGORIES)
        for day, same_weekday in day_pairs
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert ((forecast - actual) ** 2).sum() <= 0.8 * ((naive - actual) ** 2).sum()
    history_only_forecast_df = forecast_orders(
        orders_df.where(year("order_date") < 2025), queries.FORECAST_ORIGIN
    )
    assert [
        row[4] for row in sorted(to_tuples(history_only_forecast_df))
    ] == pytest.approx(forecast)


@pytest.mark.parametrize("days_known", [0, 1, 21])
def test_forecast_from_short_history_is_bounded(spark, days_known):
    today = date(2024, 12, 31)
    history_rows = [
        {"order_date": today - timedelta(days=days_ago)}
        for days_ago in range(days_known)
    ] * 3
    rows = forecast_orders(clean_orders(spark, *history_rows), today).collect()
    assert len(rows) == 140 and all(0 <= row.forecast_rows <= 3.5 for row in rows)


def test_forecast_uses_earliest_year_but_ignores_outlier_dates(spark, data_dir):
    def compute_forecast_total(*extra_rows):
        orders_df = read_snapshot(spark, data_dir, "clean_orders").union(
            clean_orders(spark, *extra_rows)
        )
        return sum(
            row.forecast_rows
            for row in forecast_orders(orders_df, queries.FORECAST_ORIGIN).collect()
        )

    baseline = compute_forecast_total()
    early_year_rows = [
        {"order_date": date(2020, 1, 1) + timedelta(days=day)} for day in range(360)
    ]
    assert compute_forecast_total(
        {"order_date": date(2021, 1, 5)}, {"order_date": date(1900, 1, 1)}
    ) == pytest.approx(baseline)
    assert (
        0.001 < abs(compute_forecast_total(*early_year_rows * 3) / baseline - 1) < 0.15
    )


def test_forecast_is_finite_on_edge_case_data(spark, odd_dir):
    assert all(
        0 <= row.forecast_rows < 100
        for row in queries.forecast_daily_orders(spark, odd_dir).collect()
    )


def test_suggested_statuses_replace_outdated_list(spark, data_dir):
    rules = {
        (row.rule, row.applies_to)
        for row in queries.suggest_dq_rules(spark, data_dir).collect()
    }
    statuses = "'cancelled', 'new', 'processed', 'shipped', 'вручен', 'отменен', 'принят', 'собран'"
    assert (f"status IN ({statuses})", "true") in rules
    assert ("total_amount = price * quantity", "status = 'собран'") in rules
    assert ("total_amount = 0", "status = 'собран'") not in rules
    assert ("region_id -> region", "true") in rules and (
        "product_name -> price",
        "true",
    ) not in rules


def test_discovers_functional_dependency_between_arbitrary_columns(spark):
    orders = [
        {"order_id": n, "region": f"r{n % 6}", "quantity": n % 3, "status": f"s{n % 5}"}
        for n in range(300)
    ]
    mart_df = make_mart_orders(
        spark,
        *orders,
        orders[0] | {"quantity": 9},
        *[{"order_date": date(2023, 6, 1)}] * 5,
    )
    dependencies_df = (
        suggest_rules(mart_df)
        .where("rule_type = 'dependency'")
        .select("rule", "history_violations")
    )
    assert to_tuples(dependencies_df) == [("region -> quantity", 1)]


def test_suggested_rules_run_as_checks_and_detect_data_drift(spark):
    history_rows = [{"order_id": n, "region": "Кот-д'Ивуар \\"} for n in range(100)]
    recent_rows = [
        {"order_id": 1000 + n, "order_date": date(2023, 6, 1), "region": "Омск"}
        for n in range(10)
    ]
    mart_df = make_mart_orders(spark, *history_rows, *recent_rows)
    rules = suggest_rules(mart_df).collect()
    assert [
        (row.rule_type, row.column_name) for row in rules if not row.still_holds
    ] == [("allowed_values", "region")]
    assert sorted(
        row.order_id
        for row in find_violating_rows(mart_df, rules_to_checks(rules)).collect()
    ) == list(range(1000, 1010))
    assert suggest_rules(make_mart_orders(spark)).isEmpty()
