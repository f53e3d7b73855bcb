"""Test that models beat simple baselines on holdout data, avoid leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.tables import assert_same_rows, load, collect_tuples, write_tables
from tillbook.queries import predictions
from tillbook.queries.predictions import CUTOFF_DATE, FORECAST_START

SUGGESTIONS = [
    (predictions.predict_payment_method, "payment_method_id", 0.15),
    (predictions.suggest_missing_category, "category_id", 0.45),
]


def is_before(sale, cutoff):
    return sale["invoice_date"] is not None and sale["invoice_date"] < cutoff


def write_sales(tmp_path, sales):
    return write_tables(tmp_path, invoices=[tuple(sale.values()) for sale in sales])


@pytest.mark.parametrize(("query", "label", "gain"), SUGGESTIONS)
def test_classifiers_beat_majority_class_baseline(
    spark, medium_dir, query, label, gain
):
    label_counts = Counter(
        s[label]
        for s in load(medium_dir, "invoices")
        if is_before(s, CUTOFF_DATE) and s[label]
    )
    rows = query(spark, medium_dir).where("actual_id IS NOT NULL").toPandas()
    baseline = (rows.actual_id == label_counts.most_common(1)[0][0]).mean()
    assert (rows.actual_id == rows.predicted_id).mean() >= baseline + gain


@pytest.mark.parametrize(("query", "label"), [case[:2] for case in SUGGESTIONS])
def test_classifiers_handle_edge_cases_without_leakage(
    spark, odd_dir, tmp_path, query, label
):
    sales = load(odd_dir, "invoices")
    training = [
        sale
        for sale in sales
        if is_before(sale, CUTOFF_DATE) and sale[label] is not None
    ]
    holdout = [sale | {label: None} for sale in sales if sale not in training]
    predicted = collect_tuples(query(spark, odd_dir).drop("actual_id"))
    assert sorted(key for key, _ in predicted) == sorted(
        sale["invoice_id"] for sale in holdout
    )
    assert {predicted_id for _, predicted_id in predicted} <= {
        sale[label] for sale in training
    }
    assert_same_rows(
        query(spark, write_sales(tmp_path, training + holdout)).drop("actual_id"),
        predicted,
    )
    assert {row.predicted_id for row in query(spark, odd_dir, date.min).collect()} == {
        None
    }


@pytest.mark.parametrize("query", [case[0] for case in SUGGESTIONS])
def test_classifiers_handle_high_cardinality_labels(spark, tmp_path, query):
    def make_sale(prefix, n, day):
        return (
            f"{prefix}{n}",
            f"C{n}",
            None,
            30,
            str(n),
            1,
            Decimal(n + 1),
            str(n),
            day,
            "North",
        )

    sales = [make_sale("A", n, date(2023, 1, 1)) for n in range(20_000)]
    sales += [make_sale("B", n, CUTOFF_DATE) for n in range(0, 20_000, 1_000)]
    rows = query(spark, write_tables(tmp_path, invoices=sales)).collect()
    assert [row.predicted_id == row.actual_id for row in rows] == [True] * 20


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    customers = predictions.customer_segments(spark, medium_dir).toPandas()
    features = np.log1p(
        customers[["recency_days", "num_purchases", "spend"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4] and customers.recency_days.min() == 0
    )
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= 0.4 * features.size
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_repeat_purchase_model_meets_auc_threshold(spark, medium_dir):
    customers = predictions.predict_repeat_purchase(spark, medium_dir).toPandas()
    n_pos = customers.came_back.sum()
    n_neg = (~customers.came_back).sum()
    u_statistic = (
        customers.probability.rank()[customers.came_back].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert customers.probability.between(0, 1).all()
    assert u_statistic / (n_pos * n_neg) >= 0.8


def test_forecast_beats_trailing_mean_baseline(spark, medium_dir):
    daily = Counter(
        (s["shopping_mall"], s["invoice_date"]) for s in load(medium_dir, "invoices")
    )
    model_error = baseline_error = 0
    for mall, day, actual, forecast in collect_tuples(
        predictions.forecast_mall_sales(spark, medium_dir)
    ):
        baseline = (
            sum(daily[mall, FORECAST_START - timedelta(days=n)] for n in range(1, 29))
            / 28
        )
        assert actual == daily[mall, day] and forecast >= 0
        model_error += (forecast - actual) ** 2
        baseline_error += (baseline - actual) ** 2
    assert model_error <= 0.9 * baseline_error


def test_forecast_learns_weekly_seasonality_from_old_history(spark, tmp_path):
    days = [date(2019, 1, 1) + timedelta(days=n) for n in range(730)]
    sales = [
        (f"I{day_index}-{n}", *[None] * 7, day, "North")
        for day_index, day in enumerate(days)
        for n in range(30 if day.weekday() == 5 else 10)
    ]
    input_dir = write_tables(tmp_path, invoices=sales)
    for row in predictions.forecast_mall_sales(spark, input_dir).collect():
        expected = 30 if row.sale_date.weekday() == 5 else 10
        assert row.forecast_sales == pytest.approx(expected, rel=0.03)


def check_recommendations(spark, input_dir):
    """Validate recommendations and return (model hit, popularity hit) per evaluated customer."""
    training = defaultdict(set)
    holdout = defaultdict(set)
    for sale in load(input_dir, "invoices"):
        if None not in (sale["customer_id"], sale["category_id"], sale["invoice_date"]):
            split = training if is_before(sale, CUTOFF_DATE) else holdout
            split[sale["customer_id"]].add(sale["category_id"])
    buyer_counts = Counter(
        category for basket in training.values() for category in basket
    )
    by_popularity = sorted(
        buyer_counts, key=lambda category: (-buyer_counts[category], category)
    )
    recs = defaultdict(dict)
    for customer, rank, category in collect_tuples(
        predictions.recommend_categories(spark, input_dir)
    ):
        recs[customer][category] = rank
    hits = []
    for customer, basket in training.items():
        candidates = [category for category in by_popularity if category not in basket]
        assert sorted(recs[customer].values()) == [1, 2, 3][: len(candidates)]
        assert set(recs[customer]) <= set(candidates)
        if relevant := holdout[customer] & set(candidates):
            hits.append(
                (
                    not relevant.isdisjoint(recs[customer]),
                    not relevant.isdisjoint(candidates[:3]),
                )
            )
    return np.array(hits)


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    model_hit_rate, baseline_hit_rate = check_recommendations(spark, medium_dir).mean(
        axis=0
    )
    assert model_hit_rate >= baseline_hit_rate + 0.15


def test_recommendations_handle_edge_cases(spark, odd_dir):
    check_recommendations(spark, odd_dir)


@pytest.mark.parametrize(
    ("query", "day", "observed"),
    [
        (predictions.predict_repeat_purchase, CUTOFF_DATE, "came_back"),
        (predictions.forecast_mall_sales, FORECAST_START, "actual_sales"),
        (predictions.recommend_categories, CUTOFF_DATE, "nothing"),
    ],
)
def test_holdout_sales_do_not_affect_predictions(
    spark, odd_dir, tmp_path, query, day, observed
):
    train_dir = write_sales(
        tmp_path, [s for s in load(odd_dir, "invoices") if is_before(s, day)]
    )
    assert_same_rows(
        query(spark, odd_dir).drop(observed), query(spark, train_dir).drop(observed)
    )


def test_misplaced_decimal_points_rank_as_anomalies(spark, medium_dir, tmp_path):
    sales = load(medium_dir, "invoices")
    # Deliberately corrupt some prices to create known outliers.
    outliers = [
        s for s in sales if s["category_id"] == "1" and 100 < (s["price"] or 0) < 400
    ][:10]
    for sale in outliers:
        sale["price"] *= Decimal(1000)
    scores = predictions.unusual_invoice_scores(
        spark, write_sales(tmp_path, sales)
    ).toPandas()
    scores = scores.sort_values("review_rank").set_index("invoice_id")
    assert list(scores.review_rank) == list(range(1, len(sales) + 1))
    assert scores.score.is_monotonic_decreasing
    outlier_scores = scores.loc[[sale["invoice_id"] for sale in outliers]]
    assert outlier_scores.review_rank.max() < len(sales) / 20, list(
        outlier_scores.review_rank
    )
    assert set(outlier_scores.main_reason) == {"price"}


@pytest.mark.parametrize("n_sales", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, tmp_path, n_sales):
    sale = ("I1", "C1", None, None, "1", 1, Decimal(1), "1", date(2001, 1, 1), "North")
    input_dir = write_tables(tmp_path, invoices=[sale] * n_sales)
    assert predictions.customer_segments(spark, input_dir).count() == n_sales
    assert (
        predictions.predict_repeat_purchase(spark, input_dir).dropna().count()
        == n_sales
    )
    assert (
        predictions.forecast_mall_sales(spark, input_dir).dropna().count()
        == 28 * n_sales
    )
    assert predictions.unusual_invoice_scores(spark, input_dir).count() == n_sales
    assert predictions.recommend_categories(spark, input_dir).count() == 0
    assert predictions.predict_payment_method(spark, input_dir).count() == 0
