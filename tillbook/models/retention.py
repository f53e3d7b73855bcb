"""Predict each customer's repeat purchase probability with logistic regression."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import dated_purchases
from tillbook.sources.scratch import materialize

_FEATURES = (
    "log1p(purchases)",
    "log1p(last_quarter)",
    "log1p(last_year)",
    "log1p(days_since_first)",
    "log1p(days_since_last)",
    "least(days_since_last, 1095) / 365",
)


def _features_and_label_as_of(cutoff: date, horizon_days: int) -> Column:
    """Build an aggregate of a customer's features as of ``cutoff`` and repeat purchase label."""
    days_ago = f"datediff(DATE '{cutoff}', invoice_date)"
    return F.expr(f"""struct(
            count_if({days_ago} > 0) AS purchases,
            count_if({days_ago} BETWEEN 1 AND 91) AS last_quarter,
            count_if({days_ago} BETWEEN 1 AND 365) AS last_year,
            max({days_ago}) AS days_since_first,
            min({days_ago}) FILTER (WHERE {days_ago} > 0) AS days_since_last,
            any(-{days_ago} BETWEEN 0 AND {horizon_days - 1}) AS came_back)""")


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the purchase ``probability`` within the horizon for customers seen before ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed
    by the cutoff. Later sales are used only to populate ``came_back`` for evaluation.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    customers = (
        dated_purchases(sales)
        .groupBy("customer_id")
        .agg(
            _features_and_label_as_of(train_cutoff, horizon_days).alias("earlier"),
            _features_and_label_as_of(cutoff, horizon_days).alias("now"),
        )
    )
    customers = materialize(customers.filter("now.purchases > 0"), "customers")
    probability = _fit_probability_model(
        customers.select("earlier.*").filter("purchases > 0")
    )
    return customers.select("customer_id", "now.*").select(
        "customer_id",
        F.col("purchases").alias("past_purchases"),
        "came_back",
        probability.alias("probability"),
    )


def _fit_probability_model(examples: DataFrame) -> Column:
    """Return the fitted probability expression, or a smoothed base rate if all labels are equal."""
    n_examples, n_positive = examples.selectExpr(
        "count(*)", "count_if(came_back)"
    ).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    features = [F.expr(feature) for feature in _FEATURES]
    labelled = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(came_back) AS label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(labelled)
    # Round for reproducibility: the last digits depend on the order of partial sums.
    intercept, *weights = (
        round(float(w), 4) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (value * weight for value, weight in zip(features, weights)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
