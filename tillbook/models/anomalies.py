"""Rank sales for review by anomaly score.

Each feature of a sale gets a surprisal: the negative log probability that a sale in the same
context is at least as extreme. The models are small tables, fitted by aggregation and joined back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.ordering import number_rows
from tillbook.models.features import age_band, log_band
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

# Features expected to lie near their category's median: (SQL expression, minimum scale).
_NUMERIC_FEATURES = {
    "age": ("double(age)", 3.0),
    "quantity": ("ln(if(quantity <= 0, 0.001, quantity))", 0.2),
    "price": ("ln(if(price <= 0, 0.001, price))", 0.1),
}
# Features whose values are expected to be frequent in their context: (column, context columns).
_CATEGORICAL_FEATURES = {
    "gender": ("gender", ["category_id"]),
    "category": ("category_id", ["gender", "age_band"]),
    "payment_method": ("payment_method_id", ["amount_band"]),
}


def score_sales_anomalies(sales: DataFrame) -> DataFrame:
    """Return ``(review_rank, invoice_id, score, main_reason)`` per sale, most anomalous first.

    The score is the L2 norm of the feature surprisals, so one extreme outlier outranks several
    mild ones. ``main_reason`` is the feature with the largest surprisal.
    """
    bands = {"age_band": age_band(), "amount_band": log_band("quantity * price", 1)}
    rows = sales.withColumns(bands)
    fit_tasks = [partial(_fit_laplace, rows, name) for name in _NUMERIC_FEATURES]
    fit_tasks += [partial(_rarity_scores, rows, name) for name in _CATEGORICAL_FEATURES]
    for model_table in run_concurrently(sales.sparkSession, fit_tasks):
        *join_keys, _fitted_column = model_table.columns
        rows = skew_aware_join(rows, model_table, join_keys, "inner", null_is_key=True)
    for name, (value_sql, _) in _NUMERIC_FEATURES.items():
        distance = F.expr(
            f"abs({value_sql} - {name}_range.centre) / {name}_range.scale"
        )
        rows = rows.withColumn(
            f"{name}_surprise", F.coalesce(distance, f"{name}_range.if_missing")
        )
    features = [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES]
    sum_of_squares = " + ".join(f"pow({name}_surprise, 2)" for name in features)
    structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS aspect)" for name in features
    )
    scored = rows.selectExpr(
        "invoice_id",
        f"sqrt({sum_of_squares}) AS score",
        f"greatest({structs}).aspect AS main_reason",
    )
    scored = materialize(scored, "scores")
    ranked = number_rows(scored, [F.desc("score"), "invoice_id"], "review_rank")
    return ranked.select("review_rank", *scored.columns)


def _fit_laplace(rows: DataFrame, name: str) -> DataFrame:
    """Fit a Laplace distribution per category, using quantiles for robustness to outliers.

    Values are pre-aggregated into narrow bins, so the percentiles scale to any category size.
    """
    value_sql, min_scale = _NUMERIC_FEATURES[name]
    binned = F.expr(
        f"rint({value_sql} * 10 / {min_scale}D) * {min_scale}D / 10 AS value"
    )
    fitted = (
        rows.groupBy("category_id", binned)
        .count()
        .groupBy("category_id")
        .agg(
            F.expr("percentile(value, array(0.05, 0.5, 0.95), count) AS cuts"),
            F.expr(
                "ln(sum(count) / sum(count) FILTER (WHERE value IS NULL)) AS if_missing"
            ),
        )
    )
    scale_sql = f"greatest((cuts[2] - cuts[0]) / (2 * ln(10)), {min_scale}D)"
    params_sql = (
        f"struct(cuts[1] AS centre, {scale_sql} AS scale, if_missing) AS {name}_range"
    )
    return materialize(fitted.selectExpr("category_id", params_sql), "ranges")


def _rarity_scores(rows: DataFrame, aspect: str) -> DataFrame:
    """Score each value per context as -log of the share of sales with a value at least as rare."""
    column, context_columns = _CATEGORICAL_FEATURES[aspect]
    window = Window.partitionBy(*context_columns)
    share = F.sum("count").over(window.orderBy("count")) / F.sum("count").over(window)
    counts = rows.groupBy(column, *context_columns).count()
    scores = counts.select(
        column, *context_columns, (-F.log(share)).alias(f"{aspect}_surprise")
    )
    return materialize(scores, "rarities")
