"""Forecast daily sales per mall as the mall's baseline level times chain-wide seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

_HALF_LIFE_DAYS = 90
_PRIOR_SALES = 20


def forecast_sales(sales: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return ``forecast_sales`` and ``actual_sales`` for each mall with sales before ``start``.

    A single mall has too few sales to estimate weekday and month effects, so both are fitted on the
    whole chain's history. A mall's level is its seasonally adjusted past sales, exponentially
    weighted by recency. A month with no sales across the chain is treated as missing, not as zero.
    """
    daily = sales.filter("shopping_mall IS NOT NULL AND invoice_date IS NOT NULL")
    daily = daily.groupBy(
        "shopping_mall", F.col("invoice_date").alias("sale_date")
    ).count()
    daily = materialize(daily, "daily-sales")
    history = daily.filter(F.col("sale_date") < start)
    day = F.unix_date("sale_date")
    first_day, last_day = (
        bound or 0 for bound in history.agg(F.min(day), F.max(day)).first()
    )
    weight = F.pow(2, (day - last_day) / _HALF_LIFE_DAYS)

    n_sales, n_days, weighted_days = _aggregate_by_weekday_and_month(
        history, day.between(first_day, last_day), weight
    )
    seasonality = _fit_seasonality(n_sales, n_days)
    level = F.sum(F.col("count") * weight) / (
        float((weighted_days * seasonality).sum()) or 1.0
    )
    forecast_dates = [start + timedelta(days=n) for n in range(horizon_days)]
    factors = F.lit(
        [float(seasonality[d.weekday(), d.month - 1]) for d in forecast_dates]
    )
    return (
        history.groupBy("shopping_mall")
        .agg(level.alias("level"))
        .select("*", F.posexplode(factors).alias("days_ahead", "rhythm"))
        .withColumn("sale_date", F.date_add(F.lit(start), "days_ahead"))
        .join(
            daily.filter(F.col("sale_date") >= start),
            ["shopping_mall", "sale_date"],
            "left",
        )
        .selectExpr(
            "shopping_mall",
            "sale_date",
            "coalesce(count, 0) AS actual_sales",
            "level * rhythm AS forecast_sales",
        )
    )


def _aggregate_by_weekday_and_month(
    history: DataFrame, is_observed: Column, weight: Column
) -> np.ndarray:
    """Return three 7 x 12 tables: chain-wide sales, observed days and recency-weighted days."""
    months = history.select(F.trunc("sale_date", "month").alias("month")).distinct()
    calendar = months.selectExpr(
        "month", "explode(sequence(0, day(last_day(month)) - 1)) AS n"
    )
    calendar = calendar.selectExpr(
        "date_add(month, n) AS sale_date", "0 AS count", "1 AS days"
    )
    aggregated = (
        history.selectExpr("sale_date", "count", "0 AS days")
        .union(calendar.filter(is_observed))
        .groupBy(F.weekday("sale_date"), F.month("sale_date") - 1)
        .agg(F.sum("count"), F.sum("days"), F.sum(F.col("days") * weight))
    )
    tables = np.zeros((3, 7, 12))
    for weekday, month, *totals in aggregated.collect():
        tables[:, weekday, month] = totals
    return tables


def _fit_seasonality(n_sales: np.ndarray, n_days: np.ndarray) -> np.ndarray:
    """Fit multiplicative weekday and month factors, shrunk towards 1 when data is sparse."""
    baseline = n_days * n_sales.sum() / max(n_days.sum(), 1)
    seasonality = np.ones_like(n_sales)
    for axis in (1, 0):
        observed, expected = (
            t.sum(axis=axis, keepdims=True) for t in (n_sales, baseline * seasonality)
        )
        seasonality *= (observed + _PRIOR_SALES) / (expected + _PRIOR_SALES)
    return seasonality
