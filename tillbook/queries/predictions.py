"""Models trained on the sales fact table. Those with a cutoff date train only on earlier data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    anomalies,
    forecast,
    recommendations,
    retention,
    segments,
    suggestions,
)
from tillbook.sources.tables import read_table

CUTOFF_DATE = date(2024, 7, 1)
HALF_YEAR_DAYS = 184
FORECAST_START = date(2024, 12, 4)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(_read_sales(spark, data_dir))


def predict_payment_method(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the payment method of sales that are unlabeled, undated, or on or after ``cutoff``."""
    return suggestions.suggest_payment_methods(_read_sales(spark, data_dir), cutoff)


def suggest_missing_category(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the category of sales that are unlabeled, undated, or on or after ``cutoff``."""
    return suggestions.suggest_categories(_read_sales(spark, data_dir), cutoff)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each known customer's purchase probability for the six months from ``cutoff``."""
    return retention.predict_repeat_purchases(
        _read_sales(spark, data_dir), cutoff, HALF_YEAR_DAYS
    )


def forecast_mall_sales(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual sales counts per mall for the 28 days from ``start``."""
    return forecast.forecast_sales(_read_sales(spark, data_dir), start)


def recommend_categories(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend three categories that each known customer has not yet purchased from."""
    return recommendations.recommend_categories(_read_sales(spark, data_dir), cutoff)


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by anomaly score and report each one's most anomalous feature."""
    return anomalies.score_sales_anomalies(_read_sales(spark, data_dir))
