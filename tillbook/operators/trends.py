"""Revenue and payment analyses beyond the standard reports: subtotals, rankings and trends."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.functions.measures import (
    amount_sum,
    money_or_zero,
    month_number,
    revenue_measures,
    year_label,
)
from tillbook.operators.reports import totals_by
from tillbook.schema import Star
from tillbook.sources.scratch import materialize


def revenue_cube(star: Star) -> DataFrame:
    """Compute a cube of sales counts and both revenue measures over year, mall and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for mall, 1 for category.
    Sales are pre-aggregated so that the cube's eightfold expansion applies only to the totals.
    """
    year = F.year("invoice_date").alias("year")
    base_totals = star.sales.groupBy(year, "shopping_mall", "category_id").agg(
        *revenue_measures()
    )
    dimensions = ["year", "shopping_mall", "category_name"]
    measures = ["num_sales", "price_total", "amount"]
    return (
        base_totals.join(star.category, "category_id", "left")
        .withColumn("year", year_label(F.col("year")))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(m).alias(m) for m in measures],
        )
        .select("rolled_up", *dimensions, *measures)
    )


def monthly_mall_trend(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per mall with prior-month, prior-year and year-to-date amounts."""
    monthly_totals = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy("shopping_mall", F.trunc("invoice_date", "month").alias("month_start"))
        .agg(money_or_zero(amount_sum()).alias("amount"))
    )
    month_window = Window.partitionBy("shopping_mall").orderBy(
        month_number("month_start")
    )
    ytd_window = Window.partitionBy("shopping_mall", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            "previous_month": F.max("amount").over(month_window.rangeBetween(-1, -1)),
            "previous_year": F.max("amount").over(month_window.rangeBetween(-12, -12)),
            "year_to_date": F.sum("amount").over(ytd_window),
        }
    )


def top_categories_per_mall(star: Star, top_n: int = 3) -> DataFrame:
    """Return each mall's ``top_n`` categories by amount. Ties share a rank and are all included."""
    rank_window = Window.partitionBy("shopping_mall").orderBy(F.desc("amount"))
    return (
        totals_by(star, ["shopping_mall", "category_name"], amount=amount_sum())
        .filter("amount IS NOT NULL")
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= top_n)
    )


def payment_share_by_year(star: Star) -> DataFrame:
    """Return each payment method's share of yearly sales, along with its prior-year share.

    The prior-year share is 0 if the method was unused that year, and null if there were no sales.
    """
    dated = star.sales.filter("invoice_date IS NOT NULL").withColumn(
        "year", F.year("invoice_date")
    )
    star = replace(star, sales=dated)
    counts = totals_by(star, ["year", "payment_method"], num_sales=F.count("*"))
    counts = materialize(counts, "payment-years")
    yearly_totals = (
        counts.selectExpr("stack(2, year, num_sales, NULL, year + 1, NULL, num_sales)")
        .toDF("year", "now", "before")
        .groupBy("year")
        .agg(F.sum("now").alias("total"), F.sum("before").alias("previous_total"))
    )
    prior_year_window = (
        Window.partitionBy("payment_method").orderBy("year").rangeBetween(-1, -1)
    )
    previous_sales = F.coalesce(F.max("num_sales").over(prior_year_window), F.lit(0))
    return (
        skew_aware_join(
            counts.withColumn("previous_sales", previous_sales), yearly_totals, "year"
        )
        .withColumn("year", year_label(F.col("year")))
        .selectExpr(
            "year",
            "payment_method",
            "num_sales",
            "num_sales / total AS sales_share",
            "previous_sales / previous_total AS previous_share",
        )
    )
