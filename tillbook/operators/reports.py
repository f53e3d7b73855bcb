"""The twelve standard reports.

Each report scans only the columns it needs and pre-aggregates the fact table by raw values.
Dimension names and labels are added to that small result, which avoids per-sale joins and
formatting. Nulls sort as the largest value, and ties are broken by the grouping key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    age_group,
    amount_sum,
    decade_group,
    mean,
    price_sum,
    year_label,
)
from tillbook.schema import DIMENSIONS, Star

_DIMENSION_BY_NAME_COLUMN = {
    dimension.name_column: dimension for dimension in DIMENSIONS
}
_SOURCE_COLUMN_BY_LABEL = {
    "age_group": "age",
    **{d.name_column: d.id_column for d in DIMENSIONS},
}


def totals_by(
    star: Star,
    group_columns: Sequence[str],
    true_decades: bool = False,
    **aggregations: Column,
) -> DataFrame:
    """Sum and count by fact columns, ``age_group``, ``category_name`` or ``payment_method``.

    Grouping by a dimension name excludes sales whose foreign key is null or orphaned.
    Ages are grouped by their first character, or by decade if ``true_decades`` is set.
    """
    source_columns = [
        _SOURCE_COLUMN_BY_LABEL.get(column, column) for column in group_columns
    ]
    subtotals = star.sales.groupBy(*source_columns).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    if source_columns == list(group_columns):
        return subtotals
    for column in group_columns:
        if column == "age_group":
            bucket_age = decade_group if true_decades else age_group
            subtotals = subtotals.withColumn(column, bucket_age(F.col("age")))
        elif dimension := _DIMENSION_BY_NAME_COLUMN.get(column):
            subtotals = subtotals.join(star.members(dimension), dimension.id_column)
    return subtotals.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in aggregations]
    )


def payment_by_age_group(star: Star, true_decades: bool = False) -> DataFrame:
    """Count sales per age group and payment method."""
    counts = totals_by(
        star, ["age_group", "payment_method"], true_decades, frequency=F.count("*")
    )
    return counts.orderBy(
        F.asc_nulls_last("age_group"),
        F.desc("frequency"),
        F.asc_nulls_last("payment_method"),
    )


def sales_by_gender_age_group(star: Star, true_decades: bool = False) -> DataFrame:
    """Count sales per gender and age group."""
    counts = totals_by(
        star, ["gender", "age_group"], true_decades, frequency=F.count("*")
    )
    return counts.orderBy(F.asc_nulls_last("gender"), F.asc_nulls_last("age_group"))


def age_by_gender(star: Star, decimals: int | None = None) -> DataFrame:
    """Compute the mean age, weighted by sale, and the sales count per gender."""
    totals = totals_by(
        star, ["gender"], years=F.sum("age"), n=F.count("age"), frequency=F.count("*")
    )
    return totals.select(
        "gender", mean("years", "n", decimals).alias("average_age"), "frequency"
    )


def avg_quantity_by_age_group(star: Star, true_decades: bool = False) -> DataFrame:
    """Compute the mean quantity per age group, rounded half away from zero to an integer."""
    totals = totals_by(
        star,
        ["age_group"],
        true_decades,
        units=F.sum("quantity"),
        n=F.count("quantity"),
    )
    return totals.select(
        "age_group", mean("units", "n", 0).cast("int").alias("avg_quantity")
    )


def units_by_gender_category(star: Star) -> DataFrame:
    """Compute units sold per gender and category; ``frequency`` is a sum of quantities."""
    return totals_by(
        star, ["gender", "category_name"], frequency=F.sum("quantity")
    ).orderBy(
        F.asc_nulls_last("gender"),
        F.desc_nulls_first("frequency"),
        F.asc_nulls_last("category_name"),
    )


def annual_revenue_by_mall(star: Star) -> DataFrame:
    """Compute annual revenue per mall as the sum of prices, ignoring quantity."""
    return (
        star.sales.groupBy(F.year("invoice_date").alias("year"), "shopping_mall")
        .agg(price_sum().alias("revenue"))
        .withColumn("year", year_label(F.col("year")))
        .orderBy(
            F.asc_nulls_last("year"),
            F.desc_nulls_first("revenue"),
            F.asc_nulls_last("shopping_mall"),
        )
    )


def total_revenue_by_mall(star: Star) -> DataFrame:
    """Compute revenue per mall as the sum of quantity times price."""
    return totals_by(star, ["shopping_mall"], total_revenue=amount_sum())


def sales_count_by_mall(star: Star) -> DataFrame:
    """Count sales per mall, sorted by ascending count."""
    counts = totals_by(star, ["shopping_mall"], num_sales=F.count("*"))
    return counts.orderBy("num_sales", F.asc_nulls_last("shopping_mall"))


def repeat_customers(star: Star) -> DataFrame:
    """Return customers with multiple invoices. Invoice IDs are unique, so a row count suffices."""
    return totals_by(star, ["customer_id"], num_purchases=F.count("*")).filter(
        "num_purchases > 1"
    )


def payment_popularity(star: Star) -> DataFrame:
    """Return payment methods, most used first; ``no_customers`` counts sales, not customers."""
    return (
        totals_by(star, ["payment_method"], no_customers=F.count("*"))
        .withColumnRenamed("payment_method", "method")
        .orderBy(F.desc("no_customers"), F.asc_nulls_last("method"))
    )


def category_averages(star: Star, decimals: int | None = None) -> DataFrame:
    """Compute the mean of quantity times price (``avg_price``) and mean quantity per category."""
    totals = totals_by(
        star,
        ["category_name"],
        amount=amount_sum(),
        n_amounts=F.expr("count(quantity, price)"),
        units=F.sum("quantity"),
        n_quantities=F.count("quantity"),
    )
    return totals.select(
        "category_name",
        mean("amount", "n_amounts", decimals).alias("avg_price"),
        mean("units", "n_quantities", decimals).alias("avg_quantity"),
    )


def total_sales_by_category(star: Star) -> DataFrame:
    """Sum quantity times price per category."""
    return totals_by(star, ["category_name"], total_sales_amount=amount_sum())


REPORTS: dict[int, Callable[..., DataFrame]] = {
    1: payment_by_age_group,
    2: sales_by_gender_age_group,
    3: age_by_gender,
    4: avg_quantity_by_age_group,
    5: units_by_gender_category,
    6: annual_revenue_by_mall,
    7: total_revenue_by_mall,
    8: sales_count_by_mall,
    9: repeat_customers,
    10: payment_popularity,
    11: category_averages,
    12: total_sales_by_category,
}
SORTED_REPORTS = (1, 2, 5, 6, 8, 10)


def to_common_schema(report_number: int, report: DataFrame) -> DataFrame:
    """Convert a report to the shared schema ``(report, group_1, group_2, value_1, value_2)``."""
    group_columns = [name for name, dtype in report.dtypes if dtype == "string"] + [
        "NULL"
    ]
    value_columns = [name for name, dtype in report.dtypes if dtype != "string"] + [
        "NULL"
    ]
    return report.selectExpr(
        f"{report_number} AS report",
        *[
            f"string({column}) AS group_{index}"
            for index, column in zip((1, 2), group_columns)
        ],
        *[
            f"double({column}) AS value_{index}"
            for index, column in zip((1, 2), value_columns)
        ],
    )
