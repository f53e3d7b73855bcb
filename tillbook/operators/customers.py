"""Customer analytics. Walk-in and house accounts can cause heavy skew and are included in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.ordering import exact_quantiles, with_running_columns
from tillbook.functions.measures import MONEY, amount_sum, money_or_zero, month_number
from tillbook.schema import Star
from tillbook.sources.scratch import materialize


def dated_purchases(sales: DataFrame) -> DataFrame:
    return sales.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL")


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Compute ``last_purchase``, ``num_purchases`` and ``spend`` for each customer."""
    return purchases.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("num_purchases"),
        money_or_zero(amount_sum()).alias("spend"),
    )


def reach_by_gender_category(star: Star) -> DataFrame:
    """Count distinct customers per gender and category, with their share of the gender total."""
    customer_sales = star.sales.filter("customer_id IS NOT NULL")
    sales_with_category = skew_aware_join(
        customer_sales, star.category, "category_id", "inner"
    )
    counts = (
        sales_with_category.select("gender", "category_name", "customer_id")
        .groupingSets(
            [["gender", "category_name"], ["gender"]], "gender", "category_name"
        )
        .agg(
            F.count_distinct("customer_id").alias("n_customers"),
            F.grouping("category_name").alias("is_total"),
        )
    )
    gender_total_agg = {"of_gender": F.expr("max(if(is_total = 1, n_customers, NULL))")}
    return (
        with_group_totals(materialize(counts, "reach"), ["gender"], gender_total_agg)
        .filter("is_total = 0")
        .selectExpr(
            "gender", "category_name", "n_customers", "n_customers / of_gender AS reach"
        )
    )


def loyalty_scores(sales: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and spend (RFM).

    A score is one plus the number of exact quantiles that the value exceeds, so equal values get
    the same score and no global ranking of customers is needed.
    """
    customers = materialize(customer_totals(dated_purchases(sales)), "customers")
    metrics = {
        "recency_score": F.unix_date("last_purchase").cast(MONEY),
        "frequency_score": F.col("num_purchases").cast(MONEY),
        "spend_score": F.col("spend"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quantiles = dict(exact_quantiles(unpivoted, ["score"], "value", levels).collect())
    return customers.withColumns(
        {
            score: sum(
                (
                    (value > F.lit(quantile)).cast("int")
                    for quantile in quantiles.get(score, ())
                ),
                F.lit(1),
            )
            for score, value in metrics.items()
        }
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute the share of each month's new customers who buy in each later month."""
    # The set is bounded by the number of calendar months, regardless of purchase volume.
    months = F.collect_set(F.trunc("invoice_date", "month")).alias("months")
    months_since = month_number("month") - month_number("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        dated_purchases(sales)
        .groupBy("customer_id")
        .agg(months)
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", F.first("n_active").over(cohort_window))
        .withColumn("retention", F.expr("n_active / cohort_size"))
    )


def purchase_history(sales: DataFrame) -> DataFrame:
    """Number each customer's purchases, adding days since the previous one and cumulative spend."""
    required_columns = [
        "customer_id",
        "invoice_date",
        "invoice_id",
        "quantity",
        "price",
    ]
    history = with_running_columns(
        dated_purchases(sales).select(*required_columns),
        ["customer_id"],
        ["invoice_date", "invoice_id"],
        totals={
            "purchase_no": F.lit(1),
            "spend_so_far": F.expr("coalesce(quantity * price, 0)"),
        },
        previous={"previous_date": F.col("invoice_date")},
    )
    return history.selectExpr(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "purchase_no",
        "datediff(invoice_date, previous_date) AS days_since_previous",
        f"CAST(spend_so_far AS {MONEY}) AS spend_so_far",
    )
