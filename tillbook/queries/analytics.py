"""Analytical queries beyond the twelve reports: trends, customers, market baskets and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, customers, sketches, trends
from tillbook.queries.sql_parts import AMOUNT, YEAR
from tillbook.sources.scratch import scratch_path
from tillbook.sources.snapshots import publish_table
from tillbook.sources.tables import read_star, read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and both revenue measures by year, mall and category, with all subtotals."""
    return trends.revenue_cube(read_star(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT grouping(year, shopping_mall, category_name)::INTEGER AS rolled_up,
    year, shopping_mall, category_name,
    count(*) AS num_sales, sum(price) AS price_total, sum({AMOUNT}) AS amount
FROM (SELECT *, {YEAR} AS year FROM invoices LEFT JOIN categories USING (category_id))
GROUP BY CUBE (year, shopping_mall, category_name) HAVING count(*) > 0"""


def monthly_mall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per mall with prior-month, prior-year and year-to-date values."""
    return trends.monthly_mall_trend(_read_sales(spark, data_dir))


MONTHLY_MALL_TREND_SQL = f"""
WITH months AS (
    SELECT shopping_mall, date_trunc('month', invoice_date)::DATE AS month_start,
        coalesce(sum({AMOUNT}), 0) AS amount
    FROM invoices WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT m.shopping_mall, m.month_start, m.amount,
    max(e.amount) FILTER (date_diff('month', e.month_start, m.month_start) = 1) AS previous_month,
    max(e.amount) FILTER (date_diff('month', e.month_start, m.month_start) = 12) AS previous_year,
    sum(e.amount) FILTER (year(e.month_start) = year(m.month_start)) AS year_to_date
FROM months m JOIN months e
    ON e.shopping_mall IS NOT DISTINCT FROM m.shopping_mall AND e.month_start <= m.month_start
GROUP BY ALL"""


def top_categories_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's top three categories by revenue, including ties."""
    return trends.top_categories_per_mall(read_star(spark, data_dir))


TOP_CATEGORIES_PER_MALL_SQL = f"""
SELECT shopping_mall, category_name, sum({AMOUNT}) AS amount,
    (rank() OVER (PARTITION BY shopping_mall ORDER BY amount DESC))::INTEGER AS place
FROM invoices JOIN categories USING (category_id) WHERE quantity IS NOT NULL AND price IS NOT NULL
GROUP BY shopping_mall, category_name QUALIFY place <= 3"""


def payment_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of yearly sales and its prior-year share."""
    return trends.payment_share_by_year(read_star(spark, data_dir))


PAYMENT_SHARE_BY_YEAR_SQL = f"""
WITH shares AS (
    SELECT *, num_sales / sum(num_sales) OVER (PARTITION BY year) AS sales_share
    FROM (SELECT {YEAR} AS year, payment_method, count(*) AS num_sales
          FROM invoices JOIN payment_methods USING (payment_method_id)
          WHERE invoice_date IS NOT NULL GROUP BY ALL))
SELECT *, (
    SELECT sum(if(e.payment_method IS NOT DISTINCT FROM s.payment_method, e.sales_share, 0))
    FROM shares e WHERE e.year::INTEGER = s.year::INTEGER - 1) AS previous_share
FROM shares s"""


def customers_by_gender_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per gender and category, with their share of the gender's total."""
    return customers.reach_by_gender_category(read_star(spark, data_dir))


CUSTOMERS_BY_GENDER_CATEGORY_SQL = """
WITH buyers AS (
    SELECT DISTINCT gender, category_name, customer_id
    FROM invoices JOIN categories USING (category_id) WHERE customer_id IS NOT NULL)
SELECT gender, category_name, count(*) AS n_customers, count(*) / max(of_gender) AS reach
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY gender) AS of_gender FROM buyers)
GROUP BY ALL"""


def customer_loyalty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM (recency, frequency, monetary value) scores from 1 to 5."""
    return customers.loyalty_scores(_read_sales(spark, data_dir))


_PURCHASES_SQL = "(SELECT * FROM invoices WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"
_SCORE_SQL_TEMPLATE = (
    "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INTEGER"
)
CUSTOMER_LOYALTY_SCORES_SQL = f"""
SELECT *, {_SCORE_SQL_TEMPLATE.format("last_purchase")} AS recency_score,
    {_SCORE_SQL_TEMPLATE.format("num_purchases")} AS frequency_score, {_SCORE_SQL_TEMPLATE.format("spend")} AS spend_score
FROM (SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS num_purchases,
          coalesce(sum({AMOUNT}), 0) AS spend
      FROM {_PURCHASES_SQL} GROUP BY ALL)"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(_read_sales(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM {_PURCHASES_SQL}),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS n_active, max(size) AS cohort_size,
    count(DISTINCT customer_id) / max(size) AS retention
FROM placed JOIN cohorts USING (cohort_month) GROUP BY ALL"""


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases, adding days since the previous one and cumulative spend."""
    return customers.purchase_history(_read_sales(spark, data_dir))


CUSTOMER_PURCHASE_HISTORY_SQL = f"""
SELECT invoice_id, customer_id, invoice_date, row_number() OVER history AS purchase_no,
    (invoice_date - lag(invoice_date) OVER history)::INTEGER AS days_since_previous,
    sum(coalesce({AMOUNT}, 0)) OVER history AS spend_so_far
FROM {_PURCHASES_SQL} WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)"""


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift for each pair of categories bought by the same customers."""
    return baskets.category_affinity(_read_sales(spark, data_dir))


def _cooccurrence_ctes(item: str) -> str:
    return f"""
    owned AS (
        SELECT customer_id, {item} AS item, count(*) OVER (PARTITION BY {item}) AS n
        FROM invoices WHERE customer_id IS NOT NULL AND {item} IS NOT NULL
        GROUP BY customer_id, {item}),
    pairs AS (
        SELECT x.item AS a, y.item AS b, x.n AS n_a, y.n AS n_b, count(*) AS n_both
        FROM owned x JOIN owned y USING (customer_id) GROUP BY ALL)"""


CATEGORY_AFFINITY_SQL = f"""
WITH {_cooccurrence_ctes("category_id")}
SELECT a AS category_a, b AS category_b, n_both,
    n_both * (SELECT count(DISTINCT customer_id) FROM owned) / (n_a * n_b) AS lift
FROM pairs WHERE a < b"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent category itemsets bought by at least 20 customers and 1% of all customers."""
    return baskets.frequent_category_sets(_read_sales(spark, data_dir))


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE {_cooccurrence_ctes("category_id")},
needed AS (SELECT greatest(20, count(DISTINCT customer_id) / 100) FROM owned),
held(items, customer_id) AS (
    SELECT [item], customer_id FROM owned WHERE n >= (FROM needed)
    UNION ALL
    SELECT list_append(items, item) AS larger, customer_id FROM held JOIN owned USING (customer_id)
    WHERE item > items[-1] QUALIFY count(*) OVER (PARTITION BY larger) >= (FROM needed))
SELECT array_to_string(items, ',') AS category_ids, len(items)::INTEGER AS set_size,
    count(*) AS n_customers
FROM held GROUP BY items"""


def mall_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group malls into trade areas: connected components based on customer overlap."""
    return baskets.trade_areas(_read_sales(spark, data_dir))


MALL_TRADE_AREAS_SQL = f"""
WITH RECURSIVE {_cooccurrence_ctes("shopping_mall")},
links AS (SELECT a, b FROM pairs WHERE 10 * n_both >= n_a + n_b - n_both),
reached(shopping_mall, n_customers, other) AS (
    SELECT item, n, item FROM owned
    UNION SELECT shopping_mall, n_customers, b FROM reached JOIN links ON a = other)
SELECT shopping_mall, n_customers, min(other) AS area, count(*) AS area_size
FROM reached GROUP BY ALL"""


def approx_customers_by_mall_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers by mall and month, by mall and overall from ``customer_sketches``."""
    customer_sketches = sketches.customer_sketches(_read_sales(spark, data_dir))
    output = output or scratch_path(spark, "sketches")
    stored_sketches = publish_table(customer_sketches, output, "customer_sketches")
    return sketches.estimate_customers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of sale amounts per category."""
    return sketches.amount_quantiles(_read_sales(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.1% of all sales, without keeping a count per customer."""
    return sketches.frequent_customers(_read_sales(spark, data_dir))


APPROX_FREQUENT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS est_purchases, (sum(count(*)) OVER ())::BIGINT AS total_sales
FROM invoices WHERE customer_id IS NOT NULL
GROUP BY customer_id QUALIFY est_purchases * 1000 >= total_sales"""
