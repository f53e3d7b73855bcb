"""The twelve reports, saved searches and text exports over the stored star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import age_group, decade_group
from tillbook.operators import reports, search
from tillbook.operators.listings import AMOUNT_REPORTS, COUNT_REPORTS, sales_listing
from tillbook.plans.exports import export_listing, export_reports, export_searches
from tillbook.queries import sql_parts
from tillbook.queries.sql_parts import AGE_GROUP, AMOUNT, FACT_COLUMNS, YEAR
from tillbook.schema import SALE_COLUMNS
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import read_star, read_table


def payment_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: count sales by age group and payment method."""
    return reports.payment_by_age_group(read_star(spark, data_dir))


PAYMENT_BY_AGE_GROUP_SQL = f"""
SELECT {AGE_GROUP} AS age_group, payment_method, count(*) AS frequency
FROM invoices JOIN payment_methods USING (payment_method_id) GROUP BY ALL"""


def sales_by_gender_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: count sales by gender and age group."""
    return reports.sales_by_gender_age_group(read_star(spark, data_dir))


SALES_BY_GENDER_AGE_GROUP_SQL = f"""
SELECT gender, {AGE_GROUP} AS age_group, count(*) AS frequency FROM invoices GROUP BY ALL"""


def age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: compute the average age and sales count by gender."""
    return reports.age_by_gender(read_star(spark, data_dir))


AGE_BY_GENDER_SQL = """
SELECT gender, avg(age) AS average_age, count(*) AS frequency FROM invoices GROUP BY ALL"""


def avg_quantity_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: compute the average quantity by age group, rounded to an integer."""
    return reports.avg_quantity_by_age_group(read_star(spark, data_dir))


AVG_QUANTITY_BY_AGE_GROUP_SQL = f"""
SELECT {AGE_GROUP} AS age_group, round(avg(quantity))::INTEGER AS avg_quantity
FROM invoices GROUP BY ALL"""


def units_by_gender_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: sum units sold by gender and category."""
    return reports.units_by_gender_category(read_star(spark, data_dir))


UNITS_BY_GENDER_CATEGORY_SQL = """
SELECT gender, category_name, sum(quantity)::BIGINT AS frequency
FROM invoices JOIN categories USING (category_id) GROUP BY ALL"""


def annual_revenue_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: sum prices by year and mall."""
    return reports.annual_revenue_by_mall(read_star(spark, data_dir))


ANNUAL_REVENUE_BY_MALL_SQL = f"""
SELECT {YEAR} AS year, shopping_mall, sum(price) AS revenue FROM invoices GROUP BY ALL"""


def total_revenue_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: sum revenue (quantity times price) by mall."""
    return reports.total_revenue_by_mall(read_star(spark, data_dir))


TOTAL_REVENUE_BY_MALL_SQL = f"""
SELECT shopping_mall, sum({AMOUNT}) AS total_revenue FROM invoices GROUP BY ALL"""


def sales_count_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: count sales by mall."""
    return reports.sales_count_by_mall(read_star(spark, data_dir))


SALES_COUNT_BY_MALL_SQL = (
    "SELECT shopping_mall, count(*) AS num_sales FROM invoices GROUP BY ALL"
)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: list customers with more than one invoice."""
    return reports.repeat_customers(read_star(spark, data_dir))


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, count(DISTINCT invoice_id) AS num_purchases
FROM invoices GROUP BY ALL HAVING num_purchases > 1"""


def payment_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10: count sales by payment method."""
    return reports.payment_popularity(read_star(spark, data_dir))


PAYMENT_POPULARITY_SQL = """
SELECT payment_method AS method, count(*) AS no_customers
FROM invoices JOIN payment_methods USING (payment_method_id) GROUP BY ALL"""


def category_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 11: compute the average sale amount and quantity by category."""
    return reports.category_averages(read_star(spark, data_dir))


CATEGORY_AVERAGES_SQL = f"""
SELECT category_name, avg({AMOUNT}) AS avg_price, avg(quantity) AS avg_quantity
FROM invoices JOIN categories USING (category_id) GROUP BY ALL"""


def total_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 12: sum revenue (quantity times price) by category."""
    return reports.total_sales_by_category(read_star(spark, data_dir))


TOTAL_SALES_BY_CATEGORY_SQL = f"""
SELECT category_name, sum({AMOUNT}) AS total_sales_amount
FROM invoices JOIN categories USING (category_id) GROUP BY ALL"""


def sales_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the age group used in reports and its actual ten-year age bucket."""
    age = F.col("age")
    return read_table(spark, data_dir, "invoices").select(
        "invoice_id",
        age,
        age_group(age).alias("age_group"),
        decade_group(age).alias("decade_group"),
    )


SALES_AGE_GROUPS_SQL = f"""
SELECT invoice_id, age, {AGE_GROUP} AS age_group, decade || ' - ' || (decade + 9) AS decade_group
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS decade FROM invoices)"""


def retrieve_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sales matching each saved search; write rejected searches and reasons to ``output``."""
    searches = read_table(spark, data_dir, "search_requests")
    rejected_path = output or scratch_path(spark, "refused-searches")
    search.get_rejected_searches(searches).write.parquet(rejected_path)
    logging.getLogger(__name__).info("refused searches are listed in %s", rejected_path)
    return search.run_searches(read_table(spark, data_dir, "invoices"), searches)


def _search_value_sql(column: str) -> str:
    if column in ("age", "quantity", "price"):
        number = "TRY_CAST(search_value AS DECIMAL(38,20))"
        return f"CASE WHEN {sql_parts.is_number('search_value')} THEN {number} END"
    if column == "invoice_date":
        return sql_parts.as_date("search_value")
    return "nullif(search_value, '')"


def _search_matches_sql(column: str) -> str:
    return f"""
    SELECT search_id, {FACT_COLUMNS}
    FROM (SELECT *, {_search_value_sql(column)} AS bound FROM search_requests
          WHERE {sql_parts.ascii_lower("column_name")} = '{column}')
    JOIN invoices ON CASE
        WHEN {column} < bound THEN comparison IN ('<', '<=', '!=', '<>', '^=')
        WHEN {column} > bound THEN comparison IN ('>', '>=', '!=', '<>', '^=')
        WHEN {column} = bound THEN comparison IN ('=', '<=', '>=') END"""


RETRIEVE_SALES_SQL = " UNION ALL ".join(map(_search_matches_sql, SALE_COLUMNS))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's match count and total amount, or its rejection reason."""
    return search.summarise_searches(
        read_table(spark, data_dir, "invoices"),
        read_table(spark, data_dir, "search_requests"),
    )


_VALID_SEARCH_VALUE_CASES = " ".join(
    f"WHEN '{name}' THEN {_search_value_sql(name)} IS NOT NULL" for name in SALE_COLUMNS
)
SEARCH_SUMMARY_SQL = f"""
SELECT search_id,
    CASE WHEN readable IS NULL THEN 'UNKNOWN_COLUMN'
         WHEN coalesce(comparison, '') NOT IN ('=', '!=', '<>', '^=', '<', '<=', '>', '>=')
         THEN 'UNKNOWN_COMPARISON'
         WHEN search_value <> '' AND NOT readable THEN 'INVALID_VALUE' END AS reason,
    count(invoice_id) AS n_matches, sum({AMOUNT}) AS amount
FROM (SELECT *, CASE {sql_parts.ascii_lower("column_name")} {_VALID_SEARCH_VALUE_CASES} END AS readable
      FROM search_requests)
LEFT JOIN ({RETRIEVE_SALES_SQL}) USING (search_id) GROUP BY ALL"""


def export_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full fact table as a fixed-width sales listing and read it back."""
    listing = sales_listing(read_table(spark, data_dir, "invoices"))
    return export_listing(listing, scratch_path(spark, "sales-listing"))


def _align_left(value: str, width: int, pad: str = "rpad") -> str:
    single_line = f"translate(({value})::VARCHAR, chr(13) || chr(10), '  ')"
    return f"{pad}(coalesce({single_line}, ''), {width}, ' ')"


def _align_right(value: str, width: int) -> str:
    return _align_left(value, width, "lpad")


def _sale_line_sql(*right_aligned: str) -> str:
    return " || ".join(
        (_align_right if column in right_aligned else _align_left)(
            sql_parts.format_column(column), width
        )
        for column, width in zip(SALE_COLUMNS, (8, 9, 7, 4, 9, 9, 10, 15, 13, 25))
    )


EXPORT_SALES_LINES_SQL = f"SELECT {_sale_line_sql()} AS line FROM invoices"


def export_search_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each saved search's results with right-aligned numbers, or the reason it has none."""
    sales, searches = (
        read_table(spark, data_dir, t) for t in ("invoices", "search_requests")
    )
    return export_searches(
        sales, searches, output or scratch_path(spark, "search-listings")
    )


EXPORT_SEARCH_LISTINGS_SQL = f"""
SELECT search_id, invoice_id, {_sale_line_sql("age", "category_id", "quantity", "price")} AS line
FROM ({RETRIEVE_SALES_SQL})
UNION ALL SELECT search_id, NULL, coalesce('Error: ' || reason, 'No records found.')
FROM ({SEARCH_SUMMARY_SQL}) WHERE n_matches = 0"""


def export_count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven count and quantity reports as fixed-width text and read them back."""
    return export_reports(
        read_star(spark, data_dir), scratch_path(spark, "reports"), COUNT_REPORTS
    )


def _report_lines_sql(number: int, report_sql: str, *cells: str) -> str:
    return (
        f"SELECT {number} AS report, {' || '.join(cells)} AS line FROM ({report_sql})"
    )


EXPORT_COUNT_REPORTS_SQL = " UNION ALL ".join(
    [
        _report_lines_sql(
            1,
            PAYMENT_BY_AGE_GROUP_SQL,
            _align_left("#1", 10),
            _align_left("#2", 15),
            _align_right("#3", 10),
        ),
        _report_lines_sql(
            2,
            SALES_BY_GENDER_AGE_GROUP_SQL,
            _align_left("#1", 10),
            _align_left("#2", 10),
            _align_right("#3", 10),
        ),
        _report_lines_sql(
            4,
            AVG_QUANTITY_BY_AGE_GROUP_SQL,
            _align_left("#1", 10),
            _align_right("#2", 25),
        ),
        _report_lines_sql(
            5,
            UNITS_BY_GENDER_CATEGORY_SQL,
            _align_left("#1", 10),
            _align_left("#2", 18),
            _align_right("#3", 10),
        ),
        _report_lines_sql(
            8, SALES_COUNT_BY_MALL_SQL, _align_left("#1", 25), _align_right("#2", 10)
        ),
        _report_lines_sql(
            9, REPEAT_CUSTOMERS_SQL, _align_left("#1", 15), _align_right("#2", 10)
        ),
        _report_lines_sql(
            10, PAYMENT_POPULARITY_SQL, _align_left("#1", 20), _align_right("#2", 10)
        ),
    ]
)


def export_amount_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five revenue and average reports as fixed-width text and read them back."""
    output_dir = scratch_path(spark, "reports")
    return export_reports(read_star(spark, data_dir), output_dir, AMOUNT_REPORTS)


def _format_with_mask(value: str, width: int, mask: str) -> str:
    cents = f"(round(({value})::DECIMAL(30,9), 2) * 100)::HUGEINT"
    integer_part = (
        f"format('{'{:,}' if ',' in mask else '{}'}', (abs({cents}) // 100)::BIGINT)"
    )
    return _align_right(
        f"""CASE WHEN abs({cents}) >= {10 ** mask.count("9")} THEN '{"#" * (len(mask) + 1)}'
            ELSE if({cents} < 0, '-', '') || ltrim({integer_part}, '0') || '.'
                || lpad((abs({cents}) % 100)::VARCHAR, 2, '0') END""",
        width,
    )


EXPORT_AMOUNT_REPORTS_SQL = " UNION ALL ".join(
    [
        _report_lines_sql(
            3,
            AGE_BY_GENDER_SQL,
            _align_left("#1", 10),
            _format_with_mask("#2", 15, "99999.99"),
            _align_right("#3", 15),
        ),
        _report_lines_sql(
            6,
            ANNUAL_REVENUE_BY_MALL_SQL,
            _align_left("#1", 6),
            _align_left("#2", 25),
            _format_with_mask("#3", 19, "999,999,999,999.99"),
        ),
        _report_lines_sql(
            7,
            TOTAL_REVENUE_BY_MALL_SQL,
            _align_left("#1", 25),
            _format_with_mask("#2", 17, "999,999,999.99"),
            "' TL'",
        ),
        _report_lines_sql(
            11,
            CATEGORY_AVERAGES_SQL,
            _align_left("#1", 16),
            _format_with_mask("#2", 15, "999999.99"),
            "' TL'",
            _format_with_mask("#3", 15, "999999.99"),
        ),
        _report_lines_sql(
            12,
            TOTAL_SALES_BY_CATEGORY_SQL,
            _align_left("#1", 20),
            _format_with_mask("#2", 16, "999,999,999.99"),
            "' TL'",
        ),
    ]
)
