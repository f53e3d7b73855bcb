"""Test sketch estimates against exact results, and stratified audit sampling."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil, sqrt

from tests.support.tables import assert_same_rows, load, run_sql, collect_tuples
from tillbook.operators import sketches
from tillbook.operators.audits import draw_audit_sample
from tillbook.queries import analytics, checks
from tillbook.sources.tables import read_table


def test_approx_distinct_customers(spark, medium_dir):
    exact = run_sql(
        medium_dir,
        """SELECT shopping_mall, date_trunc('month', invoice_date)::DATE AS month,
            count(*), count(DISTINCT customer_id)
        FROM invoices
        WHERE customer_id IS NOT NULL AND shopping_mall IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY ROLLUP (shopping_mall, month)""",
    )
    exact = {row[:2]: row[2:] for row in collect_tuples(exact)}
    estimates = collect_tuples(
        analytics.approx_customers_by_mall_month(spark, medium_dir)
    )
    assert len(estimates) == len(exact)
    for grain, mall, month, num_sales, estimate in estimates:
        exact_sales, exact_customers = exact[mall, month]
        assert (grain, num_sales) == (
            "month" if month else "mall" if mall else "all",
            exact_sales,
        )
        assert abs(estimate - exact_customers) <= max(2, 0.05 * exact_customers)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for sale in load(data_dir, "invoices"):
        if None not in (sale["quantity"], sale["price"]):
            amounts[sale["category_id"]].append(sale["quantity"] * sale["price"])
    estimates = collect_tuples(analytics.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts)
    for category_id, pct, n, estimate in estimates:
        values = amounts[category_id]
        assert n == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= n * (pct / 100 + 0.005) + 1
        assert sum(value <= estimate for value in values) >= n * (pct / 100 - 0.005) - 1


def test_amount_quantiles_when_group_exceeds_sketch_size(spark):
    sales_df = spark.range(10**6).selectExpr(
        "'1' AS category_id",
        "100 AS quantity",
        "CAST(id / 100 AS decimal(8,2)) AS price",
    )
    for row in sketches.amount_quantiles(sales_df).collect():
        assert abs(row.est_amount - row.pct * 10**4) <= 5000


def test_empty_fact_table_returns_no_estimates(spark, empty_dir):
    for query in (
        analytics.approx_customers_by_mall_month,
        analytics.approx_amount_quantiles,
    ):
        assert query(spark, empty_dir).isEmpty()
    assert checks.audit_sample(spark, empty_dir).isEmpty()


def stratum(sale):
    return sale["shopping_mall"], sale["invoice_date"] and sale["invoice_date"].year


def test_sample_meets_quota_per_stratum(spark, data_dir):
    sales = load(data_dir, "invoices")
    sample = checks.audit_sample(spark, data_dir).collect()
    stratum_sizes = Counter(map(stratum, sales))
    assert Counter(map(stratum, sample)) == {
        group: ceil(n / 100) for group, n in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample)
    assert set(collect_tuples(sample)) <= {
        (*sale.values(), stratum_sizes[stratum(sale)]) for sale in sales
    }


def test_sample_is_independent_of_row_order_and_threshold(spark, odd_dir, tiny_tasks):
    sales_df = read_table(spark, odd_dir, "invoices")
    shuffled_df = sales_df.repartition(5, "price")
    assert_same_rows(
        draw_audit_sample(shuffled_df, 3, margin=0.0), draw_audit_sample(sales_df, 3)
    )


def test_sample_is_unbiased(spark, medium_dir):
    sales_df = read_table(spark, medium_dir, "invoices")
    predicates = [
        "gender = 'Female'",
        "quarter(invoice_date) = 1",
        "invoice_id < 'I06'",
    ]
    count_exprs = ["count(*)", *[f"count_if({predicate})" for predicate in predicates]]
    n_sales, *population_counts = sales_df.selectExpr(*count_exprs).first()
    n_sampled, *sample_counts = (
        draw_audit_sample(sales_df, 10).selectExpr(*count_exprs).first()
    )
    for population_count, sample_count in zip(population_counts, sample_counts):
        expected = population_count * n_sampled / n_sales
        assert abs(sample_count - expected) <= 4 * sqrt(expected)
