"""Test sales searches and the storage layout that enables data skipping."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.tables import assert_same_rows, physical_plan, scan_metric
from tillbook.operators.search import find_sales, get_rejected_searches, run_searches
from tillbook.plans.exports import export_searches
from tillbook.plans.loading import publish_sales_with_layout
from tillbook.session import settings
from tillbook.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize(
    ("search", "numbers"),
    [
        (("AGE", ">=", " 52 "), [6, 7, 10]),
        (("age", "<", "25.4"), [1, 2, 5]),
        (("age", "=", "24.9999"), []),
        (("gender", "^=", "Male"), [1, 2, 5, 7, 10]),
        (("invoice_date", "<", "1-jan-2022"), [1, 2, 10]),
        (("category_id", "<", "10"), [1, 3, 7, 10]),
        (("gender", "!=", ""), []),
        (("price", "<>", None), []),
        # Simulated SQL injection attempt.
        (("shopping_mall", "=", "x' OR 'a'='a"), []),
    ],
)
def test_search_returns_matching_sales(shop_star, search, numbers):
    matches = find_sales(shop_star.sales, *search).collect()
    assert sorted(int(row.invoice_id[1:]) for row in matches) == numbers


def test_invalid_searches_are_rejected(spark, shop_star):
    errors = {
        ("1=1 OR age", ">", "3"): "UNKNOWN_COLUMN",
        ("age", "==", "3"): "UNKNOWN_COMPARISON",
        ("age", None, "3"): "UNKNOWN_COMPARISON",
        ("age", "=", "three"): "INVALID_VALUE",
        ("age", "=", " "): "INVALID_VALUE",
    }
    for search, reason in errors.items():
        with pytest.raises(ValueError, match=reason):
            find_sales(shop_star.sales, *search)
    rows = [
        (0, *search) for search in [*errors, ("age", "=", "3"), ("gender", "!=", "")]
    ]
    rejected = get_rejected_searches(
        spark.createDataFrame(rows, SCHEMAS["search_requests"])
    )
    assert_same_rows(
        rejected, [(0, *search, reason) for search, reason in errors.items()]
    )


def test_join_fallback_matches_inlined_searches(spark, data_dir, tiny_tasks):
    sales, searches = (
        read_table(spark, data_dir, name) for name in ("invoices", "search_requests")
    )
    assert_same_rows(
        run_searches(sales, searches, max_in_plan=5), run_searches(sales, searches)
    )


def test_thousand_searches_use_single_scan_without_join(spark, shop_star):
    searches = spark.range(1_000).selectExpr(
        "id search_id",
        "'price' column_name",
        "'>' comparison",
        "string(500 + id) search_value",
    )
    matches = run_searches(shop_star.sales, searches)
    plan = physical_plan(matches)
    assert "GreaterThanOrEqual(price,500.00)" in plan
    assert "Join" not in plan and "Exchange" not in plan
    expected = [(n, "I000002") for n in range(100)] + [
        (n, "I000006") for n in range(701)
    ]
    assert_same_rows(matches.select("search_id", "invoice_id"), expected)


def test_searches_use_partition_pruning_and_predicate_pushdown(spark, odd_dir, store):
    sales = read_table(spark, odd_dir, "invoices")
    publish_sales_with_layout(sales.limit(3), store)
    clustered = publish_sales_with_layout(sales, store).read("sales")
    for search, plan_fragment in {
        ("invoice_date", ">", "15-MAR-2024"): ">= 202403)], PushedFilters",
        ("invoice_date", "<>", "31-JAN-2023"): "Not(EqualTo(invoice_date,2023-01-31))",
        ("category_id", "=", "01"): "EqualTo(category_id,01)",
        ("price", ">=", "12.341"): "GreaterThanOrEqual(price,12.35)",
    }.items():
        matches = find_sales(clustered, *search)
        assert plan_fragment in physical_plan(matches)
        assert_same_rows(matches, find_sales(sales, *search))


def test_data_skipping_reduces_rows_scanned(spark, medium_dir, store):
    clustered = publish_sales_with_layout(
        read_table(spark, medium_dir, "invoices"), store
    ).read("sales")
    for search, max_fraction in {
        ("invoice_date", "=", "15-MAR-2024"): 0.05,
        ("payment_method_id", "=", "5"): 0.2,
        ("category_id", "=", "20"): 0.6,
    }.items():
        matches = find_sales(clustered, *search)
        assert scan_metric(matches, "numOutputRows") <= max_fraction * clustered.count()


def test_skewed_month_is_split_into_files_with_narrow_ranges(spark, medium_dir, store):
    sales = read_table(spark, medium_dir, "invoices")
    one_month = sales.selectExpr(
        "* EXCEPT (invoice_date)", "DATE '2024-03-01' AS invoice_date"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1000",
    }
    with settings(spark, shuffle_conf):
        publish_sales_with_layout(one_month, store)
    files = [pq.read_table(path).to_pydict() for path in Path(store).rglob("*.parquet")]
    assert len(files) == 60
    for column in ("category_id", "payment_method_id"):
        values_per_file = [
            [value for value in file[column] if value] or [""] for file in files
        ]
        assert (
            sum(min(values) <= "4" <= max(values) for values in values_per_file) <= 15
        )


def test_search_export_uses_concurrent_writers_and_compressed_intermediate(
    spark, shop_star, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers = {}

    def spy_write_text(writer, path, original_write=DataFrameWriter.text):
        max_writers[Path(path).name] = int(spark.conf.get(conf_key))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    # Use more searches than the per-task limit on concurrent file writers.
    rows = [(n, "age", ">=", "52") for n in range(300)]
    rows += [(300, "age", ">", "200"), (301, "height", "=", "1")]
    searches = spark.createDataFrame(rows, SCHEMAS["search_requests"])
    results = export_searches(shop_star.sales, searches, str(tmp_path))
    exported = [
        (int(part_file.parent.name.removeprefix("search_id=")), line)
        for part_file in tmp_path.glob("lines/*/part-*")
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    footers = [pq.read_metadata(file) for file in results.inputFiles()]
    codecs = {
        footer.row_group(0).column(2).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
    assert (max_writers["lines"], spark.conf.get(conf_key)) == (256, "0")
    assert len(exported) == 3 * 300 + 2
    assert_same_rows(results.select("search_id", "line"), exported)
    assert sorted(exported)[-2:] == [
        (300, "No records found."),
        (301, "Error: UNKNOWN_COLUMN"),
    ]
    assert len(list(tmp_path.glob("headers/*/part-*"))) == len(rows)
