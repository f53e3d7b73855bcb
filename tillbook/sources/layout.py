"""A fact table layout that enables data skipping on date, category and payment method.

The table is partitioned by month. Each partition is clustered by payment method, category and
date, in that order, so Parquet min/max statistics prune most files and pages. Payment method comes
first because it has lower cardinality, which keeps each category in a few long contiguous ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import estimated_bytes, skew_aware_join
from tillbook.distributed.ordering import number_rows
from tillbook.schema import SALE_COLUMNS
from tillbook.sources.scratch import temporary_scratch
from tillbook.sources.snapshots import Draft

MONTH_COLUMN = "invoice_month"

# A Parquet page is the smallest unit a lookup can skip, so small fact tables use smaller pages.
_MIN_PAGE_ROWS = 64
_MAX_PAGE_ROWS = 20_000
_FACT_BYTES_PER_PAGE_ROW = 100_000


def month_partition(date_col: Column) -> Column:
    """Return the month partition value for a date, such as 202208."""
    return F.year(date_col) * 100 + F.month(date_col)


def write_laid_out(draft: Draft, sales: DataFrame) -> DataFrame:
    """Replace the draft's fact table with ``sales``, partitioned by an added ``MONTH_COLUMN``."""
    target_page_rows = estimated_bytes(sales) // _FACT_BYTES_PER_PAGE_ROW
    parquet_options = {
        "parquet.page.row.count.limit": min(
            max(target_page_rows, _MIN_PAGE_ROWS), _MAX_PAGE_ROWS
        ),
        "parquet.page.size.row.check.min": _MIN_PAGE_ROWS,
    }
    with temporary_scratch(draft.spark):
        return draft.replace(
            "sales", _cluster_sales(sales), MONTH_COLUMN, **parquet_options
        )


def _cluster_sales(sales: DataFrame) -> DataFrame:
    """Range-partition and sort sales, alternating the category sort direction per payment method.

    A file that spans two methods then has adjacent categories, keeping its min/max range narrow.
    The unique invoice ID is the last sort key, so a skewed month, method or category can be split
    across many files.
    """
    payment_key = "payment_method_id"
    method_ranks_df = number_rows(
        sales.select(payment_key).distinct(), [payment_key], "place"
    )
    sort_keys = [
        MONTH_COLUMN,
        payment_key,
        F.expr("if(place % 2 = 0, category_id, NULL)").asc(),
        F.col("category_id").desc(),
        "invoice_date",
        "invoice_id",
    ]
    return (
        skew_aware_join(sales, method_ranks_df, payment_key, "inner", null_is_key=True)
        .withColumn(MONTH_COLUMN, month_partition(F.col("invoice_date")))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*SALE_COLUMNS, MONTH_COLUMN)
    )
