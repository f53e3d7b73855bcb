"""Data quality audits for the stored fact table, whose values the bulk load does not validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.ordering import exact_quantiles, with_running_columns
from tillbook.functions.rules import (
    violation_conditions,
    invalid_columns,
    first_violation_message,
)
from tillbook.schema import DIMENSIONS, SALE_COLUMNS, Star
from tillbook.sources.scratch import materialize

KEPT = "kept"


def count_rule_violations(sales: DataFrame) -> DataFrame:
    """Count, per mall, the sales that violate each validation rule and those that violate any."""
    return sales.groupBy("shopping_mall").agg(
        F.count("*").alias("num_sales"),
        *[
            F.count_if(is_invalid).alias(f"bad_{column}")
            for column, is_invalid in violation_conditions().items()
        ],
        F.count(first_violation_message()).alias("bad_any"),
    )


def find_unrepairable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that no update can repair, with their ``broken_columns``.

    An update sets one column and must leave the whole row valid, so every update to a row with
    two or more invalid columns is rejected.
    """
    violations = sales.select("invoice_id", invalid_columns().alias("broken_columns"))
    return violations.filter(F.col("broken_columns").contains(","))


def find_name_variants(sales: DataFrame, column: str) -> DataFrame:
    """Find names that differ from a more frequent one only in case, padding or Unicode form.

    Reports group by exact text, so each ``variant`` is reported separately from its ``usual_name``.
    Dotted and dotless i are treated as one letter because Turkish case mapping differs for them.
    """
    names = sales.filter(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("variant")
    )
    names = materialize(names.agg(F.count("*").alias("num_sales")), "names")
    canonical_name_agg = {
        "usual_name": F.expr("min_by(variant, struct(-num_sales, variant))")
    }
    normalized_name = F.regexp_replace(
        F.trim("variant"), "[Iiıİ]\N{COMBINING DOT ABOVE}?", "i"
    )
    case_folded = names.withColumn("folded", F.collate(normalized_name, "UNICODE_CI"))
    return (
        with_group_totals(case_folded, ["folded"], canonical_name_agg)
        .filter("variant != usual_name")
        .select("variant", "usual_name", "num_sales")
    )


def find_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Find customers recorded with multiple genders or ages inconsistent with one birth date."""
    birth_year = F.year("invoice_date").cast("bigint") - F.col("age")
    return (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("num_purchases"),
            F.count_distinct("gender").alias("n_genders"),
            F.min(birth_year).alias("first_birth_year"),
            F.max(birth_year).alias("last_birth_year"),
        )
        .filter("n_genders > 1 OR last_birth_year - first_birth_year > 1")
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find sales that differ only in invoice ID, ignoring those with a null customer or date."""
    aggregations = {"first_invoice_id": F.min("invoice_id"), "n_entries": F.count("*")}
    candidates = sales.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
    return (
        with_group_totals(candidates, SALE_COLUMNS[1:], aggregations)
        .filter("n_entries > 1")
        .select("invoice_id", *aggregations)
    )


def assign_audit_outcomes(star: Star) -> DataFrame:
    """Return the fact table with ``fate`` set to each sale's first failed audit, or ``KEPT``.

    The audit order is ``no_parent``, ``bad_<column>`` for each validation rule, then
    ``double_entry``, which keeps the duplicate with the lowest invoice ID. Nulls do not violate
    foreign keys or validation rules.
    """
    first_invoice_agg = {"first_invoice_id": F.min("invoice_id")}
    sales = with_group_totals(star.sales, SALE_COLUMNS[1:], first_invoice_agg)
    outcomes = []
    for dimension in DIMENSIONS:
        column, match_flag = dimension.id_column, f"known_{dimension.kind}"
        sales = skew_aware_join(
            sales,
            star.members(dimension).selectExpr(column, f"true {match_flag}"),
            column,
        )
        outcomes.append(
            F.when(F.col(column).isNotNull() & F.col(match_flag).isNull(), "no_parent")
        )
    outcomes += [
        F.when(is_invalid, f"bad_{column}")
        for column, is_invalid in violation_conditions().items()
    ]
    has_customer_and_date = "customer_id IS NOT NULL AND invoice_date IS NOT NULL"
    is_duplicate = f"{has_customer_and_date} AND first_invoice_id < invoice_id"
    outcomes.append(F.when(F.expr(is_duplicate), "double_entry").otherwise(KEPT))
    return sales.select(*SALE_COLUMNS, F.coalesce(*outcomes).alias("fate"))


def price_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find sales priced more than ``iqr_multiplier`` IQRs outside their category's quartiles."""
    priced_sales = sales.filter("category_id IS NOT NULL AND price IS NOT NULL")
    quartiles = exact_quantiles(priced_sales, ["category_id"], "price", 4).selectExpr(
        "category_id", "cuts[0] AS lower_quartile", "cuts[2] AS upper_quartile"
    )
    tolerance = f"{int(iqr_multiplier)} * (upper_quartile - lower_quartile)"
    return (
        skew_aware_join(
            priced_sales, materialize(quartiles, "quartiles"), "category_id", "inner"
        )
        .filter(
            f"price > upper_quartile + {tolerance} OR price < lower_quartile - {tolerance}"
        )
        .select(
            "invoice_id", "category_id", "price", "lower_quartile", "upper_quartile"
        )
    )


def draw_audit_sample(
    sales: DataFrame, one_in_n: int = 100, seed: int = 0, margin: float = 8.0
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of the sales, rounded up, from each (mall, year) stratum.

    The invoices with the lowest ID hashes are selected, so the sample is deterministic. Only
    hashes below a threshold are ranked. The threshold is ``margin`` standard deviations above the
    quota, and is raised in the unlikely case that a stratum has too few candidates.
    """
    strata_columns = ["shopping_mall", "year"]
    order_columns = ["ticket", "invoice_id"]
    hashed_sales = sales.withColumns(
        {
            "year": F.year("invoice_date"),
            "ticket": F.xxhash64(F.lit(seed), "invoice_id"),
        }
    )
    quotas = hashed_sales.groupBy(*strata_columns).agg(F.count("*").alias("group_size"))
    quota = F.expr(f"(group_size + {one_in_n - 1}) DIV {one_in_n}")
    quotas = materialize(quotas.withColumn("quota", quota), "quotas")
    target_size = quotas.agg(F.sum("quota")).first()[0] or 0
    population = skew_aware_join(
        hashed_sales, quotas, strata_columns, "inner", null_is_key=True
    )
    while True:
        threshold = f"(quota + {margin}D * sqrt(quota) + {margin**2}D) / group_size"
        candidates = population.filter(f"ticket / pow(2, 64) + 0.5 <= {threshold}")
        candidates = materialize(candidates, "shortlist")
        ranked = with_running_columns(
            candidates, strata_columns, order_columns, totals={"place": F.lit(1)}
        )
        sample = ranked.filter("place <= quota").select(*SALE_COLUMNS, "group_size")
        if sample.count() == target_size:
            return sample
        margin = 2 * margin + 1
