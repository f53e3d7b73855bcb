"""Feature expressions shared across models. Null and invalid values get separate bands."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_POSITIVE_BAND = -1000


def dated_before(cutoff: date) -> Column:
    return F.expr(f"invoice_date IS NOT NULL AND invoice_date < DATE '{cutoff}'")


def age_band() -> Column:
    return F.expr(
        "CASE WHEN age < 0 THEN -1 WHEN age > 100 THEN 100 ELSE age DIV 8 END"
    )


def log_band(value_sql: str, bands_per_log_unit: int) -> Column:
    """Bucket the SQL expression ``value_sql`` into log-scale bands."""
    return F.expr(
        f"if({value_sql} <= 0, {_NON_POSITIVE_BAND}, floor(ln({value_sql}) * {bands_per_log_unit}))"
    )
