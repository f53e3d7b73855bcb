"""Validation rules for sales, and the error codes and messages for rejected requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes. External systems match on these and on the message text, so neither may change.
REJECTED_CODE = -20001
UPDATE_VIOLATION_CODE = -20002

BAD_GENDER = "Invalid data: Gender must be either Male or Female"
BAD_AGE = "Invalid data: Age must be in the range of 0 - 100"
BAD_QUANTITY = "Invalid data: Quantity must be greater than 0"
BAD_PRICE = "Invalid data: Price must be greater than 0"
UNKNOWN_CATEGORY = "Invalid data: Category ID does not exist"
INVOICE_EXISTS = "Invalid data: Invoice ID already exists"
UNKNOWN_INVOICE = "Invalid data: Invoice ID does not exists"

# Error messages keyed by dimension.
PARENT_MISSING = {
    "category": "Cannot delete: Category does not exist",
    "payment": "Cannot delete: Payment method does not exist",
}
ID_EXISTS = {
    "category": "Invalid data: Category id exists",
    "payment": "Invalid data: Payment method id exists",
}
ID_EXISTS_IN_DRY_RUN = {
    "category": "Insert fail. Category ID exist.",
    "payment": "Insert fail. Payment method exists.",
}
NAME_EXISTS = {
    "category": "Insert fail. Category name exist.",
    "payment": "Insert fail. Payment method exists.",
}

# Format, type and key constraint errors. These have no error code.
MALFORMED = "MALFORMED"
INVALID_ENCODING = "INVALID_ENCODING"
UNKNOWN_KIND = "UNKNOWN_KIND"
INVALID_VALUE = "INVALID_VALUE"
UNKNOWN_COLUMN = "UNKNOWN_COLUMN"
UNKNOWN_COMPARISON = "UNKNOWN_COMPARISON"
PRIMARY_KEY = "PRIMARY_KEY"
FOREIGN_KEY = "FOREIGN_KEY"

# Validation rules in evaluation order: (column, violation condition, message). A parsed date is
# always valid, so dates need no rule.
_RULES = (
    ("gender", "{0} NOT IN ('Male', 'Female')", BAD_GENDER),
    ("age", "{0} < 0 OR {0} > 100", BAD_AGE),
    ("quantity", "{0} <= 0", BAD_QUANTITY),
    ("price", "{0} <= 0", BAD_PRICE),
)
RULE_MESSAGES = {column: message for column, _, message in _RULES}


def violation_conditions(struct_col: str | None = None) -> dict[str, Column]:
    """Map each validated column to its violation condition. Nulls never violate a rule.

    ``struct_col`` names the struct containing the sale; by default, top-level columns are used.
    """
    prefix = f"{struct_col}." if struct_col else ""
    return {
        column: F.expr(condition.format(prefix + column))
        for column, condition, _ in _RULES
    }


def first_violation_message(struct_col: str | None = None) -> Column:
    """Return the message of the first rule the sale violates, or null if it is valid."""
    return F.coalesce(
        *[
            F.when(is_invalid, RULE_MESSAGES[c])
            for c, is_invalid in violation_conditions(struct_col).items()
        ]
    )


def invalid_columns(struct_col: str | None = None) -> Column:
    """Return a comma-separated list of columns that fail validation; empty for a valid sale."""
    return F.concat_ws(
        ",",
        *[
            F.when(is_invalid, column)
            for column, is_invalid in violation_conditions(struct_col).items()
        ],
    )


def error_code(kind: Column, message: Column) -> Column:
    """Return the error code for a rejected request's kind and message, or null if it has none."""
    has_code = ~message.isin(
        UNKNOWN_KIND, INVALID_VALUE, UNKNOWN_COLUMN, PRIMARY_KEY, FOREIGN_KEY
    )
    is_update_violation = (kind == "update") & message.isin(*RULE_MESSAGES.values())
    return F.when(is_update_violation, UPDATE_VIOLATION_CODE).when(
        has_code, REJECTED_CODE
    )
