"""DuckDB SQL fragments shared by the ``_SQL`` statements."""

from __future__ import annotations

FLAT_COLUMNS = (
    "invoice_id, customer_id, gender, age, category, quantity, price, payment_method, "
    "invoice_date, shopping_mall"
)
FACT_COLUMNS = (
    "invoice_id, customer_id, gender, age, category_id, quantity, price, payment_method_id, "
    "invoice_date, shopping_mall"
)
AMOUNT = "quantity * price::DECIMAL(24,2)"
YEAR = "strftime(invoice_date, '%Y')"
AGE_GROUP = "concat(left(age::VARCHAR, 1), '0 - ', left(age::VARCHAR, 1), '9')"

RULE_VIOLATION_MESSAGE = """CASE
    WHEN gender NOT IN ('Male', 'Female') THEN 'Invalid data: Gender must be either Male or Female'
    WHEN age NOT BETWEEN 0 AND 100 THEN 'Invalid data: Age must be in the range of 0 - 100'
    WHEN quantity <= 0 THEN 'Invalid data: Quantity must be greater than 0'
    WHEN price <= 0 THEN 'Invalid data: Price must be greater than 0' END"""

HAS_CATEGORY = "coalesce(category_id IN (SELECT category_id FROM categories), false)"
HAS_PAYMENT = "coalesce(payment_method_id IN (SELECT payment_method_id FROM payment_methods), false)"

DENORMALIZED_INVOICES = f"""
SELECT {FLAT_COLUMNS} FROM (
    SELECT *, category_name AS category FROM invoices
    LEFT JOIN categories USING (category_id) LEFT JOIN payment_methods USING (payment_method_id))"""


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')"


def as_text(expr: str, max_bytes: int) -> str:
    return f"CASE WHEN strlen({expr}) BETWEEN 1 AND {max_bytes} THEN {expr} END"


def as_number(expr: str, precision: int, scale: int = 0) -> str:
    truncated = rf"TRY_CAST(regexp_extract(trim({expr}), '^[^.]*\.?[0-9]{{0,3}}') AS DECIMAL(30,3))"
    rounded = f"TRY_CAST(round({truncated}, {scale}) AS DECIMAL({precision},{scale}))"
    return (
        f"CASE WHEN {is_number(expr)} THEN {rounded}{'' if scale else '::INTEGER'} END"
    )


def as_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9][0-9]?-[A-Za-z]{{3}}-[0-9]{{4}} *')
        AND NOT contains({expr}, '-0000') THEN try_strptime(trim({expr}), '%d-%b-%Y')::DATE END"""


def ascii_lower(expr: str) -> str:
    return f"CASE WHEN strlen({expr}) = length({expr}) THEN lower({expr}) END"


def select_typed_rows(
    table: str,
    category_col: str = "category_id",
    payment_col: str = "payment_method_id",
) -> str:
    """Build a query for each raw row (as ``sent``), its ten typed columns and ``bad_columns``."""
    cast_exprs = {
        "invoice_id": as_text("sent.invoice_id", 7),
        "customer_id": as_text("sent.customer_id", 7),
        "gender": as_text("sent.gender", 6),
        "age": as_number("sent.age", 3),
        category_col: as_text(f"sent.{category_col}", 15),
        "quantity": as_number("sent.quantity", 4),
        "price": as_number("sent.price", 8, 2),
        payment_col: as_text(f"sent.{payment_col}", 11),
        "invoice_date": as_date("sent.invoice_date"),
        "shopping_mall": as_text("sent.shopping_mall", 25),
    }
    columns = ", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    invalid_column_exprs = ", ".join(
        f"if(sent.{name} <> '' AND {name} IS NULL, '{name}', NULL)"
        for name in cast_exprs
    )
    return f"""SELECT *, nullif(concat_ws(',', {invalid_column_exprs}), '') AS bad_columns
        FROM (SELECT sent, {columns} FROM {table} AS sent)"""


TYPED_INSERTS = f"SELECT sent.seq, * FROM ({select_typed_rows('insert_requests')})"

# Each insert request with its first validation error, assuming requests are applied in order.
VALIDATED_INSERTS = f"""
WITH checked AS (
    SELECT *,
        CASE WHEN bad_columns IS NOT NULL THEN 'INVALID_VALUE'
             WHEN NOT {HAS_CATEGORY} THEN 'Invalid data: Category ID does not exist' END AS early,
        coalesce({RULE_VIOLATION_MESSAGE}, CASE WHEN invoice_id IS NULL THEN 'PRIMARY_KEY'
            WHEN payment_method_id IS NOT NULL AND NOT {HAS_PAYMENT} THEN 'FOREIGN_KEY' END) AS late
    FROM ({TYPED_INSERTS}))
SELECT *, coalesce(early,
    CASE WHEN invoice_id IN (SELECT invoice_id FROM invoices)
           OR seq > min(seq) FILTER (early IS NULL AND late IS NULL) OVER (PARTITION BY invoice_id)
         THEN 'Invalid data: Invoice ID already exists' END,
    late) AS error_message
FROM checked"""

_FIELD_NAMES = FLAT_COLUMNS.split(", ")
_LINE_PATTERN = ",".join([r'("(?:[^"\r\n]|"")*"|[^,"\r\n]*)'] * len(_FIELD_NAMES))
_UNQUOTED_FIELDS = ", ".join(
    f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}) AS {name}"""
    for name in _FIELD_NAMES
)
_SPLIT_LINES = f"""(
    SELECT line_id, file_name, line_text, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line_text, '^{_LINE_PATTERN}$', {_FIELD_NAMES}) AS f
          FROM import_lines))"""

# Each import line with its typed values and outcome: skipped, loaded or the rejection reason.
PARSED_LINES = f"""
SELECT sent.line_id, sent.file_name, sent.line_text, {FLAT_COLUMNS}, bad_columns,
    CASE WHEN sent.line_text IN ('', '{",".join(_FIELD_NAMES)}') THEN 'skipped'
         WHEN NOT regexp_full_match(sent.line_text, '{_LINE_PATTERN}') THEN 'MALFORMED'
         WHEN bad_columns IS NOT NULL THEN 'INVALID_VALUE' ELSE 'loaded' END AS outcome
FROM ({select_typed_rows(_SPLIT_LINES, "category", "payment_method")})"""


def select_loadable_rows(table: str) -> str:
    """Build a query that deduplicates a flat table and drops rows with null or conflicting keys."""
    return f"""
    SELECT * FROM (
        SELECT DISTINCT {FLAT_COLUMNS} FROM {table}
        WHERE invoice_id IS NOT NULL AND category IS NOT NULL AND payment_method IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1"""


def format_column(column: str) -> str:
    """Build a SQL expression that formats a fact column for listings and log messages."""
    if column == "price":
        trimmed = r"regexp_replace(price::VARCHAR, '\.?0*$', '')"
        return rf"regexp_replace({trimmed}, '^(-?)0\.', '\1.')"
    if column == "invoice_date":
        return "upper(strftime(invoice_date, '%d-%b-%Y'))"
    return f"{column}::VARCHAR"
