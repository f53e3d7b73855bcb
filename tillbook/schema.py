"""The data model: declared column types, the star schema and its change requests."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Text:
    """A string field of at most ``max_bytes`` UTF-8 bytes."""

    name: str
    max_bytes: int

    @property
    def spark_type(self) -> str:
        return "string"


@dataclass(frozen=True)
class Number:
    """A numeric field with precision ``digits`` and scale ``decimals``."""

    name: str
    digits: int
    decimals: int = 0

    @property
    def decimal_type(self) -> str:
        return f"decimal({self.digits},{self.decimals})"

    @property
    def spark_type(self) -> str:
        return self.decimal_type if self.decimals else "int"


@dataclass(frozen=True)
class Date:
    """A date field formatted like ``05-AUG-2022`` unless ``pattern`` gives a Spark date pattern."""

    name: str
    pattern: str | None = None

    @property
    def spark_type(self) -> str:
        return "date"


Field = Text | Number | Date


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition, including the column holding its member names in flat feeds."""

    kind: str
    id_field: Text
    name_field: Text
    staged_column: str

    @property
    def id_column(self) -> str:
        return self.id_field.name

    @property
    def name_column(self) -> str:
        return self.name_field.name

    @property
    def fields(self) -> tuple[Text, Text]:
        return self.id_field, self.name_field


CATEGORY = Dimension(
    "category", Text("category_id", 7), Text("category_name", 15), "category"
)
PAYMENT = Dimension(
    "payment",
    Text("payment_method_id", 7),
    Text("payment_method", 11),
    "payment_method",
)
DIMENSIONS = (CATEGORY, PAYMENT)

INVOICE_ID = Text("invoice_id", 7)
SALE_FIELDS: tuple[Field, ...] = (
    INVOICE_ID,
    Text("customer_id", 7),
    Text("gender", 6),
    Number("age", 3),
    Text("category_id", 15),
    Number("quantity", 4),
    Number("price", 8, 2),
    Text("payment_method_id", 11),
    Date("invoice_date"),
    Text("shopping_mall", 25),
)
SALE_COLUMNS = tuple(field.name for field in SALE_FIELDS)

# Flat feeds are denormalized: they store dimension names where the fact table stores IDs.
_NAME_FIELDS = {
    d.id_column: Text(d.staged_column, d.name_field.max_bytes) for d in DIMENSIONS
}
STAGED_FIELDS = tuple(_NAME_FIELDS.get(field.name, field) for field in SALE_FIELDS)
STAGED_COLUMNS = tuple(field.name for field in STAGED_FIELDS)

UPDATE_FIELDS = (INVOICE_ID, Text("column_name", 30), Text("new_value", 100))
DELETE_FIELDS = (INVOICE_ID,)

# Payload fields for each request kind. The order of kinds here breaks ties on ``seq``.
REQUEST_FIELDS: dict[str, tuple[Field, ...]] = {
    "category": CATEGORY.fields,
    "payment": PAYMENT.fields,
    "insert": SALE_FIELDS,
    "update": UPDATE_FIELDS,
    "delete": DELETE_FIELDS,
}
REQUEST_KINDS = tuple(REQUEST_FIELDS)


def request_columns(kind: str) -> list[str]:
    return ["seq", *[field.name for field in REQUEST_FIELDS[kind]], "requested_at"]


def typed_schema(fields: Iterable[Field]) -> str:
    """Return a DDL schema string with each field's declared type."""
    return ", ".join(f"{field.name} {field.spark_type}" for field in fields)


def text_schema(fields: Iterable[Field]) -> str:
    """Return a DDL schema string for raw input, with every field typed as a string."""
    return ", ".join(f"{field.name} string" for field in fields)


@dataclass(frozen=True)
class Star:
    """A star schema: the fact table, with one row per invoice, and its two dimensions.

    If ``narrowed``, the fact table is pruned to roughly the invoices the current job references.
    """

    sales: DataFrame
    category: DataFrame
    payment: DataFrame
    narrowed: bool = False

    def tables(self) -> dict[str, DataFrame]:
        return {"sales": self.sales, "category": self.category, "payment": self.payment}

    def members(self, dimension: Dimension) -> DataFrame:
        return self.tables()[dimension.kind]


@dataclass(frozen=True)
class Requests:
    """Change requests by kind; any kind may be omitted.

    Each table has ``seq``, a sequence number that is non-null and unique within the table; the
    kind's payload fields as strings (see ``REQUEST_FIELDS``); and optionally ``requested_at``.
    """

    category: DataFrame | None = None
    payment: DataFrame | None = None
    insert: DataFrame | None = None
    update: DataFrame | None = None
    delete: DataFrame | None = None

    def __post_init__(self) -> None:
        if not self.tables():
            raise ValueError("at least one kind of request is needed")

    @classmethod
    def from_feed(
        cls, feed_df: DataFrame, kinds: Iterable[str] = REQUEST_KINDS
    ) -> Requests:
        """Split a combined request feed by its ``kind`` column."""
        return cls(
            **{
                kind: feed_df.filter(feed_df["kind"] == kind).select(
                    *request_columns(kind)
                )
                for kind in kinds
            }
        )

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables().values())).sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the request tables that are present, keyed by kind."""
        tables_by_kind = {kind: getattr(self, kind) for kind in REQUEST_KINDS}
        return {
            kind: table for kind, table in tables_by_kind.items() if table is not None
        }
