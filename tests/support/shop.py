"""A synthetic feed of twelve sales, small enough to compute expected results by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import REQUEST_FIELDS, SALE_COLUMNS, text_schema

INVOICES_CSV = """\
invoice_id,customer_id,gender,age,category,quantity,price,payment_method,invoice_date,shopping_mall
I000001,C000001,Female,25,Books,2,10.50,Cash,05-JAN-2021,North Mall
I000002,C000001,Female,25,Shoes,3,600.00,Credit Card,31-DEC-2021,North Mall
I000003,C000002,Male,34,Books,1,15.15,Cash,01-JAN-2022,South Mall
I000004,C000003,Male,39,Toys,5,35.84,Debit Card,15-JUN-2022,North Mall
I000005,C000004,Female,5,Toys,1,0.50,Cash,05-AUG-2022,South Mall
I000006,C000005,Male,100,Shoes,4,1200.34,Credit Card,08-MAR-2023,East Mall
I000007,C000006,Female,52,Books,2,30.30,Cash,28-FEB-2023,South Mall
I000008,C000007,,,Toys,,20.00,Cash,,East Mall
I000009,C000002,Male,34,Shoes,1,300.00,Credit Card,20-NOV-2022,South Mall
I000010,C000008,Other,61,Books,0,5.00,Debit Card,04-JUL-2021,North Mall
I000011,C000009,Female,44,,1,9.99,Cash,02-FEB-2022,North Mall
I000012,C000010,Male,47,Books,1,9.99,,03-FEB-2022,North Mall
"""

_VALID_INSERT = "I000020,C000020,Male,30,1,1,9.99,1,05-AUG-2022,North Mall".split(",")


def make_insert_args(**overrides: str | None) -> tuple:
    """Return the arguments of a valid insert request with ``overrides`` applied."""
    return tuple((dict(zip(SALE_COLUMNS, _VALID_INSERT)) | overrides).values())


def create_requests_df(
    spark: SparkSession, kind: str, *requests: tuple, first_seq: int = 1
) -> DataFrame:
    rows = [(seq, *args) for seq, args in enumerate(requests, first_seq)]
    return spark.createDataFrame(
        rows, f"seq bigint, {text_schema(REQUEST_FIELDS[kind])}"
    )
