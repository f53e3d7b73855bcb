"""Retail sales on Spark: import invoices, maintain a star schema and generate reports."""

from tillbook.schema import CATEGORY, PAYMENT, Requests, Star

__all__ = ["CATEGORY", "PAYMENT", "Requests", "Star"]
