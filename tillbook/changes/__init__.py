"""Bulk processing of inserts, updates and deletes, equivalent to sequential execution."""
