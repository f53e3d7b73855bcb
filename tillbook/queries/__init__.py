"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new directory under the session's checkpoint directory. Constants
ending in ``_SQL`` hold the equivalent DuckDB SQL for the adjacent query, and the tests compare
the two results.
"""
