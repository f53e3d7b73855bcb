"""Helpers for reading corpus tables and joining narrow results back to their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import estimated_bytes, null_safe_join, skew_aware_join
from tillbook.distributed.membership import drop_matching, keep_matching
from tillbook.llm.batches import valid_utf8_text
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import table_path

# Rows are keyed by both ID and text hash, so null and duplicate IDs are handled safely.
ROW_KEY = ("doc_id", "text_hash")

_MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 16 * 2**20


class NarrowTable:
    """A materialized table with a few numeric columns, for joining to much larger tables.

    The row count is checked because compressed size alone doesn't bound in-memory size. The table
    is broadcast if it is within the limits above, unless the session disables broadcast joins.
    Otherwise, it uses shuffle joins with hot keys salted.
    """

    def __init__(self, rows: DataFrame, label: str) -> None:
        self.rows = materialize(rows, label)
        self._is_small = (
            rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
            and estimated_bytes(self.rows) <= _MAX_BROADCAST_BYTES
            and self.rows.count() <= _MAX_BROADCAST_ROWS
        )

    def join_to(
        self, rows: DataFrame, on: str, how: str = "left", names: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``rows`` to this table, first renaming the table's columns to ``names`` if given."""
        lookup_df = self.rows.toDF(*names) if names else self.rows
        if self._is_small:
            return rows.join(F.broadcast(lookup_df), on, how)
        return skew_aware_join(rows, lookup_df, on, how)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` with a null-safe semi join on all of this table's columns."""
        if self._is_small:
            return null_safe_join(
                rows, F.broadcast(self.rows), self.rows.columns, "left_semi"
            )
        return keep_matching(rows, self.rows)

    def not_matching(self, rows: DataFrame) -> DataFrame:
        if self._is_small:
            return null_safe_join(
                rows, F.broadcast(self.rows), self.rows.columns, "left_anti"
            )
        return drop_matching(rows, self.rows)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key_columns(), F.struct("*").alias("row"))


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``keys_df``, preserving all columns."""
    return (
        materialize_row_keys(keys_df).not_matching(pack_documents(docs)).select("row.*")
    )


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``keys_df``, preserving all columns."""
    return materialize_row_keys(keys_df).matching(pack_documents(docs)).select("row.*")


def with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each row's ``ROW_KEY`` with its document's ``text``, shuffling only matched texts."""
    join_keys = list(ROW_KEY)
    texts = (
        materialize_row_keys(rows)
        .matching(docs.select(*row_key_columns(), valid_utf8_text()))
        .dropDuplicates(join_keys)
    )
    return rows.join(texts, join_keys).drop(*join_keys)


def materialize_row_keys(df: DataFrame) -> NarrowTable:
    return NarrowTable(df.select(*ROW_KEY), "row-keys")
