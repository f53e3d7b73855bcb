"""A hash-bucketed index of the fact table's invoice IDs, so batches read only the buckets they need.

The bucket count grows with the fact table while bucket size stays bounded. The IDs are always on
the streamed side of the join with a batch, so no task has to hold its partition in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import get_max_task_rows
from tillbook.sources.filesystem import FileSystem
from tillbook.streaming.runtime import write_once

# An ID is much narrower than a sales row, so a bucket holds this multiple of the task row limit.
_BUCKET_TASKS = 5
_SCHEMA = "invoice_id string, n_buckets int, bucket int"


def get_or_create_id_index(sales: DataFrame, root: str) -> DataFrame:
    """Return the ID index under ``root``, building it if missing. Restarts skip the fact scan."""
    spark = sales.sparkSession
    index_path = f"{root}/stored-ids"
    if not FileSystem(spark, root).exists(index_path):
        n_buckets = sales.count() // (_BUCKET_TASKS * get_max_task_rows(spark)) + 1
        bucketed_df = (
            sales.select("invoice_id", _bucket_column(n_buckets))
            .repartitionById(n_buckets, F.col("bucket"))
            .withColumn("n_buckets", F.lit(n_buckets))
        )
        write_once(bucketed_df, index_path, unfinished_in=root, partition_by="bucket")
    return spark.read.schema(_SCHEMA).parquet(index_path)


def prune_to_request_buckets(id_index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the indexed IDs in the buckets that the requests' ``invoice_id`` values hash to."""
    first_row = id_index.select("n_buckets").first()
    buckets = (
        requests.select(_bucket_column(first_row.n_buckets)).distinct().collect()
        if first_row
        else []
    )
    return id_index.filter(
        F.col("bucket").isin([row.bucket for row in buckets])
    ).select("invoice_id")


def _bucket_column(n_buckets: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(invoice_id), {n_buckets})) AS bucket")
