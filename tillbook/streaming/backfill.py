"""Backfill a streaming job from stored tables to build its state before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import estimated_bytes
from tillbook.session import run_concurrently, get_shuffle_partitions
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.snapshots import Snapshot
from tillbook.streaming.runtime import LAST_BATCH_KEY, Sink, read_inbox

# Each state partition adds overhead to every batch, so scale the partition count with input size.
_PARTITION_BYTES = 32 * 2**20


def backfill(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    root: str,
    *,
    deliveries: int = 3,
    in_order_of: str | None = None,
) -> Snapshot:
    """Run ``start_query(*streams, sink)`` over all rows of the tables, publishing under ``root``.

    Each table is split into ``deliveries`` chunks, which are moved one at a time into its input
    directory, ``<root>/inbox/<table index>``. The job runs to completion after each delivery, so
    later runs resume from the checkpoint. Rows are distributed evenly unless ``in_order_of`` names
    a column to range-partition by. Call again with the same arguments to resume an interrupted
    backfill.
    """
    spark = tables[0].sparkSession
    fs = FileSystem(spark, root)
    partitions_by_size = sum(map(estimated_bytes, tables)) // _PARTITION_BYTES
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    sink = Sink(root, partitions=min(target_partitions, get_shuffle_partitions(spark)))

    def prepare_stream(table_index: int, df: DataFrame) -> DataFrame:
        if not fs.exists(f"{root}/waiting/{table_index}"):
            temp_path = f"{root}/waiting/{table_index}-{uuid4().hex}"
            assigned_df = df.withColumn(
                "delivery", _delivery_index(df, deliveries, in_order_of)
            )
            assigned_df.write.partitionBy("delivery").parquet(temp_path)
            fs.rename(temp_path, f"{root}/waiting/{table_index}")
        fs.make_folder(f"{root}/inbox/{table_index}")
        return read_inbox(spark, f"{root}/inbox/{table_index}", df.schema.toDDL())

    streams = run_concurrently(
        spark, [partial(prepare_stream, *args) for args in enumerate(tables)]
    )
    for delivery in range(deliveries):
        for table_index in range(len(tables)):
            pending_path = f"{root}/waiting/{table_index}/delivery={delivery}"
            if fs.exists(pending_path):
                fs.rename(pending_path, f"{root}/inbox/{table_index}/{delivery}")
        start_query(*streams, sink).awaitTermination()

    if LAST_BATCH_KEY not in Snapshot(spark, root).marks:
        # Empty input triggers no batch. Write an empty file so the job still creates its tables.
        tables[0].write.parquet(f"{root}/inbox/0/empty")
        start_query(*streams, sink).awaitTermination()
    return Snapshot(spark, root)


def _delivery_index(df: DataFrame, deliveries: int, in_order_of: str | None) -> Column:
    if in_order_of is None:
        return F.monotonically_increasing_id() % deliveries
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        df.approxQuantile(in_order_of, probabilities, 0.01) if probabilities else []
    )
    return sum(
        ((F.col(in_order_of) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
