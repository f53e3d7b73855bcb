"""Shared streaming utilities: a file source and a sink that publishes each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import settings
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.scratch import temporary_scratch
from tillbook.sources.snapshots import Draft

LAST_BATCH_KEY = "last micro-batch"

# Jobs must not drop late rows, so state has no watermark and must be kept on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """Output location, checkpoint location and trigger settings for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes the available input and stops.
    Each job needs its own root. ``partitions`` overrides the session's shuffle partition count,
    which is fixed by the first run of a stateful job.
    """

    root: str
    interval: str | None = None
    partitions: int | None = None


def read_inbox(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files recursively from ``path`` as a stream."""
    # By default, Spark would ignore a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def write_once(
    df: DataFrame, path: str, *, unfinished_in: str, partition_by: str | None = None
) -> None:
    """Write ``df`` to ``path`` atomically, unless an earlier attempt already wrote it."""
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        temp_path = f"{unfinished_in}/unfinished-{uuid4().hex}"
        df.write.parquet(temp_path, partitionBy=partition_by)
        fs.rename(temp_path, path)


def publish_batches(
    stream: DataFrame, sink: Sink, stage_batch: Callable[[Draft, DataFrame], None]
) -> StreamingQuery:
    """Start a query that stages each micro-batch in a draft and publishes it.

    The batch ID is published with the tables, which makes writes idempotent. If the job stops
    before Spark commits its checkpoint, the replayed batch is detected and changes nothing.
    """
    spark = stream.sparkSession

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Draft(spark, sink.root)
        last_batch_id = draft.marks.get(LAST_BATCH_KEY, -1)
        if batch_id > last_batch_id:
            with temporary_scratch(spark):
                stage_batch(draft, batch)
            draft.publish({LAST_BATCH_KEY: batch_id})
        elif batch_id == last_batch_id:
            # Stateful operators only commit their state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the saved progress under {sink.root} is behind its tables"
            )

    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    overrides = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    if sink.partitions:
        overrides["spark.sql.shuffle.partitions"] = str(sink.partitions)
    with settings(spark, overrides):
        return writer.start(checkpointLocation=f"{sink.root}/progress")


def track_seen_keys(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return the keys in each batch, with ``aggregates`` over all batches and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines duplicates before the shuffle. A key is new if all its rows share one batch timestamp.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
