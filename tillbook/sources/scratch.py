"""Intermediate tables stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark)}/tillbook-{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. An application's paths share a folder for bulk cleanup."""
    return f"{_temporary_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside this block when it exits.

    Intended for jobs that publish their results. DataFrames created inside the block must not be
    used afterwards.
    """
    app_folder = _get_application_folder(spark)
    with FileSystem(spark, app_folder).temporary_folder(app_folder) as temp_folder:
        token = _temporary_folder.set(temp_folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of it.

    This truncates the lineage as ``checkpoint`` does. Unlike a checkpoint, the copy supports
    column pruning and gives the planner an accurate size for broadcast join decisions.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
