"""Helpers for applying NumPy code to a DataFrame's text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.words import offsets

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
SPARSE_SCHEMA = "slot bigint, value double"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since Parquet allows it but Python doesn't."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``size`` text bytes plus one row."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
            :-1
        ]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    kernel: Kernel,
    kernel_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the text column and return ``passthrough_cols`` followed by its output.

    The kernel takes an array of texts and returns one array per column of ``kernel_schema``. Both
    the JVM and Python buffer each Arrow batch, so the session's batch size limit is set to 8 MiB
    if it isn't already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, "8m")
    input_df = docs.select(*passthrough_cols, valid_utf8_text())
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(kernel_schema).fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, chunk_bytes):
            *passthrough_arrays, texts = chunk.columns
            yield pa.record_batch(
                [*passthrough_arrays, *kernel(texts)], schema=arrow_schema
            )

    return input_df.mapInArrow(apply_kernel, schema)


def sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Convert a vector's non-zero entries to a record batch with ``SPARSE_SCHEMA``."""
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"slot": indices, "value": vector[indices].astype(np.float64)}
    )


def sum_sparse(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``SPARSE_SCHEMA`` rows on the cluster and collect a dense vector of length ``size``."""
    sums = entries.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size)
    totals[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return totals


def count_slots(
    docs: DataFrame, get_slots: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count how often ``get_slots`` returns each of the ``size`` slot indices across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in chunk_batches(batches):
            np.add.at(counts, get_slots(chunk["text"]), 1)
        yield sparse_batch(counts)

    return sum_sparse(
        docs.select(valid_utf8_text()).mapInArrow(count_partition, SPARSE_SCHEMA), size
    )


def list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element i is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)
