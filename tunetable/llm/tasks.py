"""Helpers for running NumPy code in Spark tasks: size-bounded chunking, package shipping and shared storage access."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tunetable.session import RUNTIME_SETTINGS, configure, session_settings
from tunetable.sources.scratch import materialize, ship_package

Batches = Iterable[pa.RecordBatch]

# Small enough that a chunk's per-word arrays fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 20

# Per-row overhead added to the payload size, so that chunks of very short rows are also bounded.
_ROW_BYTES = 256

_SETTINGS = RUNTIME_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Without this, Spark retains shuffle files until garbage collection happens to run.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# malloc_trim is only available in glibc.
_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship this package to the executors and configure the session for small Arrow batches."""
    ship_package(spark)
    return configure(spark, _SETTINGS)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy otherwise retain it in separate pools that they cannot share."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(ctypes.c_size_t(0))


def _run_and_release(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    yield from function(batches)
    release_memory()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, then release memory because Python workers are reused."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release, function), schema)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its upstream shuffle files, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def _iter_key_ranges(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[int, int]]:
    key_changed = np.zeros(max(len(batch) - 1, 0), bool)
    for key in keys:
        values = batch[key].to_numpy()
        key_changed |= values[1:] != values[:-1]
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)])


def chunks(
    batches: Batches,
    payload_column: str = "text",
    max_bytes: int = TEXT_CHUNK_BYTES,
    keys: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks that preserve row order and are independent of the input batch boundaries.

    A chunk ends after the row that brings its `payload_column` size to `max_bytes`, or when any of the integer columns
    in `keys` changes.
    """
    buffer, buffer_bytes, buffer_key = [], 0, None
    for batch in batches:
        sizes = pc.binary_length(batch[payload_column]).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes.astype(np.int64) + _ROW_BYTES)])
        for start, stop in _iter_key_ranges(batch, keys):
            while start < stop:
                key = [batch[name][start].as_py() for name in keys]
                if buffer and (key != buffer_key or buffer_bytes >= max_bytes):
                    yield pa.concat_batches(buffer)
                    buffer, buffer_bytes = [], 0
                end = min(
                    stop,
                    int(
                        np.searchsorted(
                            offsets, offsets[start] + max_bytes - buffer_bytes
                        )
                    ),
                )
                buffer.append(batch.slice(start, end - start))
                buffer_bytes, buffer_key, start = (
                    buffer_bytes + offsets[end] - offsets[start],
                    key,
                    end,
                )
    if buffer:
        yield pa.concat_batches(buffer)


def chunk_texts(
    texts: pa.Array, max_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split an array of texts by size using `chunks`."""
    return (
        chunk["text"]
        for chunk in chunks([pa.record_batch({"text": texts})], "text", max_bytes)
    )


def to_binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, with the given sizes, into an Arrow binary array with one row per slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes) * values.itemsize]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `HadoopFileSystem.qualified` to a PyArrow file system and path for use in a task."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
