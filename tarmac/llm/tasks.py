"""Run this package's NumPy code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Hashable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.ragged import balanced_slices
from tarmac.shipping import ship_library

BATCH_BYTES = 4 * 2**20

Built = TypeVar("Built")

_ROW_BYTES = 64
_worker_cache: dict[Hashable, Any] = {}


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 and convert null to an empty string, so Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of about ``batch_bytes`` each, without splitting any text."""
    yield from balanced_slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, batch_bytes
    )
    # Release unused memory: workers are reused across tasks and would otherwise stay at peak usage.
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def get_or_build_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)`` from a single-entry worker cache that persists across tasks."""
    if (factory, args) not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[factory, args] = factory(*args)
    return _worker_cache[factory, args]


def _clear_worker_cache() -> None:
    _worker_cache.clear()


def map_text_batches(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of the ``text`` column and ``extra_cols``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _clear_worker_cache()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], batch_bytes):
                yield func(*(column[row_slice] for column in columns))

    ship_library(spark)
    # Mark the expensive UDF nondeterministic, or Spark may run it in both a filter and a projection.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(sanitize_utf8("text"), *extra_cols)
    )
