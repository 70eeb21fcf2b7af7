"""Helpers for running NumPy kernels over a column in Arrow batches of a few megabytes."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode_outer
from pyspark.sql.types import DataType

from reeltide.functions.columns import top_level
from reeltide.runtime.shipping import ship_library

Kernel = Callable[[pa.Array], pa.Array]

# Kernels use tens of bytes of memory per input byte or element.
SLICE_SIZE = 1 << 20
# Spark keeps several off-heap copies of each batch sent to Python, which takes hundreds of MB at the default size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each value in a string, binary or list array, followed by the final end offset."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements. A single value is never split, even if oversized.

    Struct arrays are sized by their first field.
    """
    sizing_array = values.field(0) if pa.types.is_struct(values.type) else values
    starts = np.flatnonzero(np.diff(get_offsets(sizing_array)[:-1] // size, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and set a small Arrow batch size, unless the session already sets one."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_arrow_kernel(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: DataType | str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel to ``values``, which must not contain nulls. ``kernel_factory`` creates one kernel per task."""
    configure_python_workers(SparkSession.active())

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_slices(batch, size))
        kernel = batch = None
        release_memory()

    return arrow_udf(run_kernel, return_type)(values)


def with_struct_fields(
    df: DataFrame, result: Column, extract_fields: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``extract_fields`` derives from an expensive ``result``, replacing any with the same names.

    The result is wrapped in a generator expression, so it is evaluated once even when a downstream filter reads it.
    """
    temp_col = "_" * max(map(len, df.columns)) + "result"
    new_cols = extract_fields(col(temp_col))
    passthrough_cols = [
        top_level(name) for name in df.columns if name.lower() not in new_cols
    ]
    result_df = df.withColumn(temp_col, explode_outer(array(result)))
    return result_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )
