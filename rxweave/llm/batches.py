"""Helpers for running NumPy kernels over a column in bounded chunks and broadcasting models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.functions.columns import get_unique_column_name
from rxweave.functions.hashing import uniform
from rxweave.session import apply_default_settings

# Takes a column's values and returns one sequence of the same length per output column.
Kernel = Callable[[pa.Array], Sequence]

# Maximum bytes of text per kernel call. A larger document gets its own chunk.
CHUNK_BYTES = 1 << 20

# Lower bound on a row's estimated size, which caps the rows per chunk when texts are short.
_MIN_ROW_BYTES = 1024

# Both the executor and the worker hold several batches off-heap, 64 MB each by default.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``max_bytes`` of text or a single row."""
    offsets = lengths_to_offsets(
        np.maximum(_estimate_row_bytes(values), _MIN_ROW_BYTES)
    )
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    column: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``column`` (``text`` by default).

    Only the input column is sent to Python workers, and no shuffle is needed.
    """
    apply_default_settings(df.sparkSession, _BATCH_SETTINGS)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(values, chunk_bytes):
                results = zip(kernel(values[chunk]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so Catalyst does not rerun the kernel for each filter on an output.
    kernel_udf = F.arrow_udf(apply_kernel, output_schema).asNondeterministic()
    result_col = get_unique_column_name(df, "result")
    input_col = F.col("text").cast("string") if column is None else column
    result_df = df.withColumn(result_col, kernel_udf(input_col))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, unless the session configures its own batch size."""
    apply_default_settings(df.sparkSession, _BATCH_SETTINGS)
    return df.mapInArrow(func, schema)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a condition on a text operator's outputs, leaving columns unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return operator(wrapped).where(condition).select("row.*")


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, selected and ordered by a hash of ``key``.

    About twice that many rows are sampled before the shuffle, so the shuffle size does not grow
    with the table.
    """
    sample_hash = uniform(key)
    candidates = df.where(sample_hash * df.count() < 2 * limit).distinct()
    return candidates.orderBy(sample_hash, *df.columns).limit(limit)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a view of ``data`` as an Arrow binary array, split at the given byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string, numeric list, or struct of such fields."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_row_bytes, values.flatten()))
    if pa.types.is_nested(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object.

    A plain broadcast would send only the class name.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
