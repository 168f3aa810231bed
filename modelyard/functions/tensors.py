"""Run a NumPy kernel over array columns in batches of rows.

Image filters and matrix products run outside the JVM in an Arrow UDF, because Spark's array functions would
interpret them element by element.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelyard.functions.columns import ColumnLike

# Approximate limit on input values per kernel call, which bounds the size of temporary arrays.
MAX_STACK_VALUES = 2**19
# Approximate size limit for Arrow batches sent to and from a Python worker.
MAX_BATCH_BYTES = 2**22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Spark's default suits narrow rows. It allows thousands of images per batch, on every worker at once.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))


def map_tensors(kernel: Callable, return_type: str, *columns: ColumnLike) -> Column:
    """Apply ``kernel`` to batches of rows with the same shape.

    An array column is passed as a matrix with one row per input row. An integer column, such as the image
    width, is passed as a single ``int`` shared by the batch. The kernel returns one result per row: an array, a
    list of variable-length arrays, or a tuple of these for a struct. Rows with a null argument skip the kernel
    and return null.

    Input batches are capped by ``limit_arrow_batch_size``. Results may be much larger than their input, so they are
    yielded in slices whose length adapts to the size of previous results.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        result_indices = np.full(len(arrays[0]), -1)
        offset = 0
        for rows in _group_indices_by_shape(arrays):
            arguments = [
                (
                    to_numpy(array.take(rows))
                    if _is_list(array)
                    else array[rows[0]].as_py()
                )
                for array in arrays
            ]
            results.append(_to_arrow(kernel(*arguments), arrow_type))
            result_indices[rows] = offset + np.arange(len(rows))
            offset += len(rows)
        return pa.concat_arrays(results).take(
            pa.array(result_indices, mask=result_indices < 0)
        )

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        slice_size = 1
        for batch in batches:
            # Spark passes a single column directly instead of wrapping it in a tuple.
            arrays, offset = batch if isinstance(batch, tuple) else (batch,), 0
            while offset < len(arrays[0]):
                result = apply_kernel(
                    *[array.slice(offset, slice_size) for array in arrays]
                )
                offset += len(result)
                slice_size = max(
                    1,
                    min(
                        2 * slice_size,
                        MAX_BATCH_BYTES * len(result) // max(result.nbytes, 1),
                    ),
                )
                yield result
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_slices, spark_type)(*columns)


def to_numpy(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a NumPy vector, or to a matrix if it holds equal-length lists."""
    if not _is_list(array):
        return array.to_numpy(zero_copy_only=False)
    values = array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(array), len(values) // max(len(array), 1))


def rowwise_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so floating-point rounding does not depend on the rest of the batch."""
    return (rows[:, None, :] @ matrix)[:, 0]


def _is_list(array: pa.Array) -> bool:
    return pa.types.is_list(array.type) or pa.types.is_large_list(array.type)


def _group_indices_by_shape(arrays: tuple[pa.Array, ...]) -> Iterator[np.ndarray]:
    """Yield bounded batches of row indices grouped by list lengths and integer values, skipping null arguments."""
    valid_indices = np.flatnonzero(
        np.all([to_numpy(array.is_valid()) for array in arrays], axis=0)
    )
    group_keys = [
        array.value_lengths() if _is_list(array) else array for array in arrays
    ]
    shapes = np.column_stack([to_numpy(key.fill_null(0)) for key in group_keys])[
        valid_indices
    ]
    for shape in np.unique(shapes, axis=0):
        rows = valid_indices[(shapes == shape).all(axis=1)]
        values_per_row = sum(
            int(size) for size, array in zip(shape, arrays) if _is_list(array)
        )
        batch_size = max(1, MAX_STACK_VALUES // max(values_per_row, 1))
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size]


def _to_arrow(result: np.ndarray | list | tuple, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        parts = result if isinstance(result, tuple) else result.T
        children = [
            _to_arrow(part, field.type)
            for part, field in zip(parts, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    if pa.types.is_list(arrow_type):
        if isinstance(result, np.ndarray):
            lengths = np.full(len(result), result[0].size)
            values = result.reshape(-1)
        else:
            lengths = [len(row) for row in result]
            values = np.concatenate(result)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, _to_arrow(values, arrow_type.value_type), type=arrow_type
        )
    return pa.array(np.ascontiguousarray(result, dtype=arrow_type.to_pandas_dtype()))
