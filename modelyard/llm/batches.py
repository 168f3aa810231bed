"""Helpers for running kernels on size-bounded Arrow batches inside Spark tasks."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.columns import ColumnLike, as_column

# Maximum input size per kernel call, unless a single row is larger.
MAX_SLICE_BYTES = 2**22

type BatchKernel = Callable[[pa.RecordBatch], Iterable[Sequence]]


def sanitise_text(column: ColumnLike) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def map_column(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply a kernel to slices of a column as an Arrow UDF. The kernel must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _split_by_size(batch))
        _release_arrow_memory()

    # Mark the UDF as nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def map_batches(df: DataFrame, kernel: BatchKernel, schema: str) -> DataFrame:
    """Apply a kernel to record batches. The kernel yields zero or more results, each a sequence of columns."""
    return _map_in_arrow(
        df,
        kernel,
        schema,
        lambda batches: (chunk for batch in batches for chunk in _split_by_size(batch)),
    )


def map_complete_groups(
    df: DataFrame, key: str, kernel: BatchKernel, schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """Like ``map_batches``, but batches contain only complete groups of the bigint ``key``, sorted by key and ``order``.

    The caller must ensure that every group is bounded in size.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order)
    return _map_in_arrow(
        sorted_df, kernel, schema, lambda batches: _rebatch_by_group(batches, key)
    )


def map_groups(
    df: DataFrame, key: str, kernel: BatchKernel, schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """Like ``map_complete_groups``, but calls the kernel once per group.

    Unlike ``applyInArrow``, it transfers multiple small groups in a single batch.
    """

    def apply_per_group(batch: pa.RecordBatch) -> Iterator[Sequence]:
        group_starts = np.unique(batch[key].to_numpy(), return_index=True)[1].tolist()
        results = [
            result
            for start, end in pairwise([*group_starts, len(batch)])
            for result in kernel(batch[start:end])
        ]
        if results:
            yield [np.concatenate(column_chunks) for column_chunks in zip(*results)]

    return map_complete_groups(df, key, apply_per_group, schema, order)


def cache_per_worker[Made](
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Broadcast ``factory`` and call it once per Python worker, so its tables and caches are reused across tasks."""
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Made:
        cache = broadcast_cache.value
        if "made" not in cache:
            cache["made"] = pickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    binary_array = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _map_in_arrow(
    df: DataFrame, kernel: BatchKernel, schema: str, rebatch: Callable
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if len(batch)):
            for columns in kernel(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_arrow_memory()

    return df.mapInArrow(apply, schema)


def _release_arrow_memory() -> None:
    """Release freed memory retained by Arrow, since idle workers still count against the executor's memory limit."""
    pa.default_memory_pool().release_unused()


def _split_by_size[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    if len(rows) > 1 and rows.nbytes > MAX_SLICE_BYTES:
        yield from _split_by_size(rows[: len(rows) // 2])
        yield from _split_by_size(rows[len(rows) // 2 :])
    else:
        yield rows


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries by buffering each batch's last group until it is complete."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
