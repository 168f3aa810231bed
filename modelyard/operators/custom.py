"""Vectorized user-defined row transformations and group aggregations.

User functions receive Arrow-backed pandas DataFrames, so nullable 64-bit integers keep their precision.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from modelyard.operators.joins import join_lookup
from modelyard.runtime import materialize

GROUP = "group"

# Reduces many groups per call. Input and output are indexed by ascending group ID (the ``GROUP`` index).
type Reducer = Callable[[pd.DataFrame], pd.DataFrame]


class Aggregate(NamedTuple):
    """A user-defined aggregation, split into phases so that no task holds an entire group in memory.

    ``summarise`` partially aggregates a subset of a group into one or a few rows of ``summary_schema``, and ``merge``
    combines partial aggregates. ``finish`` converts the merged aggregate to one row of ``result_schema``; if omitted,
    the merged aggregate is the result.
    """

    summarise: Reducer
    merge: Reducer
    summary_schema: str
    finish: Reducer | None = None
    result_schema: str | None = None


class RowRule(NamedTuple):
    """The arguments of ``apply_row_rule``."""

    name: str
    rule: Callable[[pd.DataFrame], pd.Series]
    columns: Sequence[str]
    return_type: str


class GroupRule(NamedTuple):
    """An ``aggregate`` over ``columns`` grouped by ``keys``, with output field ``name``."""

    name: str
    keys: Sequence[str]
    columns: Sequence[str]
    aggregate: Aggregate


def apply_row_rule(
    df: DataFrame,
    name: str,
    rule: Callable[[pd.DataFrame], pd.Series],
    columns: Sequence[str],
    return_type: str,
) -> DataFrame:
    """Add a column computed by ``rule``, which receives a batch of ``columns`` and returns one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_rule(batch: pa.Array) -> pa.Array:
        return _to_arrow(
            rule(_to_pandas(pa.Table.from_struct_array(batch))), arrow_type
        )

    return df.withColumn(name, arrow_udf(apply_rule, return_type)(struct(*columns)))


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Return the ``keys`` and aggregate result of each group. Keys must have primitive types; null is a valid key.

    Map-side partial aggregation means a hot key shuffles only one partial aggregate per task. Rows are sorted by key
    before and after the shuffle, so each call can process a batch of groups and a task holds only one batch at a time.
    """
    keys, key_fields = list(keys), df.select(*keys).schema.toNullable()
    summary_schema, result_schema = (
        StructType([*key_fields, *StructType.fromDDL(ddl)])
        for ddl in (
            aggregate.summary_schema,
            aggregate.result_schema or aggregate.summary_schema,
        )
    )
    summarise, merge = (
        _make_batch_reducer(step, keys, summary_schema)
        for step in (aggregate.summarise, aggregate.merge)
    )
    finish = _make_batch_reducer(
        aggregate.finish or (lambda pdf: pdf), keys, result_schema
    )

    def aggregate_partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_across_batches(map(summarise, batches), keys, merge)

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(finish, _merge_across_batches(batches, keys, merge))

    partial_df = df.sortWithinPartitions(*keys).mapInArrow(
        aggregate_partial, summary_schema
    )
    return (
        partial_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(aggregate_final, result_schema)
    )


def make_per_group_reducer(reduce_group: Callable[[pd.DataFrame], dict]) -> Reducer:
    """Build a ``Reducer`` from a function that maps one group to one record. Simple, but costs one call per group."""

    def reduce_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        records = {
            group_id: reduce_group(group)
            for group_id, group in pdf.groupby(level=GROUP)
        }
        return pd.DataFrame(list(records.values()), index=list(records), dtype=object)

    return reduce_groups


def attach_group_rule(df: DataFrame, rule: GroupRule) -> DataFrame:
    """Compute a user-defined aggregate and join the result back to every row of its group."""
    agg_df = aggregate_groups(
        df.select(*dict.fromkeys([*rule.keys, *rule.columns])),
        rule.keys,
        rule.aggregate,
    )
    return join_lookup(df, materialize(agg_df.select(*rule.keys, rule.name)), rule.keys)


def _make_batch_reducer(
    reducer: Reducer, keys: list[str], schema: StructType
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Adapt a reducer to sorted Arrow batches. Output keys are looked up by group ID to avoid a pandas round trip."""
    arrow_schema = to_arrow_schema(schema)

    def reduce_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_start = _is_group_start(batch, keys)
        reduced_pdf = reducer(
            _to_pandas(batch).set_axis(pd.Index(is_start.cumsum() - 1, name=GROUP))
        )
        reduced_pdf = reduced_pdf.sort_index(kind="stable")
        group_keys = (
            batch.select(keys)
            .filter(is_start)
            .take(reduced_pdf.index.to_numpy(np.int64))
        )
        values = [
            _to_arrow(reduced_pdf[field.name], field.type)
            for field in list(arrow_schema)[len(keys) :]
        ]
        return pa.record_batch([*group_keys.columns, *values], schema=arrow_schema)

    return reduce_batch


def _merge_across_batches(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    merge: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial aggregates, carrying over each batch's last group as it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        merged = merge(pa.concat_batches([*pending, batch]))
        last_group_start = np.flatnonzero(_is_group_start(merged, keys)).max(initial=0)
        pending = [merged[last_group_start:].cast(batch.schema)]
        yield from filter(len, [merged[:last_group_start]])
    yield from filter(len, pending)


def _is_group_start(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Flag the first row of each group in a sorted batch. As in Spark grouping, nulls compare equal, as do NaNs."""
    is_start = np.arange(len(batch)) == 0
    for column in batch.select(keys).columns:
        is_null = np.asarray(column.is_null())
        is_nan = np.asarray(pc.not_equal(column, column).fill_null(False))
        key_changed = np.asarray(
            pc.not_equal(column[1:], column[:-1]).fill_null(False)
        ) & ~(is_nan[1:] & is_nan[:-1])
        is_start[1:] |= key_changed | (is_null[1:] != is_null[:-1])
    return is_start


def _to_pandas(batch: pa.RecordBatch | pa.Table) -> pd.DataFrame:
    return batch.to_pandas(types_mapper=pd.ArrowDtype)


def _to_arrow(values: pd.Series | pd.DataFrame, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pd.DataFrame):
        children = [_to_arrow(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    return (
        pa.chunked_array(pa.array(values, arrow_type, from_pandas=True))
        .combine_chunks()
        .cast(arrow_type)
    )
