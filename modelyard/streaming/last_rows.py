"""Track the latest row per key in Spark's state store, so that a micro-batch looks up only its own keys.

A state function receives all new rows for its key in a single task. To avoid skew from hot keys, each task first
pre-aggregates to the latest row per key, and the full input bypasses the stateful operator.

Keys are hashed into many small groups, each one state store entry. A batch reads and writes at most one entry per key,
and even a very large batch makes at most one Python call per group.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# By default, Spark truncates JSON timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_previous_rows(
    stream_df: DataFrame, keys: Sequence[str], order: str, num_groups: int
) -> DataFrame:
    """Return a stream that emits, for each key in a micro-batch, its latest row by ``order`` from earlier batches.

    ``num_groups`` must not change for the lifetime of the stream's checkpoint.
    """
    key_json, row_json = (
        to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)
        for columns in (keys, stream_df.columns)
    )
    sort_key = (
        unix_micros(order)
        if dict(stream_df.dtypes)[order] == "timestamp"
        else col(order)
    )
    keyed_df = stream_df.withColumn("_key", key_json)
    latest_df = keyed_df.mapInArrow(
        partial(_get_latest_per_key, order=order), keyed_df.schema
    )
    entry_json = to_json(
        struct(
            col("_key").alias("key"), sort_key.alias("place"), row_json.alias("row")
        ),
        LOSSLESS_JSON_OPTIONS,
    )
    entries_df = latest_df.select(
        pmod(xxhash64("_key"), lit(num_groups)).alias("group"),
        entry_json.alias("entry"),
    )
    previous_df = entries_df.groupBy("group").applyInPandasWithState(
        _update_group_state,
        "row string",
        "rows string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return previous_df.select(
        inline(array(from_json("row", stream_df.schema, LOSSLESS_JSON_OPTIONS)))
    )


def _get_latest_per_key(
    batches: Iterator[pa.RecordBatch], order: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.filter(batch[order].is_valid()).sort_by(
            [(order, "descending")]
        )
        yield sorted_batch.take(
            np.unique(
                sorted_batch["_key"].dictionary_encode().indices, return_index=True
            )[1]
        )


def _update_group_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert the latest row per incoming key into the group's state, and yield those keys' previous rows."""
    stored = json.loads(state.get[0]) if state.exists else {}
    updates = {}
    for entry in (
        json.loads(entry_json) for pdf in arrivals for entry_json in pdf["entry"]
    ):
        key, incoming = entry["key"], [entry["place"], entry["row"]]
        updates[key] = max(
            updates.get(key) or stored.get(key, incoming),
            incoming,
            key=lambda candidate: candidate[0],
        )
    state.update((json.dumps(stored | updates),))
    if previous_rows := [stored[key][1] for key in updates if key in stored]:
        yield pd.DataFrame({"row": previous_rows})
