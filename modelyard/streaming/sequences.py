"""Sequence operators for streams.

Each micro-batch is unioned with the previous row for each of its keys and passed to the batch operators, which split
hot keys. For pairs, the previous rows are raw input and come from Spark's state store. A smoothed value is known only
after the batch completes, so it is stored in a state table alongside the results, as is high-cardinality pair state.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import OrderedGroups
from modelyard.operators.sequences import consecutive_pairs, ewma
from modelyard.runtime import materialize, small_table, stash
from modelyard.streaming.files import StreamFolder
from modelyard.streaming.last_rows import get_previous_rows

FROM_STATE_COLUMN = "_from_state"

logger = logging.getLogger(__name__)


def stream_pairs(
    stream_df: DataFrame,
    keys: Sequence[str],
    order: str,
    transform: Callable[[DataFrame], DataFrame],
    folder: StreamFolder,
    repeats: bool = False,
    many_keys: bool = False,
) -> DataFrame:
    """Write ``transform(pairs)`` for the ``consecutive_pairs`` of a stream, and return the sink's contents.

    Each key's rows must first arrive in ``order``. With ``repeats``, duplicates may follow at any time and are dropped.
    Late rows are indistinguishable from duplicates, so each batch logs how many rows it dropped.

    The state store adds Python overhead per key and uses executor heap by default. If key cardinality grows with the
    data, set ``many_keys`` to keep the state in a bucketed table, where a batch reads only the buckets it touches.
    This setting must not change for the lifetime of ``folder``.
    """
    batch_log = folder.batch_log(stream_df.schema, keys, order)

    def compute_results(combined_df: DataFrame) -> DataFrame:
        df = _deduplicate_rows(combined_df, keys, order) if repeats else combined_df
        return transform(consecutive_pairs(df.drop(FROM_STATE_COLUMN), keys, [order]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.publish_results(batch_id, compute_results(materialize(batch_df)))

    def process_batch_with_state_table(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = stash(
            _union_with_state(batch_df, batch_log.state_of(batch_df, batch_id))
        )
        batch_log.publish(
            batch_id,
            batch_log.last_rows(combined_df.filter(col(order).isNotNull())),
            compute_results(combined_df),
        )

    if many_keys:
        folder.run(stream_df.writeStream.foreachBatch(process_batch_with_state_table))
    else:
        state_df = get_previous_rows(stream_df, keys, order, folder.state_groups())
        folder.run(
            _union_with_state(stream_df, state_df).writeStream.foreachBatch(
                process_batch
            )
        )
    empty_df = small_table(folder.spark, [], stream_df.schema.toDDL())
    return batch_log.results(
        transform(
            empty_df.withColumn("previous", struct(*empty_df.drop(*keys).columns))
        ).schema
    )


def stream_ewma(
    stream_df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    event_time_col: str,
    value_col: str,
    output_col: str,
    folder: StreamFolder,
    decay: float = 0.5,
) -> DataFrame:
    """Write each row with its key's exponentially smoothed ``value_col``, and return the sink's contents.

    Rows must arrive in ``arrival_col`` order. A row whose ``event_time_col`` is not later than that of every earlier
    row for its key is dropped as stale.
    """
    batch_log = folder.batch_log(stream_df.schema, keys, arrival_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = materialize(
            _union_with_state(batch_df, batch_log.state_of(batch_df, batch_id))
        )
        with_max_time_df = (
            OrderedGroups.of(combined_df, [arrival_col], keys)
            .max_before("_newest", event_time_col)
            .rows()
        )
        in_order_df = materialize(
            with_max_time_df.filter(
                col("_newest").isNull() | (col(event_time_col) > col("_newest"))
            ).drop("_newest")
        )
        smoothed_df = materialize(
            ewma(in_order_df, keys, [arrival_col], value_col, output_col, decay)
        )
        # The EWMA is seeded with its first value, so storing the smoothed value lets the next batch resume the series.
        state_updates_df = batch_log.last_rows(
            smoothed_df.withColumn(value_col, col(output_col))
        )
        batch_log.publish(
            batch_id,
            state_updates_df,
            smoothed_df.filter(~col(FROM_STATE_COLUMN)).drop(FROM_STATE_COLUMN),
        )

    folder.run(stream_df.writeStream.foreachBatch(process_batch))
    return batch_log.results(StructType([*stream_df.schema]).add(output_col, "double"))


def _union_with_state(incoming_df: DataFrame, state_df: DataFrame) -> DataFrame:
    return incoming_df.withColumn(FROM_STATE_COLUMN, lit(False)).unionByName(
        state_df.withColumn(FROM_STATE_COLUMN, lit(True))
    )


def _deduplicate_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return each key's state row and the deduplicated incoming rows that follow it in ``order``."""
    state_df = df.filter(FROM_STATE_COLUMN)
    incoming_df = df.filter(~col(FROM_STATE_COLUMN)).dropDuplicates([*keys, order])
    joined_df = materialize(
        join_lookup(
            incoming_df, state_df.select(*keys, col(order).alias("_known")), keys
        )
    )
    is_new = col("_known").isNull() | (col(order) > col("_known"))
    if num_dropped := joined_df.filter(~is_new).count():
        logger.warning(
            "Passed over %d rows that repeat earlier ones or came after their successor.",
            num_dropped,
        )
    return joined_df.filter(is_new).drop("_known").union(state_df)
