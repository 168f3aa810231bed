"""Detect skewed groups that are too large for one task, and compute range boundaries for splitting them.

The bounded sample used here affects only partitioning, never results.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from modelyard.runtime import shuffle_partition_count

SLICE = "_slice"
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 25


@dataclass(frozen=True)
class SkewProfile:
    """The distribution of a table's rows across groups. A hot group has more rows than the per-task average.

    ``place`` is the sort key, a struct of a row's group hash and order columns. ``cuts`` are the slice boundaries:
    sort keys sampled from the hot groups, in ascending order, serialized as JSON.
    """

    row_count: int
    hot_groups: int
    is_hot: Column
    place: Column
    cuts: list[str]

    def with_slices(self, df: DataFrame, boundary_col: str | None = None) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before the row, and optionally a flag for boundary rows.

        The boundaries are literals, so slice assignment is deterministic across task retries. The binary search uses
        one projection per step, which Spark compiles into the surrounding stage.
        """
        key_type = df.select(self.place).dtypes[0][1]
        slice_id = col(SLICE)
        sliced_df = df.withColumns(
            {"_place": self.place.cast(key_type), SLICE: lit(0), "_is_cut": lit(False)}
        )
        for stride in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            pivots = from_json(
                lit(f"[{','.join(self.cuts[stride - 1 :: 2 * stride])}]"),
                f"array<{key_type}>",
            )
            updates = {
                SLICE: 2 * slice_id
                + when(get(pivots, slice_id) <= col("_place"), 1).otherwise(0)
            }
            if boundary_col:
                updates["_is_cut"] = col("_is_cut") | get(pivots, slice_id).eqNullSafe(
                    col("_place")
                )
            sliced_df = sliced_df.withColumns(updates)
        return (
            sliced_df.withColumnRenamed("_is_cut", boundary_col)
            if boundary_col
            else sliced_df
        ).drop("_place", "_is_cut")


def measure_skew(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> SkewProfile:
    """Find hot groups by ``keys`` and evenly spaced boundaries by ``order``. Without keys, the table is one hot group."""
    group_hash = xxhash64(*keys) if keys else lit(0)
    sort_key = struct(
        group_hash.alias("group"),
        *[col(name).alias(f"order_{i}") for i, name in enumerate(order)],
    )
    sort_keys_df = df.select(sort_key.alias("place"))
    row_count = sort_keys_df.count()
    bounds = _compute_range_bounds(
        sort_keys_df,
        row_count,
        SLICES_PER_TASK * shuffle_partition_count(df.sparkSession, row_count),
    )

    bounds_per_group = Counter(row.group for row in bounds)
    hot = (
        {key for key, count in bounds_per_group.items() if count > SLICES_PER_TASK}
        if keys
        else {0}
    )
    return SkewProfile(
        row_count,
        len(hot),
        group_hash.isin(sorted(hot)),
        sort_key,
        [row.json for row in bounds if row.group in hot],
    )


def _compute_range_bounds(
    sort_keys_df: DataFrame, row_count: int, num_slices: int
) -> list[Row]:
    """Return approximately ``num_slices`` evenly spaced sort keys from a sorted sample."""
    sample_size = min(row_count, num_slices * SAMPLES_PER_SLICE)
    if sample_size == 0:
        return []
    stride = max(1, sample_size // num_slices)
    sample = (
        sort_keys_df.sample(sample_size / row_count, seed=0)
        .orderBy("place")
        .limit(2 * sample_size)
    )
    return sample.select("place.group", to_json("place").alias("json")).collect()[
        stride - 1 :: stride
    ]
