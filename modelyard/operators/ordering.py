"""Skew-aware window functions that stay parallel when one group holds much or all of the table.

A standard window sends each group to a single task. Here only non-skewed groups do that. Hot groups are range
partitioned into slices by their sort order; the window runs within each slice, and one summary row per slice
carries state across slice boundaries. The results are exact.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from modelyard.functions.columns import ColumnLike, as_column, typed_literal, quoted
from modelyard.functions.numbers import integer_divide
from modelyard.operators.joins import left_join
from modelyard.operators.skew import SLICE, measure_skew
from modelyard.runtime import stash, shuffle_partition_count

# Exceeds the maximum number of rows Spark allows in one window partition.
WHOLE = 2**31


@dataclass(frozen=True)
class OrderedGroups:
    """Builder that adds window columns to a table partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a group. Every method reads columns of the original table and accepts extra
    partition keys as ``within``; all subgroups of non-skewed groups share one shuffle. The input is
    scanned more than once, so materialize it first if it is expensive to compute.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int
    ordinary: DataFrame | None
    hot: DataFrame | None
    hot_input: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = (),
        stash_hot: bool = False,
    ) -> OrderedGroups:
        """Split ``df`` into non-skewed and hot groups. Without keys, the whole table is one ordered group.

        Each added column rescans the hot rows. When adding many columns, set ``stash_hot`` to avoid filtering
        the full table each time.
        """
        skew = measure_skew(df, keys, order)
        # All sorts in a task buffer its rows at once, so size partitions by row count rather than compressed bytes.
        num_partitions = shuffle_partition_count(df.sparkSession, skew.row_count)
        ordinary = (
            df.filter(~skew.is_hot).repartition(num_partitions, *keys) if keys else None
        )
        hot = hot_input = None
        if skew.hot_groups:
            hot_input = skew.with_slices(df.filter(skew.is_hot))
            hot_input = stash(hot_input) if stash_hot else hot_input
            hot = hot_input.repartitionById(num_partitions, SLICE)
        return cls(tuple(keys), tuple(order), skew.row_count, ordinary, hot, hot_input)

    def rows(self) -> DataFrame:
        """Return the table with all columns added so far."""
        if self.hot is None:
            return self.ordinary
        hot = self.hot.drop(SLICE)
        return hot if self.ordinary is None else self.ordinary.unionByName(hot)

    def position(self, name: str, within: Sequence[str] = ()) -> OrderedGroups:
        """Add the zero-based row number within the group."""
        return self._add_up(
            name,
            within,
            lambda window: row_number().over(window).cast("bigint") - 1,
            count("*"),
        )

    def sum_before(
        self, name: str, value: ColumnLike, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the running sum of an integer column over the group's preceding rows; 0 for the first row."""
        total = F.sum(value)
        return self._add_up(
            name,
            within,
            lambda window: zeroifnull(total.over(_preceding_rows(window))),
            zeroifnull(total),
        )

    def max_before(
        self, name: str, value: ColumnLike, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the running maximum of ``value`` over the group's preceding rows; null for the first row."""
        return self._scan(
            name,
            within,
            inside=lambda window: F.max(value).over(_preceding_rows(window)),
            summary=F.max(value),
            across=lambda slice_max, slice_window: F.max(slice_max).over(
                _preceding_rows(slice_window)
            ),
            combine=greatest,
        )

    def previous(
        self, name: str, value: ColumnLike, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the previous row's ``value`` (lag); null for the group's first row."""
        return self._neighbour(name, value, within, lag, max_by)

    def following(
        self, name: str, value: ColumnLike, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the next row's ``value`` (lead); null for the group's last row."""
        return self._neighbour(name, value, within, lead, min_by)

    def statistics(
        self,
        aggregates: Mapping[str, tuple[Column, Sequence[str]]],
        distinct: Mapping[str, tuple[str, Sequence[str]]] | None = None,
    ) -> OrderedGroups:
        """Add aggregates and exact distinct counts of non-null values, computed over each row's entire subgroup.

        Each entry pairs an aggregate, or a column to count, with the ``within`` keys that define its subgroup.
        """
        groupings = defaultdict(lambda: _GroupingSpec({}, {}))
        for name, (aggregate, within) in aggregates.items():
            groupings[*self.keys, *within].aggregates[name] = aggregate
        for name, (distinct_col, within) in (distinct or {}).items():
            groupings[*self.keys, *within].distinct[name] = distinct_col
        return self.extend(
            lambda df: _statistics_by_window(df, groupings),
            lambda df: _statistics_by_join(df, self.hot_input, groupings),
        )

    def extend(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        """Apply ``ordinary_fn`` to non-skewed groups and ``hot_fn`` to hot slices. Both must add the same columns."""
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )

    def _add_up(
        self,
        name: str,
        within: Sequence[str],
        inside: Callable[[WindowSpec], Column],
        total: Column,
    ) -> OrderedGroups:
        if self.keys or within:
            return self._scan(
                name,
                within,
                inside,
                summary=total,
                across=lambda slice_total, slice_window: F.sum(slice_total).over(
                    _preceding_rows(slice_window)
                ),
                combine=lambda local_sum, offset: local_sum + zeroifnull(offset),
            )
        # A global window needs only one offset per slice, so the offsets fit in an array literal.
        totals = dict(self.hot_input.groupBy(SLICE).agg(total).collect())
        offsets = accumulate(
            (totals.get(slice_id, 0) for slice_id in range(max(totals, default=0))),
            initial=0,
        )
        local_sum = inside(Window.partitionBy(SLICE).orderBy(*self.order))
        offset = get(typed_literal(list(offsets), "array<bigint>"), SLICE)
        return replace(self, hot=self.hot.withColumn(name, offset + local_sum))

    def _neighbour(
        self,
        name: str,
        value: ColumnLike,
        within: Sequence[str],
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish an adjacent row with a null value from one in another slice.
        wrapped = struct(as_column(value).alias("value"))
        shifted = self._scan(
            name,
            within,
            inside=lambda window: offset_fn(wrapped).over(window),
            summary=boundary_fn(wrapped, struct(*self.order)),
            across=lambda boundary_value, slice_window: offset_fn(boundary_value).over(
                slice_window
            ),
            combine=coalesce,
        )

        def unwrap(df: DataFrame) -> DataFrame:
            return df.withColumn(name, F.col(name)["value"])

        return shifted.extend(unwrap, unwrap)

    def _scan(
        self,
        name: str,
        within: Sequence[str],
        inside: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Evaluate ``inside`` within each slice and ``across`` over the slice summaries, then ``combine`` the results."""
        keys = [*self.keys, *within]

        def scan_groups(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, inside(Window.partitionBy(*keys).orderBy(*self.order))
            )

        def scan_slices(df: DataFrame) -> DataFrame:
            summaries = self.hot_input.groupBy(*keys, SLICE).agg(
                summary.alias("_carried")
            )
            slice_window = Window.partitionBy(*keys).orderBy(SLICE)
            carry_df = summaries.withColumn(
                "_carried", across(F.col("_carried"), slice_window)
            )
            if not within:
                # Safe to broadcast: one row per slice, and the slice count scales with task count, not data size.
                carry_df = broadcast(carry_df)
            local_df = df.withColumn(
                name, inside(Window.partitionBy(*keys, SLICE).orderBy(*self.order))
            )
            joined = left_join(local_df, carry_df, [*keys, SLICE])
            return joined.withColumn(
                name, combine(F.col(name), F.col("_carried"))
            ).drop("_carried")

        return self.extend(scan_groups, scan_slices)


def with_position(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number sorted by ``order``, within each group of ``keys`` or over the whole table."""
    return OrderedGroups.of(df, order, keys).position(name).rows()


class OrderStatistics:
    """Look up a column's values at a few ranks without shuffling or sorting the full table.

    Per-slice row counts identify the slice containing a rank, and only that slice is sorted. The
    column must be unique and non-null; ``weight`` optionally names a column with each value's frequency.
    """

    def __init__(self, df: DataFrame, column: str, weight: str | None = None):
        self.rows = df.select(
            F.col(column).alias("value"),
            (F.col(weight) if weight else lit(1)).alias("weight"),
        )
        sliced_df = measure_skew(self.rows, [], ["value"]).with_slices(self.rows)
        slice_aggs = (
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
        )
        self.slices = sorted(sliced_df.groupBy(SLICE).agg(*slice_aggs).collect())
        *self.starts, self.count = accumulate(
            (slice_stats.size for slice_stats in self.slices), initial=0
        )

    def values_at(self, *ranks: int) -> list:
        """Return the value at each zero-based rank, or None if the rank is out of range."""
        valid_ranks = [rank for rank in ranks if 0 <= rank < self.count]
        slice_indices = {bisect_right(self.starts, rank) - 1 for rank in valid_ranks}
        slice_dfs = [
            self._rank_slice(slice_index, valid_ranks) for slice_index in slice_indices
        ]
        values_by_rank = (
            dict(reduce(DataFrame.union, slice_dfs).collect()) if slice_dfs else {}
        )
        return [values_by_rank.get(rank) for rank in ranks]

    def _rank_slice(self, slice_index: int, ranks: list[int]) -> DataFrame:
        """Return (rank, value) rows for the ``ranks`` in one slice, which is small enough to sort in a single task."""
        slice_stats = self.slices[slice_index]
        slice_df = self.rows.filter(
            F.col("value").between(slice_stats.low, slice_stats.high)
        )
        end_rank = self.starts[slice_index] + F.sum("weight").over(
            Window.orderBy("value")
        )
        matching_ranks = F.filter(
            typed_literal(ranks, "array<bigint>"),
            lambda rank: (F.col("end") - rank).between(1, F.col("weight")),
        )
        return slice_df.withColumn("end", end_rank).select(
            explode(matching_ranks), "value"
        )


class _GroupingSpec(NamedTuple):
    """The aggregates and distinct counts to compute for one grouping set."""

    aggregates: dict[str, Column]
    distinct: dict[str, str]


def _statistics_by_window(
    df: DataFrame, groupings: Mapping[tuple[str, ...], _GroupingSpec]
) -> DataFrame:
    """Compute statistics with one window per grouping set, ordered so a key prefix reuses the preceding sort.

    Windows do not support distinct counts. Instead, each row is weighted by ``ceil(WHOLE / frequency)`` of its value,
    and the group's total is integer-divided by ``WHOLE``. This is exact for groups with fewer than ``WHOLE`` rows.
    """
    count_keys = sorted(
        {
            (*keys, distinct_col)
            for keys, spec in groupings.items()
            for distinct_col in spec.distinct.values()
        }
    )
    count_cols = {keys: f"_size_{i}" for i, keys in enumerate(count_keys)}
    for keys in sorted({*groupings, *count_cols}, reverse=True):
        window, spec = Window.partitionBy(*keys), groupings.get(
            keys, _GroupingSpec({}, {})
        )
        columns = {
            name: aggregate.over(window) for name, aggregate in spec.aggregates.items()
        }
        for name, distinct_col in spec.distinct.items():
            weight = expr(
                f"if({quoted(distinct_col)} IS NULL, 0, {WHOLE - 1}L DIV {count_cols[*keys, distinct_col]} + 1)"
            )
            columns[name] = integer_divide(F.sum(weight).over(window), WHOLE)
        if keys in count_cols:
            columns[count_cols[keys]] = count("*").over(window)
        df = df.withColumns(columns)
    return df.drop(*count_cols.values())


def _statistics_by_join(
    df: DataFrame,
    sliced_df: DataFrame,
    groupings: Mapping[tuple[str, ...], _GroupingSpec],
) -> DataFrame:
    """Aggregate all grouping sets in one pass, pivot to one row per key combination and slice, and join back once.

    A part is a grouping set paired with at most one distinct-count column.
    """
    parts = [
        (keys, distinct_col)
        for keys, spec in groupings.items()
        for distinct_col in spec.distinct.values() or [None]
    ]
    all_keys = list(dict.fromkeys(key for keys in groupings for key in keys))
    distinct_cols = sorted({distinct_col for _, distinct_col in parts if distinct_col})

    def explode_parts(input_df: DataFrame) -> DataFrame:
        exploded = input_df.withColumn("_part", explode(lit(list(range(len(parts))))))
        masked_keys = [
            _null_outside_parts(
                key, [i for i, (keys, _) in enumerate(parts) if key in keys]
            )
            for key in all_keys
        ]
        return exploded.withColumn("_group", struct("_part", *masked_keys))

    values = [
        _null_outside_parts(
            name, [i for i, part in enumerate(parts) if part[1] == name]
        )
        for name in distinct_cols
    ]
    has_value = reduce(
        Column.__or__, [value.isNotNull() for value in values], lit(False)
    )
    totals = (
        explode_parts(sliced_df)
        .groupBy("_group")
        .agg(
            collect_set(SLICE).alias(SLICE),
            count_distinct(when(has_value, struct(lit(0), *values))).alias("_distinct"),
            *[
                aggregate.alias(name)
                for spec in groupings.values()
                for name, aggregate in spec.aggregates.items()
            ],
        )
    )

    outputs = {}
    for i, (keys, distinct_col) in enumerate(parts):
        outputs |= {
            name: _null_outside_parts("_distinct", [i])
            for name, col in groupings[keys].distinct.items()
            if col == distinct_col
        }
        outputs |= {
            name: _null_outside_parts(name, [i]) for name in groupings[keys].aggregates
        }
    keys_df = explode_parts(sliced_df.select(*all_keys, SLICE).distinct())
    grouped = keys_df.join(
        totals.withColumn(SLICE, explode(SLICE)), ["_group", SLICE]
    ).groupBy(*all_keys, SLICE)
    return left_join(
        df,
        grouped.agg(*[F.max(value).alias(name) for name, value in outputs.items()]),
        [*all_keys, SLICE],
    )


def _null_outside_parts(column: str, part_ids: list[int]) -> Column:
    return when(F.col("_part").isin(part_ids), F.col(column)).alias(column)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
