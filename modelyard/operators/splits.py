"""Holdout splits, cross-validation folds and training batches with exact sizes.

Splits are based on consecutive row numbers, assigned in a given order or a seeded random one, so membership
never depends on how a table is stored or partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from modelyard.functions.numbers import integer_divide, random_sort_key
from modelyard.operators.joins import join_lookup
from modelyard.operators.ordering import OrderedGroups, OrderStatistics, with_position
from modelyard.runtime import materialize


def holdout_size(
    count: int, fraction: float, at_most: int | None = None, round_up: bool = False
) -> int:
    """Compute ``fraction`` of ``count`` rows without floating-point error, so 0.1 of 30 is exactly 3."""
    size = (math.ceil if round_up else math.floor)(Fraction(str(fraction)) * count)
    return size if at_most is None else min(size, at_most)


@dataclass(frozen=True)
class NumberedRows:
    """A table whose ``position`` column runs from 0 to ``count - 1``."""

    rows: DataFrame
    count: int

    def tail_role(self, fraction: float, at_most: int | None = None) -> Column:
        """Return ``valid`` for the last ``fraction`` of rows, capped at ``at_most`` rows, and ``train`` otherwise."""
        return validation_role(
            col("position") >= self.count - holdout_size(self.count, fraction, at_most)
        )

    def fold(self, folds: int) -> Column:
        """Return the zero-based index of contiguous folds. The first ``count % folds`` folds get one extra row."""
        size, remainder = divmod(self.count, folds)
        position = col("position")
        larger_fold_index = when(
            position < remainder * (size + 1), integer_divide(position, size + 1)
        )
        return larger_fold_index.otherwise(
            integer_divide(position - remainder, max(size, 1))
        ).cast("int")


def number_rows(df: DataFrame, order: Sequence[str]) -> NumberedRows:
    """Assign global row numbers sorted by ``order``, which must be unique."""
    ordered = OrderedGroups.of(df, order)
    return NumberedRows(ordered.position("position").rows(), ordered.row_count)


def shuffle_rows(df: DataFrame, id_column: str, seed: int) -> NumberedRows:
    """Assign global row numbers in a random order that depends only on the seed and the ids."""
    numbered = number_rows(
        df.withColumn("_random", random_sort_key(seed, id_column)),
        ["_random", id_column],
    )
    return NumberedRows(numbered.rows.drop("_random"), numbered.count)


def row_range(df: DataFrame, order: str, start: int, stop: int | None) -> DataFrame:
    """Return the rows with rank in ``[start, stop)``, or from ``start`` to the end if ``stop`` is None.

    Only the two boundary values are looked up. They form a range filter that is pushed down to the scan.
    """
    order_stats = OrderStatistics(df, order)
    lower_bound, upper_bound = order_stats.values_at(
        start, order_stats.count if stop is None else stop
    )
    filtered = df.filter(col(order) >= lit(lower_bound))
    return (
        filtered if upper_bound is None else filtered.filter(col(order) < upper_bound)
    )


def validation_role(condition: Column) -> Column:
    """Return the role ``valid`` where the condition is true, and ``train`` otherwise."""
    return when(condition, "valid").otherwise("train")


def random_split(
    df: DataFrame, id_column: str, fraction: float, seed: int
) -> DataFrame:
    """Add a random ``position`` and a ``role``: exactly ``ceil(fraction * n)`` rows are ``valid``."""
    shuffled = shuffle_rows(df, id_column, seed)
    size = holdout_size(shuffled.count, fraction, round_up=True)
    return shuffled.rows.withColumn("role", validation_role(col("position") < size))


def tail_split(
    df: DataFrame, order: Sequence[str], fraction: float, at_most: int | None = None
) -> DataFrame:
    """Add a ``role``: the last ``fraction`` of rows, capped at ``at_most`` rows, are ``valid``."""
    numbered = number_rows(df, order)
    return numbered.rows.withColumn("role", numbered.tail_role(fraction, at_most)).drop(
        "position"
    )


def append_test_rows(labelled_df: DataFrame, df: DataFrame) -> DataFrame:
    """Append the rows of ``df`` whose ``split`` is ``test``, with role ``test`` and no fold.

    If ``labelled_df`` has no ``role`` column, its rows are treated as cross-validated and get the role ``valid``.
    """
    if "role" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("role", lit("valid"))
    test_df = df.filter(col("split") == "test").withColumn("role", lit("test"))
    return labelled_df.unionByName(test_df, allowMissingColumns=True)


def date_role(column: str, train_end: date, valid_start: date) -> Column:
    """Return ``train`` through ``train_end``, ``valid`` from ``valid_start``, and null in between or for null dates."""
    return when(col(column) <= train_end, "train").when(
        col(column) >= valid_start, "valid"
    )


def kfold(df: DataFrame, order: Sequence[str], folds: int) -> DataFrame:
    """Add a ``fold`` column that splits the ordered rows into contiguous folds."""
    numbered = number_rows(df, order)
    return numbered.rows.withColumn("fold", numbered.fold(folds)).drop("position")


def random_kfold(df: DataFrame, id_column: str, folds: int, seed: int) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one."""
    shuffled = shuffle_rows(df, id_column, seed)
    return shuffled.rows.withColumn("fold", shuffled.fold(folds)).drop("position")


def stratified_kfold(
    df: DataFrame, id_column: str, label: str, folds: int, seed: int
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, overall and within each class."""
    ranked = with_position(
        df.withColumn("_random", random_sort_key(seed, id_column)),
        [label, "_random", id_column],
    )
    return ranked.withColumn("fold", (col("position") % folds).cast("int")).drop(
        "_random", "position"
    )


def stratified_split(
    df: DataFrame, id_column: str, label: str, fraction: float, folds: int, seed: int
) -> DataFrame:
    """Add a ``role`` and a ``fold``, both stratified by the non-null ``label`` column.

    Exactly ``ceil(fraction * n)`` rows get role ``holdout`` and no fold; the rest are ``train``. Per-class quotas
    stay in a DataFrame, so this scales to any number of classes.
    """
    class_counts = materialize(df.groupBy(label).count().toDF("level", "size"))
    total = class_counts.agg(F.sum("size")).first()[0]
    if not total:
        return df.withColumns({"role": lit("train"), "fold": lit(None).cast("int")})
    quotas = materialize(
        _allocate_quotas(
            class_counts, total, holdout_size(total, fraction, round_up=True)
        )
    )
    class_offsets = (
        OrderedGroups.of(quotas, ["level"])
        .sum_before("dealt", col("size") - col("quota"))
        .rows()
    )
    class_lookup = materialize(
        class_offsets.select("level", "quota", "dealt").toDF(label, "_quota", "_dealt")
    )

    ranked = with_position(
        df.withColumn("_random", random_sort_key(seed, id_column)),
        ["_random", id_column],
        [label],
    )
    train_position = col("position") - col("_quota")
    split_cols = {
        "role": when(train_position < 0, "holdout").otherwise("train"),
        "fold": when(
            train_position >= 0, (train_position + col("_dealt")) % folds
        ).cast("int"),
    }
    return (
        join_lookup(ranked, class_lookup, [label])
        .withColumns(split_cols)
        .drop("_random", "position", "_quota", "_dealt")
    )


def epoch_batches(
    df: DataFrame, id_column: str, size: int, epochs: int, seed: int
) -> DataFrame:
    """Add ``epoch``, ``batch`` and ``slot``, dropping each epoch's last batch if it is incomplete.

    The first epoch is ordered by id. Each later epoch reshuffles all rows, so a row dropped from one epoch
    can appear in another.
    """
    repeated = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    keyed = repeated.withColumn(
        "_random", when(col("epoch") > 0, random_sort_key(seed, "epoch", id_column))
    )
    numbered = number_rows(keyed, ["epoch", "_random", id_column])
    num_examples = numbered.count // epochs
    epoch_position = col("position") - col("epoch").cast("bigint") * num_examples
    batched = numbered.rows.filter(
        epoch_position < num_examples - num_examples % size
    ).withColumns(
        {
            "batch": integer_divide(epoch_position, size),
            "slot": (epoch_position % size).cast("int"),
        }
    )
    return batched.drop("_random", "position")


def cyclic_batches(examples: NumberedRows, size: int, steps: int) -> DataFrame:
    """Add ``step`` and ``slot``: slot i of step s holds example ``(s * size + i) mod n``.

    Each example is exploded into the positions it fills, which avoids a join.
    """
    num_slots = size * steps
    positions = sequence(
        "position",
        lit(num_slots - 1).cast("bigint"),
        lit(max(examples.count, 1)).cast("bigint"),
    )
    repeated = examples.rows.filter(col("position") < num_slots).withColumn(
        "position", explode(positions)
    )
    batched = repeated.withColumns(
        {
            "step": integer_divide("position", size),
            "slot": (col("position") % size).cast("int"),
        }
    )
    return batched.drop("position")


def _allocate_quotas(
    class_counts: DataFrame, total: int, holdout_count: int
) -> DataFrame:
    """Add a holdout ``quota`` proportional to ``size`` using the largest remainder method, breaking ties by ``level``."""
    scaled = col("size").cast("decimal(19, 0)") * holdout_count
    floored = class_counts.withColumns(
        {
            "quota": integer_divide(scaled, total),
            "shortfall": (total - scaled % total).cast("bigint"),
        }
    )
    unallocated = holdout_count - floored.agg(F.sum("quota")).first()[0]
    quota = col("quota") + (col("position") < unallocated).cast("int")
    return with_position(floored, ["shortfall", "level"]).select(
        "level", "size", quota.alias("quota")
    )
