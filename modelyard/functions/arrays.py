"""Arithmetic on numeric array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    ceil,
    exp,
    expr,
    floor,
    get,
    greatest,
    lit,
    log1p,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from modelyard.functions.columns import ColumnLike, as_column, quoted


def pack_array(columns: Sequence[str], element_type: str = "double") -> Column:
    """Combine columns into one array, which keeps query plans small on wide tables."""
    return expr(
        f"CAST(array({', '.join(map(quoted, columns))}) AS array<{element_type}>)"
    )


def array_sum(values: ColumnLike) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnLike) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def elementwise_mean(arrays: ColumnLike) -> Column:
    """Return the element-wise mean of a non-empty array of equal-length arrays."""
    arrays = as_column(arrays)
    return transform(
        arrays[0],
        lambda _, index: array_mean(transform(arrays, lambda values: values[index])),
    )


def consecutive_differences(values: ColumnLike) -> Column:
    """Return each element minus the previous element."""
    length = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 2, length),
        F.slice(values, 1, length),
        lambda curr, prev: curr - prev,
    )


def quantile(sorted_values: ColumnLike, q: Column | float) -> Column:
    """Return the linearly interpolated quantile of an array sorted ascending, or null if it is empty."""
    index = (size(sorted_values) - 1) * q
    lower = get(sorted_values, floor(index).cast("int"))
    upper = get(sorted_values, ceil(index).cast("int"))
    return lower + (upper - lower) * (index - floor(index))


def argmax(scores: ColumnLike) -> Column:
    """Return the zero-based index of the largest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def log_sum_exp(logits: ColumnLike) -> Column:
    """Compute ``ln(sum(exp(logits)))``, numerically stable for logits of any magnitude."""

    def log_add_exp(acc: Column, logit: Column) -> Column:
        return greatest(acc, logit) + log1p(exp(-F.abs(acc - logit)))

    return aggregate(logits, lit(float("-inf")), log_add_exp)


def softmax(logits: ColumnLike) -> Column:
    """Convert logits to probabilities that sum to 1."""
    normaliser = array_repeat(log_sum_exp(logits), size(logits))
    return zip_with(logits, normaliser, lambda logit, log_sum: exp(logit - log_sum))


def one_hot(label: ColumnLike, num_classes: int, base: int = 0) -> Column:
    """One-hot encode a label numbered from ``base``. Out-of-range labels return null."""
    label, max_label = as_column(label), base + num_classes - 1
    encoded = transform(
        sequence(lit(base), lit(max_label)),
        lambda class_id: (class_id == label).cast("int"),
    )
    return when(label.between(base, max_label), encoded)
