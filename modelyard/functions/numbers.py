"""Arithmetic that safely handles missing values, division by zero and extreme magnitudes."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    call_function,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from modelyard.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null and supports predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null in a floating-point column, so missing values have a single representation."""
    return nanvl(value, lit(None))


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(
    numerator: ColumnLike,
    denominator: ColumnLike,
    on_zero: Literal["null", "ieee"] = "null",
) -> Column:
    """Divide two columns. Division by zero returns null, or infinity or NaN with ``on_zero="ieee"``."""
    quotient = try_divide(numerator, denominator)
    if on_zero == "ieee":
        return when(
            as_column(denominator) == 0, as_column(numerator) * math.inf
        ).otherwise(quotient)
    return quotient


def shifted_log(value: ColumnLike, shift: float) -> Column:
    """Return ``ln(value + shift)``, or null if the result is undefined or infinite."""
    return finite_or_null(log(as_column(value) + shift))


def root(value: ColumnLike) -> Column:
    """Return the square root, or null for a missing or negative value."""
    return when(nan_to_null(value) >= 0, sqrt(value))


def softplus(value: ColumnLike) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def squash_to_angle(value: ColumnLike) -> Column:
    """Map any real number to an angle between -pi and pi."""
    return 2 * atan(value)


def integer_divide(numerator: ColumnLike, denominator: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53."""
    return call_function("div", as_column(numerator), lit(denominator))


def equal_width_bin(
    value: ColumnLike, low: float, high: float, num_bins: int, tolerance: float = 0.0
) -> Column:
    """Return the zero-based bin index of a value in ``[low, high]``. The last bin includes its upper edge.

    ``tolerance`` assigns values that fall just below an edge due to rounding error to the next bin.
    """
    if low == high:
        return lit(0)
    bin_index = floor(num_bins * (as_column(value) - low) / (high - low) + tolerance)
    return least(bin_index, lit(num_bins - 1)).cast("int")


def random_sort_key(seed: int, *key_columns: ColumnLike) -> Column:
    """Return a deterministic pseudo-random sort key from the seed and key columns, independent of data layout."""
    return xxhash64(lit(seed), *key_columns)
