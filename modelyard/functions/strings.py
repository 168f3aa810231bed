"""Expressions that extract categories and keys from short strings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from modelyard.functions.columns import ColumnLike, as_column


def recode(value: ColumnLike, mapping: Mapping) -> Column:
    """Look up the value in ``mapping``. Unmapped values become null."""
    entries = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return try_element_at(entries, as_column(value))


def extract_full_match_group(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Return a capture group if ``pattern`` matches the entire text, otherwise null."""
    anchored_pattern = rf"(?s)\A{pattern}\z"
    return when(
        as_column(text).rlike(anchored_pattern),
        regexp_extract(text, anchored_pattern, group),
    )


def ascii_token(text: ColumnLike, index: int) -> Column:
    """Split on ASCII whitespace and return the token at zero-based ``index``, or null if out of range."""
    return get(regexp_extract_all(text, lit(r"\S+"), 0), index)


def extract_between(text: ColumnLike, left: str = ",", right: str = ".") -> Column:
    """Return the second ``left``-delimited field up to its first ``right``, trimmed, or null if ``left`` is absent."""
    field = get(split(text, re.escape(left)), 1)
    return regexp_replace(substring_index(field, right, 1), r"(?U)\A\s+|\s+\z", "")


def extract_code_prefix(text: ColumnLike, default: str = "XXX") -> Column:
    """Remove dots and slashes, then return the first token that is not all digits: ``A/5. 100`` gives ``A5``."""
    tokens = regexp_extract_all(translate(text, "./", ""), lit(r"(?U)\S+"), 0)
    return coalesce(
        get(F.filter(tokens, lambda token: token.rlike("[^0-9]")), 0), lit(default)
    )


def first_character(text: ColumnLike, default: str = "U") -> Column:
    """Return the first character, or ``default`` for null or empty text."""
    return when(as_column(text) != "", substring(text, 1, 1)).otherwise(default)


def file_name(path: ColumnLike) -> Column:
    """Return the basename: the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_number(path: ColumnLike, prefix: str, suffix: str) -> Column:
    """Extract N from a path of the exact form ``<prefix>N<suffix>`` for numeric sorting. Other paths return null."""
    return extract_full_match_group(
        path, re.escape(prefix) + "([0-9]{1,18})" + re.escape(suffix)
    ).cast("bigint")


def composite_key(*parts: ColumnLike) -> Column:
    """Concatenate the parts into an underscore-separated string."""
    return concat_ws("_", *parts)


def hash_bucket(key: ColumnLike, num_buckets: int = 2**26) -> Column:
    """Hash a key into one of ``num_buckets`` buckets, deterministically across runs and processes."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def format_decimals(value: ColumnLike, digits: int) -> Column:
    """Format a number with exactly ``digits`` decimal places and no exponent or grouping, preserving nulls."""
    value = as_column(value).cast("double")
    return when(value.isNotNull(), format_string(f"%.{digits}f", value))
