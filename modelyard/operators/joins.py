"""Row-preserving left joins and tagged unions."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from modelyard.functions.columns import quoted
from modelyard.operators.skew import SLICES_PER_TASK, measure_skew
from modelyard.runtime import materialize, shuffle_partition_count

MAX_BROADCAST_KEYS = 100_000


def left_join(df: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left join, preserving the column order of ``df``."""
    aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(right_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    size_exprs = [str(8 * (len(df.columns) + 1)) + "L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif re.fullmatch(r"array<(\w*int|float|double)>", data_type):
            size_exprs.append(f"8L * coalesce(array_size({quoted(name)}), 0)")
        elif "<" in data_type:
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quoted(name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size_bytes: int | None = None,
) -> DataFrame:
    """Left join a lookup table that is unique on ``keys``, handling skewed join keys.

    The lookup is broadcast if its size is within the session's broadcast threshold. Otherwise a sort-merge join is
    used, with hot keys salted across all tasks. Pass ``size_bytes`` if known to avoid an extra scan of the lookup
    to estimate its size.
    """
    if size_bytes is None:
        size_bytes = lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
    if size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return left_join(df, broadcast(lookup_df), keys)

    skew = measure_skew(df, keys)
    salt_count = SLICES_PER_TASK * shuffle_partition_count(
        df.sparkSession, skew.row_count
    )
    salted_df = df.withColumn(
        "_salt", when(skew.is_hot, pmod(F.hash("*"), lit(salt_count))).otherwise(0)
    )
    lookup_salt = explode(
        sequence(lit(0), when(skew.is_hot, salt_count - 1).otherwise(0))
    )
    return left_join(
        salted_df,
        lookup_df.withColumn("_salt", lookup_salt).hint("merge"),
        [*keys, "_salt"],
    ).drop("_salt")


def join_vocabulary(
    df: DataFrame, vocab_df: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Like ``join_lookup``, for a narrow lookup table with key counts in its ``frequency`` column.

    If the lookup is too large to broadcast, its ``MAX_BROADCAST_KEYS`` most frequent keys are still broadcast, so only
    the remaining rows are shuffled.
    """
    lookup_df = vocab_df.drop(frequency)
    size_bytes = lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
    if size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return join_lookup(df, lookup_df, [key], size_bytes)
    frequent_df = materialize(
        vocab_df.orderBy(desc(frequency), key).limit(MAX_BROADCAST_KEYS).drop(frequency)
    )
    unmatched_df = df.join(broadcast(frequent_df.select(key)), key, "anti").select(
        *df.columns
    )
    return join_lookup(unmatched_df, lookup_df, [key], size_bytes).unionByName(
        df.join(broadcast(frequent_df), key)
    )


def attach_columns(df: DataFrame, right_df: DataFrame, *id_columns: str) -> DataFrame:
    """Left join separately computed columns on an ID that is unique on both sides.

    Both sides grow with the data, and compressed files understate their size, so neither is broadcast.
    """
    return df.join(right_df.hint("merge"), list(id_columns), "left")


def union_tagged(tables: Mapping[str, DataFrame], tag: str = "split") -> DataFrame:
    """Union tables by column name, storing each table's key in the ``tag`` column. Missing columns are null."""
    tagged_dfs = [df.withColumn(tag, lit(name)) for name, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def split_by_tag(df: DataFrame, *names: str, tag: str = "split") -> list[DataFrame]:
    """Split a tagged union into one DataFrame per name, dropping the ``tag`` column."""
    return [df.filter(col(tag) == name).drop(tag) for name in names]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
