"""Join per-group aggregates back to their rows when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not


def skew_join(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a bigint ``key`` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate grouped by the join
    key does not. Joining on the key's bitwise complement returns the same rows but forces a separate shuffle of the
    small side. Unlike salting, this needs no extra pass to detect hot keys, which suits iterative steps.
    """
    join_condition = bitwise_not(key) == bitwise_not("_key")
    return df.join(aggregates.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )
