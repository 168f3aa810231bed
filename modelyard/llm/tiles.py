"""Split groups of any size into tiles small enough for an exact pairwise comparison in one task.

Input DataFrames have a ``group``, an ``id``, and a ``size``: the number of values that member holds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from modelyard.llm.hot_keys import skew_join

# A block holds about BLOCK_MEMBERS members, or fewer if their total size would exceed BLOCK_VALUES.
BLOCK_MEMBERS, BLOCK_VALUES = 512, 2**19


def required_block_count(condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed by a group's members, or by those matching ``condition``."""
    weight = greatest(col("size").cast("bigint"), lit(BLOCK_VALUES // BLOCK_MEMBERS))
    return ceil(
        F.sum(weight if condition is None else when(condition, weight).otherwise(0))
        / BLOCK_VALUES
    )


def assign_comparison_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles of two blocks, skipping pairs where both members have ``is_settled`` set.

    Every other pair in a group is covered exactly once: either in a single-block ``tile`` flagged ``is_diagonal``, or
    across the two sides of an off-diagonal tile, identified by ``block``. A fully settled group produces no rows.
    """
    is_settled = col("is_settled")
    counts = members.groupBy("group").agg(
        required_block_count(~is_settled).alias("open"),
        required_block_count(is_settled).alias("shut"),
    )
    id_hash = xxhash64("id")
    active_blocks = col("open")
    settled_blocks = col("shut")
    block = when(is_settled, active_blocks + pmod(id_hash, settled_blocks)).otherwise(
        pmod(id_hash, active_blocks)
    )
    num_partners = when(is_settled, active_blocks).otherwise(
        active_blocks + settled_blocks
    )
    assigned = skew_join(members, counts.filter(active_blocks > 0), "group").withColumn(
        "block", block
    )
    replicated = assigned.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    is_diagonal = col("block") == col("partner")
    return replicated.select(
        *members.columns, tile.alias("tile"), "block", is_diagonal.alias("is_diagonal")
    )
