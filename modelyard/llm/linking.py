"""Verify candidate duplicates against their full data, and group the verified links into connected components.

Candidate generation produces cells (sets of potentially linked items) instead of pairs. Overlapping cells are merged
into pools, so a group of n near-duplicates costs about n rows, and each item's data is sent to about one task however
often it appears as a candidate. A large pool whose members turn out not to be linked is split back into its cells.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from modelyard.llm.batches import map_groups
from modelyard.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from modelyard.llm.hot_keys import skew_join
from modelyard.llm.tiles import required_block_count, assign_comparison_tiles
from modelyard.llm.words import mix64
from modelyard.runtime import materialize

# ``leader`` is the id of the cell's representative member. ``size`` is the number of values needed to compare a member.
CELLS_SCHEMA = "cell bigint, leader bigint, id bigint, size bigint"

type Comparison = Callable[[pa.Array], np.ndarray]


def pairs_to_cells(
    ids: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert candidate pairs of row indices to ``CELLS_SCHEMA`` columns. Cells with the same members share an id."""
    labels = local_components(len(ids), left, right)
    is_paired = np.bincount(labels, minlength=len(ids))[labels] > 1
    labels = labels[is_paired]
    member_ids = ids[is_paired]
    cell_ids = np.zeros(len(ids), np.uint64)
    leaders = ids.copy()
    np.add.at(cell_ids, labels, mix64(member_ids.view(np.uint64)))
    np.minimum.at(leaders, labels, member_ids)
    return (
        cell_ids[labels].view(np.int64),
        leaders[labels],
        member_ids,
        sizes[is_paired].astype(np.int64),
    )


def find_verified_components(
    cells: DataFrame, items: DataFrame, are_linked: Comparison
) -> DataFrame:
    """Return the ``connected_components`` of the verified links, covering every link within a stored cell.

    ``items`` holds the ``item`` for each ``id``, and ``are_linked`` returns the exact adjacency matrix for an array of
    items. A pool larger than one block is hash-partitioned into blocks twice, which connects a large cluster of
    near-duplicates in linear time. Only members that remain disconnected are compared further; see
    ``_build_comparison_groups``.
    """
    pooled_cells = _pool_cells(cells)
    members = pooled_cells.select("group", "id", "size").distinct()
    members = materialize(
        skew_join(
            members,
            members.groupBy("group").agg(required_block_count().alias("blocks")),
            "group",
        )
    )
    items = materialize(items.join(members, "id", "semi"))
    replicated_members = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    tile_id = xxhash64("group", "deal", pmod(xxhash64("id", "deal"), col("blocks")))
    components = connected_components(
        _spanning_links(
            replicated_members.withColumn("tile", tile_id), items, are_linked
        )
    )

    multi_block_pools = members.filter("blocks > 1").select("group").distinct()
    if multi_block_pools.isEmpty():
        return components
    groups = _build_comparison_groups(
        with_component(
            skew_join(pooled_cells, multi_block_pools, "group", "semi"), components
        )
    )
    remaining_tiles = materialize(assign_comparison_tiles(groups).select("tile", "id"))
    if remaining_tiles.isEmpty():
        return components
    return connected_components(
        components.union(_spanning_links(remaining_tiles, items, are_linked))
    )


def _pool_cells(cells: DataFrame) -> DataFrame:
    """Set each cell's ``group`` to the smallest leader among the cells that contain its own leader.

    Following only one hop prevents pools from growing through transitive merges.
    """
    return skew_join(
        cells,
        cells.groupBy("id").agg(F.min("leader")).toDF("leader", "group"),
        "leader",
    )


def _build_comparison_groups(pooled_cells: DataFrame) -> DataFrame:
    """Keep each pool as one ``group`` or split it into one group per cell, whichever produces fewer tile rows.

    Either way, members outside a group's largest component must be compared with all its other members. Grouping by
    pool is cheaper for a large cluster of duplicates with a few outliers. Grouping by cell is cheaper for texts that
    share only a template.
    """
    strategies = posexplode(array("group", xxhash64("group", "cell"))).alias(
        "way", "group"
    )
    candidate_groups = pooled_cells.select(
        col("group").alias("pool"), "id", "size", "component", strategies
    ).distinct()
    candidate_groups = materialize(_mark_largest_component(candidate_groups))
    tile_row_count = count("*") * required_block_count(~col("is_settled"))
    group_costs = candidate_groups.groupBy("pool", "way", "group").agg(
        tile_row_count.alias("cost")
    )
    strategy_costs = group_costs.groupBy("pool", "way").agg(F.sum("cost").alias("cost"))
    best_strategy = strategy_costs.groupBy("pool").agg(
        F.min(struct("cost", "way"))["way"].alias("cheapest")
    )
    return skew_join(candidate_groups, best_strategy, "pool").filter("way = cheapest")


def _mark_largest_component(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    return skew_join(members, largest, "group").withColumn(
        "is_settled", col("component") == col("largest")
    )


def _spanning_links(
    tiles: DataFrame, items: DataFrame, are_linked: Comparison
) -> DataFrame:
    """Compare items within each tile, and link each non-root member to the smallest id in its local component."""

    def link_to_roots(tile: pa.RecordBatch) -> Iterator[tuple]:
        ids = tile["id"].to_numpy()
        roots = ids[
            local_components(
                len(ids), *np.nonzero(np.triu(are_linked(tile["item"]), 1))
            )
        ]
        yield ids[ids != roots], roots[ids != roots]

    tile_items = tiles.select("tile", "id").join(items, "id")
    return map_groups(
        tile_items, "tile", link_to_roots, "id bigint, root bigint", order=["id"]
    )
