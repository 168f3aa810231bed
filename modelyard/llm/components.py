"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from modelyard.llm.hot_keys import skew_join
from modelyard.runtime import stash


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``, the smallest id reachable from it.

    The smallest id in each component is omitted from the output. The graph is contracted with the alternating
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
    is an aggregation and a join, so no task has to collect all neighbours of a high-degree vertex.

    Each iteration is written to a table. A checkpoint would inherit Spark's size estimate, which every join squares,
    until on a long chain computing the estimate alone takes minutes.
    """
    non_loops = pairs.toDF("one", "other").filter("one != other")
    edges = non_loops.select(
        greatest("one", "other").alias("id"), least("one", "other").alias("component")
    )
    edges = stash(edges.distinct())
    while not _is_star_forest(edges):
        edges = stash(_small_star(_large_star(edges)).distinct())
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``id``, defaulting to the id itself if it is missing from ``components``."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def local_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex reachable over the undirected edges between ``src`` and ``dst``."""
    labels = np.arange(n_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy("id").agg(F.min("component")).toDF(key_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex in its neighbourhood."""
    joined = skew_join(edges, _min_neighbours(edges, "component"), "component", "left")
    return joined.select("id", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    src = when(col("component") == col("lowest"), col("id")).otherwise(col("component"))
    return (
        skew_join(edges, _min_neighbours(edges, "id"), "id")
        .select(src, "lowest")
        .toDF("id", "component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree one."""
    vertices = edges.select(
        posexplode(array("component", "id")).alias("is_larger", "vertex")
    )
    return (
        vertices.groupBy("vertex")
        .agg((F.max("is_larger") * count("*")).alias("ties"))
        .filter("ties > 1")
        .isEmpty()
    )
