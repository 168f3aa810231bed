"""Predict with sub-forests of a fitted random forest that use fewer trees or a lower maximum depth."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from modelyard.functions.tensors import map_tensors, to_numpy
from modelyard.runtime import get_checkpoint_dir
from modelyard.sources.filesystem import temporary_folder


def with_nested_predictions(
    df: DataFrame,
    forests: Sequence[RandomForestClassificationModel],
    depths: Sequence[int],
    output_column: str,
) -> DataFrame:
    """Add an array of predicted classes: for each of the ``depths``, one per prefix of ``forests``, shortest first.

    Each row traverses each tree only once, because its leaf determines the whole decision path.
    """
    tree_probs = [
        probs
        for forest in forests
        for probs in _leaf_probabilities(df.sparkSession, forest, depths)
    ]
    offsets = np.cumulative_sum(
        [forest.getNumTrees for forest in forests], include_initial=True
    )

    def predict_batch(leaves: np.ndarray) -> np.ndarray:
        prob_sums = [
            sum(tree_probs[tree][leaves[:, tree]] for tree in range(*bounds))
            for bounds in pairwise(offsets)
        ]
        means = np.stack(prob_sums, axis=-1).cumsum(axis=-1) / np.arange(
            1, len(offsets)
        )
        return means.argmax(axis=2)

    leaf_columns = [f"_leaves_{index}" for index in range(len(forests))]
    for forest, column in zip(forests, leaf_columns):
        disabled_outputs = dict.fromkeys(
            [forest.predictionCol, forest.rawPredictionCol, forest.probabilityCol], ""
        )
        df = forest.transform(df, {forest.leafCol: column, **disabled_outputs})
    leaves = concat(*[vector_to_array(col(column)) for column in leaf_columns]).cast(
        "array<int>"
    )
    return df.withColumn(
        output_column, map_tensors(predict_batch, "array<int>", leaves)
    ).drop(*leaf_columns)


def _leaf_probabilities(
    spark: SparkSession, forest: RandomForestClassificationModel, depths: Sequence[int]
) -> list[np.ndarray]:
    """Return each tree's class probabilities when truncated at each depth, with shape (leaves, depths, classes)."""
    with temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        forest.write().session(spark).save(f"{temp_dir}/forest")
        node_data = (
            spark.read.parquet(f"{temp_dir}/forest/data")
            .select("treeID", "nodeData.*")
            .drop("split")
            .toArrow()
        )
    nodes = node_data.sort_by([("treeID", "ascending"), ("id", "ascending")])
    columns = ["treeID", "id", "leftChild", "rightChild", "prediction", "impurityStats"]
    tree_ids, node_ids, left, right, predictions, counts = (
        to_numpy(nodes[column].combine_chunks()) for column in columns
    )

    indices = np.arange(len(tree_ids))
    is_leaf = left < 0
    left, right = left + indices - node_ids, right + indices - node_ids
    levels, level = [], indices[node_ids == 0]
    while len(splits := level[~is_leaf[level]]):
        levels.append(splits)
        level = np.concatenate([left[splits], right[splits]])

    def find_terminal_nodes(depth: int) -> np.ndarray:
        """Map each leaf to its node in the truncated tree. As in MLlib, sibling leaves with equal predictions merge."""
        is_terminal = np.ones(len(indices), bool)
        terminal_nodes = indices.copy()
        for parents in reversed(levels[:depth]):
            is_terminal[parents] = (
                is_terminal[left[parents]]
                & is_terminal[right[parents]]
                & (predictions[left[parents]] == predictions[right[parents]])
            )
        for parents in levels:
            pruned = parents[is_terminal[parents]]
            terminal_nodes[left[pruned]] = terminal_nodes[right[pruned]] = (
                terminal_nodes[pruned]
            )
        return terminal_nodes[is_leaf]

    totals = counts.sum(axis=1, keepdims=True)
    probs = (counts / np.where(totals > 0, totals, 1))[
        np.column_stack([find_terminal_nodes(depth) for depth in depths])
    ]
    return np.split(probs, np.flatnonzero(np.diff(tree_ids[is_leaf])) + 1)
