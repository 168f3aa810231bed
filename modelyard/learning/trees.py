"""MLlib random forests and feature importances for tree models. All use the ``features`` and ``label`` columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.learning.ensembles import ForestClassifier
from modelyard.learning.importance import gain_shares
from modelyard.runtime import small_table


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. ``columns`` is the fraction of features per split, or an MLlib strategy name."""

    trees: int = 100
    depth: int = 8
    min_leaf_rows: int = 1
    columns: float | str = "sqrt"
    bins: int = 32
    seed: int = 0

    def regressor(self) -> RandomForestRegressor:
        return RandomForestRegressor(**self._params())

    def classifier(self, criterion: str = "gini") -> RandomForestClassifier:
        return ForestClassifier(impurity=criterion, **self._params())

    def _params(self) -> dict:
        return {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": str(self.columns),
            "maxBins": self.bins,
            "seed": self.seed,
            # Avoids sending all trees to every task and traversing them again for each row at every level.
            "cacheNodeIds": True,
        }


def max_depth_for_leaves(max_leaves: int) -> int:
    """Return the greatest depth that guarantees a tree has at most ``max_leaves`` leaves."""
    return max_leaves.bit_length() - 1


def with_class_label(df: DataFrame, column: str, num_classes: int) -> DataFrame:
    """Add ``label`` with the class count in its metadata, so that a class missing from a fold keeps its index."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return df.withColumn("label", col(column).cast("double")).withMetadata(
        "label", metadata
    )


def mean_importances(
    models: Sequence[Model], names: Sequence[str]
) -> list[tuple[str, float]]:
    """Return each feature's mean normalised gain across the models, in descending order with ties broken by name."""
    importances = gain_shares(models)
    return sorted(
        ((name, importances.get(i, 0.0)) for i, name in enumerate(names)),
        key=lambda x: (-x[1], x[0]),
    )


def select_by_importance(
    ranking: Sequence[tuple[str, float]], top_k: int | None = None
) -> list[str]:
    """Select the ``top_k`` features of a ranking or, by default, those with at least the mean importance."""
    if top_k is not None:
        return [name for name, _ in ranking[:top_k]]
    mean = sum(importance for _, importance in ranking) / len(ranking)
    return [
        name for name, importance in ranking if importance >= min(mean, ranking[0][1])
    ]


def importance_table(
    spark: SparkSession, ranking: Sequence[tuple[str, float]]
) -> DataFrame:
    """Convert a ranking to a DataFrame of ``feature``, ``importance`` and 1-based ``position``."""
    rows = [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranking, 1)
    ]
    return small_table(
        spark, rows, "feature string, importance double, position int"
    ).coalesce(1)
