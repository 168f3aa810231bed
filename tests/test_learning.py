"""Test estimators against closed-form solutions and MLlib predictions."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import array
from modelyard.learning.features import (
    MISSING_SENTINEL,
    assemble_features,
    feature_names,
    select_features_by_name,
)
from modelyard.learning.scoring import batch_score
from modelyard.learning.search import (
    best_trial,
    expand_param_grid,
    sample_params,
    search,
    search_forests,
)
from modelyard.learning.sparse import SparseBlock, assemble_matrix
from modelyard.learning.trees import (
    ForestConfig,
    max_depth_for_leaves,
    select_by_importance,
)
from modelyard.operators.metrics import accuracy
from tests.comparison import assert_same_rows, collect_column


def predict_ridge_out_of_fold(
    features: np.ndarray, labels: np.ndarray, folds: list, alpha: float
) -> list[float]:
    design = np.column_stack([features, np.ones(len(features))])
    predictions = []
    penalty = np.diag([alpha] * features.shape[1] + [0])
    for holdout_fold in sorted(set(folds) - {None}):
        is_train = np.array([fold not in (holdout_fold, None) for fold in folds])
        predictions.append(
            design
            @ np.linalg.solve(
                design[is_train].T @ design[is_train] + penalty,
                design[is_train].T @ labels[is_train],
            )
        )
    return [
        np.mean(scores) if fold is None else scores[fold]
        for fold, scores in zip(folds, np.transpose(predictions))
    ]


@pytest.fixture
def quadrants(table):
    """Generate points whose label depends on both coordinates, so no single split separates the classes."""
    points = np.random.default_rng(0).normal(size=(300, 2))
    rows = [
        (i, x, y, float(x > -0.5 and y > -0.5), i % 2)
        for i, (x, y) in enumerate(points.tolist())
    ]
    return points, assemble_features(
        table(rows, "id int, x double, y double, label double, fold int"), ["x", "y"]
    )


def test_search_selects_best_fitting_params(quadrants):
    param_grid = expand_param_grid({"depth": [1, 3], "trees": [1]})
    trials = search(
        quadrants[1],
        param_grid,
        lambda **params: ForestConfig(columns="all", **params).classifier(),
        accuracy,
        2,
    )
    assert (
        best_trial(trials).setting == {"depth": 3, "trees": 1}
        and best_trial(trials).mean_score > 0.9
    )


def test_search_forests_adds_trees_incrementally(quadrants):
    df, estimators = quadrants[1], []

    def build_stump_forest(trees: int) -> RandomForestClassifier:
        estimators.append(ForestConfig(trees, depth=1, columns=0.5).classifier())
        return estimators[-1]

    trials = search_forests(df, [{}], [7, 1], build_stump_forest, accuracy, 2)
    assert [trial.setting for trial in trials] == [{"trees": 1}, {"trees": 7}]
    assert [estimator.getNumTrees() for estimator in estimators] == [
        1,
        6,
    ] and estimators[0].getSeed() != estimators[1].getSeed()
    for fold in range(2):
        holdout_rows = df.filter(f"fold = {fold}").collect()
        models = [
            estimator.fit(df.filter(f"fold != {fold}")) for estimator in estimators
        ]
        cumulative_votes = np.cumsum(
            [
                [model.predictRaw(row.features).toArray() for row in holdout_rows]
                for model in models
            ],
            axis=0,
        )
        expected = (
            cumulative_votes.argmax(axis=2) == [row.label for row in holdout_rows]
        ).mean(axis=1)
        assert [trial.fold_scores[fold] for trial in trials] == pytest.approx(expected)


def test_sampled_params_are_reproducible_and_in_range():
    search_space = {"leaves": range(20, 23), "share": (0.5, 0.6)}
    samples = sample_params(search_space, 50, seed=1)
    assert samples[:5] == sample_params(search_space, 5, seed=1)
    assert {params["leaves"] for params in samples} == {20, 21, 22} and all(
        0.5 <= params["share"] <= 0.6 for params in samples
    )


def test_assemble_matrix_names_dense_columns_and_splittable_categories(table):
    df = table(
        [(1, 2.0, "b"), (2, None, "b"), (3, 0.0, "a"), (4, 0.0, None)],
        "id int, x double, c string",
    )
    one_hot_block = SparseBlock.one_hot(df, "id", ["c"])
    matrix = assemble_matrix(df, "id", ["x"], one_hot_block.splittable(2))
    assert (one_hot_block.width, collect_column(matrix.names, "name", "feature")) == (
        2,
        ["x", "c_b"],
    )
    expected = [
        (1, 0, "x", 2.0),
        (1, 1, "c_b", 1.0),
        (2, 0, "x", None),
        (2, 1, "c_b", 1.0),
    ]
    assert_same_rows(matrix.entries("id"), expected)


def test_features_preserve_names_and_fill_missing_values_with_sentinel(table):
    df = table([(None, np.nan, [1.0, 2.0])], "a int, b double, block array<double>")
    assembled_df = assemble_features(df, ["a", "b"], {"block": ["c", "d"]})
    assert feature_names(assembled_df) == ["a", "b", "c", "d"]
    selected_df = select_features_by_name(assembled_df, ["d", "a", "b"])
    assert feature_names(selected_df) == ["d", "a", "b"] and list(
        selected_df.first().features
    ) == [2.0, MISSING_SENTINEL, MISSING_SENTINEL]


def test_select_by_importance_and_max_depth_for_leaves():
    importances = [("a", 0.5), ("b", 0.25), ("c", 0.25), ("d", 0.0)]
    assert select_by_importance(importances) == [
        "a",
        "b",
        "c",
    ] and select_by_importance(importances, 1) == ["a"]
    assert [max_depth_for_leaves(leaves) for leaves in (30, 32, 92, 270)] == [
        4,
        5,
        6,
        8,
    ]


@pytest.mark.parametrize("batch_size", [3, 1_000])
def test_batch_scoring_covers_every_row(spark, batch_size):
    df = spark.range(0, 10, 1, 1).withColumn("x", array("id", "id"))
    score_col = batch_score(
        "x", lambda: lambda batch: batch.sum(axis=1), "double", batch_size
    )
    assert collect_column(df.withColumn("score", score_col), "score", "id") == [
        2.0 * i for i in range(10)
    ]
