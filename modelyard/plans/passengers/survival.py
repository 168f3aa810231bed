"""Predict survival with a random forest tuned by grid search."""

from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.learning.features import (
    FEATURES_COLUMN,
    select_features_by_index,
    materialize_training_table,
)
from modelyard.learning.folds import out_of_fold
from modelyard.learning.importance import gain_shares, important_places, rank_features
from modelyard.learning.search import best_trial, expand_param_grid, search_forests
from modelyard.learning.sparse import SparseBlock, assemble_matrix
from modelyard.learning.trees import ForestConfig, with_class_label
from modelyard.operators.metrics import accuracy
from modelyard.operators.splits import stratified_kfold, append_test_rows
from modelyard.plans.passengers import features
from modelyard.runtime import materialize, run_concurrently
from modelyard.sources.delimited import read_train_test
from modelyard.sources.output import OutputStore

FOLDS, SEED = 5, 0
CRITERIA = ("gini", "entropy")
DEPTHS = (4, 5, 6, 7, 8)
SIZES = (200, 210, 240, 250)
RANKING_FOREST = ForestConfig(trees=50, depth=8, min_leaf_rows=2)


class PassengerDataset(NamedTuple):
    """Labelled rows with their ``fold``, test rows, and feature names.

    Category levels too rare to split on are listed in ``names`` but omitted from the feature vector.
    """

    rows: DataFrame
    names: DataFrame


class FeatureRanking(NamedTuple):
    """All ``predictors`` ranked by importance, and the ``features`` indices of those at or above the mean."""

    predictors: DataFrame
    selected: list[int]


def build_passenger_dataset(passengers: DataFrame) -> PassengerDataset:
    """Encode the train and test sets together, with categorical features one-hot encoded as one sparse block."""
    encoded = materialize(features.encode(features.with_title_and_age(passengers)))
    one_hot_block = SparseBlock.one_hot(
        encoded, "passengerid", [*features.CATEGORICAL_COLUMNS, "title_group"]
    )
    splittable_block = one_hot_block.splittable(RANKING_FOREST.min_leaf_rows)
    matrix = assemble_matrix(
        encoded, "passengerid", ["age", *features.NUMERIC_COLUMNS], splittable_block
    )
    examples = with_class_label(
        matrix.rows.select("passengerid", "split", "survived", FEATURES_COLUMN),
        "survived",
        2,
    )
    labelled = examples.filter("split = 'train' AND survived IN (0, 1)")
    with_folds = stratified_kfold(labelled, "passengerid", "survived", FOLDS, SEED)
    features_df = materialize_training_table(
        append_test_rows(with_folds, examples), "passengerid", encoded.count(), FOLDS
    )
    rare_levels = one_hot_block.names.join(splittable_block.names, "name", "anti")
    return PassengerDataset(
        features_df,
        materialize(matrix.names.union(rare_levels.select(lit(None), "name"))),
    )


def rank_predictors_by_importance(dataset: PassengerDataset) -> FeatureRanking:
    """Rank features by their importance in a random forest fitted on all labelled passengers."""
    importances = gain_shares(
        [RANKING_FOREST.classifier().fit(dataset.rows.filter("role = 'valid'"))]
    )
    return FeatureRanking(
        rank_features(importances, dataset.names),
        important_places(importances, dataset.names.count()),
    )


def forest(criterion: str, max_depth: int, trees: int) -> RandomForestClassifier:
    return ForestConfig(trees, max_depth, seed=SEED).classifier(criterion)


def predict_survival(
    passengers: DataFrame,
    output: OutputStore,
    depths: Sequence[int] = DEPTHS,
    sizes: Sequence[int] = SIZES,
) -> DataFrame:
    """Predict survival using the best hyperparameters from a grid search.

    Labelled passengers get out-of-fold predictions; test passengers are scored by a model refitted on all
    labelled rows. Writes ``importances``, ``best_setting`` and the test set ``predictions``.
    """
    dataset = build_passenger_dataset(passengers)
    ranking = rank_predictors_by_importance(dataset)
    output.table("importances", ranking.predictors)
    features_df = materialize(select_features_by_index(dataset.rows, ranking.selected))
    labelled = features_df.filter("role = 'valid'")

    param_grid = expand_param_grid({"max_depth": depths, "criterion": CRITERIA})
    best_params = best_trial(
        search_forests(labelled, param_grid, sizes, forest, accuracy, FOLDS)
    ).setting
    oof_predictions, test_predictions = run_concurrently(
        output.spark,
        lambda: out_of_fold(labelled, forest(**best_params), FOLDS, "prediction"),
        lambda: forest(**best_params)
        .fit(labelled)
        .transform(features_df.filter("role = 'test'")),
    )
    fold_metrics = accuracy(oof_predictions, "label", "prediction", ["fold"]).collect()
    summary = best_params | {
        "cv_accuracy": fmean(fold.accuracy for fold in fold_metrics)
    }
    output.report("best_setting", **summary)

    columns = ["passengerid", "role", "fold", col("prediction").cast("int")]
    predictions = oof_predictions.select(*columns).union(
        test_predictions.select(*columns)
    )
    scores = output.table(
        "scores",
        predictions.withColumns({name: lit(value) for name, value in summary.items()}),
    )
    submission = scores.filter("role = 'test'").select(
        "passengerid", col("prediction").alias("survived")
    )
    output.csv("predictions", submission)
    return scores


def run_survival_model(
    spark: SparkSession, train_csv: str, test_csv: str, output_dir: str
) -> DataFrame:
    """Train on ``train_csv`` and predict survival for the passengers in ``test_csv``."""
    passengers = read_train_test(spark, train_csv, test_csv, features.PASSENGER_SCHEMA)
    return predict_survival(passengers, OutputStore(spark, output_dir))
