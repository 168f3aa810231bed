"""Cross-validated hyperparameter tuning with grid search or random search."""

import math
import random
from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from modelyard.learning.folds import FoldEnsemble
from modelyard.learning.nested_forests import with_nested_predictions
from modelyard.runtime import MAX_CONCURRENT_JOBS, map_concurrently

Hyperparameters = dict[str, object]
# Kept low because each candidate already fits its folds concurrently.
SEARCH_PARALLELISM = 2


@dataclass(frozen=True)
class Trial:
    setting: Hyperparameters
    fold_scores: list[float]

    @property
    def mean_score(self) -> float:
        return fmean(self.fold_scores)


def expand_param_grid(grid: Mapping[str, Sequence]) -> list[Hyperparameters]:
    """Return every combination of the grid's parameter values."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def sample_params(
    space: Mapping[str, list | range | tuple[float, float]], num_samples: int, seed: int
) -> list[Hyperparameters]:
    """Sample parameters uniformly. A list or range gives discrete choices; a tuple gives continuous bounds."""
    rng = random.Random(seed)

    def sample_value(choices: list | range | tuple[float, float]) -> object:
        return (
            rng.uniform(*choices) if isinstance(choices, tuple) else rng.choice(choices)
        )

    return [
        {name: sample_value(choices) for name, choices in space.items()}
        for _ in range(num_samples)
    ]


def search(
    df: DataFrame,
    candidates: Sequence[Hyperparameters],
    build_estimator: Callable[..., Estimator],
    metric: Callable[[DataFrame, str, str, Sequence[str]], DataFrame],
    num_folds: int,
) -> list[Trial]:
    """Cross-validate ``build_estimator(**params)`` for each candidate, using the ``fold`` column of ``df``.

    ``metric`` is an evaluation operator whose last column is the score. An empty fold scores 0.
    """
    labelled_df = df.filter(col("fold").isNotNull())

    def run_trial(params: Hyperparameters) -> Trial:
        predictions_df = FoldEnsemble.fit(
            labelled_df, build_estimator(**params), num_folds
        ).votes(labelled_df)
        metrics_df = metric(
            predictions_df.withColumn("prediction", col("votes")[0]),
            "label",
            "prediction",
            ["fold"],
        )
        scores = {row.fold: row[-1] for row in metrics_df.collect()}
        return Trial(params, [scores.get(fold, 0.0) for fold in range(num_folds)])

    return map_concurrently(df.sparkSession, run_trial, candidates, SEARCH_PARALLELISM)


def search_forests(
    df: DataFrame,
    candidates: Sequence[Hyperparameters],
    sizes: Sequence[int],
    build_estimator: Callable[..., RandomForestClassifier],
    metric: Callable[[DataFrame, str, str, Sequence[str]], DataFrame],
    num_folds: int,
) -> list[Trial]:
    """Like ``search``, but evaluate each candidate with ``trees`` set to each of the ``sizes``.

    The trees of a forest are independent, so each size extends the previous one with more trees under a new seed.
    Trees grow level by level, so candidates that differ only in depth reuse the top levels of the deepest forest.
    Every trial is thus scored on a complete forest with its own parameters, and no node is trained twice.
    """
    labelled_df, sizes = df.filter(col("fold").isNotNull()), sorted(set(sizes))
    candidate_estimators = [
        _build_incremental_estimators(partial(build_estimator, **params), sizes)
        for params in candidates
    ]
    groups = defaultdict(list)
    for index, estimators in enumerate(candidate_estimators):
        groups[tuple(map(_params_without_depth, estimators))].append(index)
    # Each fit caches several values per row and tree, so run only enough concurrent fits to saturate the cores.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = labelled_df.rdd.getNumPartitions()
    parallelism = min(
        math.ceil(num_cores / max(num_partitions, 1)), MAX_CONCURRENT_JOBS
    )

    def evaluate_group(group: Sequence[int]) -> dict[tuple[int, int, int], float]:
        depths = [candidate_estimators[index][0].getMaxDepth() for index in group]
        deepest = candidate_estimators[group[depths.index(max(depths))]]
        fitted = [
            FoldEnsemble.fit(
                labelled_df, estimator, num_folds, at_once=parallelism
            ).models
            for estimator in deepest
        ]

        def predict_fold(fold: int) -> DataFrame:
            validation_df = labelled_df.filter(col("fold") == fold)
            scored_df = with_nested_predictions(
                validation_df,
                [models[fold] for models in fitted],
                depths,
                "_predictions",
            )
            return scored_df.select(
                "fold",
                "label",
                posexplode_outer("_predictions").alias("forest", "prediction"),
            )

        predictions_df = reduce(
            DataFrame.union,
            map_concurrently(df.sparkSession, predict_fold, range(num_folds)),
        )
        metrics_df = metric(predictions_df, "label", "prediction", ["forest", "fold"])
        forest_keys = list(product(group, sizes))
        return {
            (*forest_keys[row.forest], row.fold): row[-1]
            for row in metrics_df.collect()
        }

    scores = ChainMap(
        *map_concurrently(
            df.sparkSession, evaluate_group, groups.values(), SEARCH_PARALLELISM
        )
    )
    return [
        Trial(
            params | {"trees": size},
            [scores.get((index, size, fold), 0.0) for fold in range(num_folds)],
        )
        for (index, params), size in product(enumerate(candidates), sizes)
    ]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean score, choosing the earliest on ties."""
    return max(trials, key=lambda trial: trial.mean_score)


def _build_incremental_estimators(
    build_estimator: Callable[..., RandomForestClassifier], sizes: Sequence[int]
) -> list[RandomForestClassifier]:
    """Build one estimator per forest size that trains only the trees added since the previous size."""
    estimators = [
        build_estimator(trees=size - previous_size)
        for previous_size, size in pairwise([0, *sizes])
    ]
    for estimator, previous_size in zip(estimators[1:], sizes):
        estimator.setSeed(hash((estimator.getSeed(), previous_size)))
    return estimators


def _params_without_depth(learner: RandomForestClassifier) -> frozenset:
    params = learner.extractParamMap().items()
    return frozenset(
        (param.name, repr(value))
        for param, value in params
        if param != learner.maxDepth
    )
