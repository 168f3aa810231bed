"""Test nested forests, which share their upper tree levels, against independently trained forests."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from modelyard.learning.ensembles import ForestClassifier
from modelyard.learning.features import assemble_features
from modelyard.learning.nested_forests import with_nested_predictions
from modelyard.learning.search import expand_param_grid, search, search_forests
from modelyard.learning.trees import ForestConfig
from modelyard.operators.metrics import accuracy
from modelyard.runtime import materialize
from tests.comparison import collect_column


@pytest.fixture
def noisy(table):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 4))
    labels = np.digitize(
        points[:, 0] * points[:, 1] + points[:, 2] + rng.normal(size=400), [-0.5, 0.5]
    )
    rows = zip(range(400), points.tolist(), labels * 1.0, [0, 1] * 200)
    df = table(rows, "id int, point array<double>, label double, fold int").coalesce(2)
    return materialize(assemble_features(df, blocks={"point": list("abcd")}))


def test_truncated_forest_matches_forest_trained_to_same_depth(noisy):
    depths = [0, 1, 3, 4, 6]
    forests = [
        ForestConfig(9, depth).classifier().fit(noisy.filter("fold = 0"))
        for depth in depths
    ]
    nested_predictions = collect_column(
        with_nested_predictions(noisy, forests[-1:], depths, "classes"), "classes", "id"
    )
    assert np.array_equal(
        np.transpose(nested_predictions),
        [
            collect_column(forest.transform(noisy), "prediction", "id")
            for forest in forests
        ],
    )


def test_search_forests_fits_only_max_depth_and_matches_full_search(noisy, monkeypatch):
    def build_classifier(
        depth: int, criterion: str, trees: int = 5
    ) -> RandomForestClassifier:
        return ForestConfig(trees, depth).classifier(criterion)

    param_grid = expand_param_grid(
        {"depth": [2, 4, 1], "criterion": ["gini", "entropy"]}
    )
    expected = search(noisy, param_grid, build_classifier, accuracy, 2)
    fitted_depths = []
    original_fit = ForestClassifier._fit
    monkeypatch.setattr(
        ForestClassifier,
        "_fit",
        lambda self, df: fitted_depths.append(self.getMaxDepth())
        or original_fit(self, df),
    )
    trials = search_forests(noisy, param_grid, [5], build_classifier, accuracy, 2)
    assert [trial.setting for trial in trials] == [
        params | {"trees": 5} for params in param_grid
    ]
    assert [trial.fold_scores for trial in trials] == [
        trial.fold_scores for trial in expected
    ]
    assert fitted_depths == [4] * 4
