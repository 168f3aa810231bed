"""Test that every model meets its quality threshold on the largest tables with default settings.

Models that fit thousands of trees take minutes each. Their tests are marked slow and run with ``-m slow``.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from modelyard.plans.passengers import queries as passengers
from modelyard.plans.pictures import queries as pictures
from modelyard.plans.scenes import queries as scenes
from modelyard.plans.steering import queries as steering

slow = pytest.mark.slow


@pytest.fixture
def given(data_root) -> Callable[..., pd.DataFrame]:
    """Return a function that reads an input table into pandas, optionally selecting columns."""
    data_dir = data_root / "sf0.1"
    return lambda name, *columns: pd.read_parquet(
        data_dir / f"{name}.parquet", columns=list(columns) or None
    )


@pytest.fixture
def result(spark, data_root) -> Callable[..., pd.DataFrame]:
    return lambda query: query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()


@pytest.fixture
def measured(record_property) -> Callable[[float], float]:
    """Return a function that records a metric in the test report and returns it unchanged."""

    def record_metric(value: float) -> float:
        record_property("figure", round(float(value), 4))
        return value

    return record_metric


def rmse(errors: pd.Series) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def macro_f1(predictions: pd.DataFrame) -> float:
    true_positives = predictions.target[predictions.target == predictions.prediction]
    label_counts = pd.concat(
        [predictions.target, predictions.prediction]
    ).value_counts()
    return np.mean(
        [
            2 * (true_positives == label).sum() / count
            for label, count in label_counts.items()
        ]
    )


def test_steering(result, given, measured):
    predictions = result(steering.steering_model)
    drive_log = given("drive_log", "route", "angle")
    assert (
        measured(
            rmse(predictions.prediction - predictions.angle)
            / rmse(predictions.angle - drive_log.angle[drive_log.route != 3].mean())
        )
        <= 0.7
    )


def test_digit_autoencoder(result, given, measured):
    images = given("labelled_images").set_index("image_id")
    digits = images[images.pixels.map(len) == 784].query("image_set == 'digits'")
    reconstructions = result(pictures.digit_autoencoder)
    mean_image = np.stack(digits.pixels[digits.split == "train"]).mean(axis=0)
    originals = np.stack(digits.pixels[reconstructions.image_id])
    assert (
        measured(
            np.mean((255 * np.stack(reconstructions.decoded) - originals) ** 2)
            / np.mean((mean_image - originals) ** 2)
        )
        <= 0.92
    )


def test_street_segmentation(result, given, measured):
    predictions = result(scenes.street_segmentation_model)
    pixels = given("scene_files").set_index("path").pixels
    channel_matches = np.stack(predictions.colours) == np.stack(
        pixels[predictions.path.str.replace("stills", "masks")]
    )
    assert measured(channel_matches.reshape(-1, 3).all(axis=1).mean()) >= 0.8


def test_road_segmentation(result, given, measured):
    predictions = result(scenes.road_segmentation_model).query("role == 'valid'")
    mask_paths = predictions.path.replace(
        r"stills/(\w+)_", r"masks/\1_road_", regex=True
    )
    masks = given("scene_files").set_index("path").pixels[mask_paths]
    truth = np.stack(masks)[:, 2::3] > 0
    predicted = np.stack(predictions.classes) == 0
    assert (
        measured(2 * (truth & predicted).sum() / (truth.sum() + predicted.sum()))
        >= 0.85
    )


@slow
def test_survival(result, measured):
    assert measured(result(passengers.passenger_survival_model).cv_accuracy[0]) >= 0.74
