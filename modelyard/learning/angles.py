"""A linear model that predicts an angle from an image, with per-input saliency."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelyard.functions.columns import ColumnLike
from modelyard.functions.numbers import clip
from modelyard.functions.tensors import map_tensors
from modelyard.learning.features import FEATURES_COLUMN
from modelyard.learning.linear import Ridge
from modelyard.operators.metrics import regression_metrics
from modelyard.runtime import materialize, run_concurrently
from modelyard.sources.metric_log import MetricLog
from modelyard.sources.model_store import Weights, save_weights

DEFAULT_PENALTY = 10.0
MAX_ANGLE = math.pi - 1e-6


def train_angle_model(
    examples: DataFrame,
    log: MetricLog,
    checkpoint_dir: str,
    penalty: float = DEFAULT_PENALTY,
) -> None:
    """Regress ``angle`` on ``inputs`` where ``role`` is train, log the loss per role and save the weights.

    The saved weights are the mean training input, one coefficient per input and the intercept.
    """
    normalised = array_to_vector(
        map_tensors(_normalise_lighting, "array<double>", "inputs")
    )
    df = materialize(
        examples.select(
            "role", normalised.alias(FEATURES_COLUMN), col("angle").alias("label")
        )
    )
    train_df = df.filter("role = 'train'")
    model, (mean,) = run_concurrently(
        log.spark,
        lambda: Ridge(penalty).fit(train_df),
        train_df.agg(Summarizer.mean(col(FEATURES_COLUMN))).first,
    )
    metrics = regression_metrics(
        model.transform(df), "label", "prediction", ["role"]
    ).collect()
    log.append((1, row.role, "loss", row.rmse**2) for row in metrics)
    save_weights(
        log.spark,
        checkpoint_dir,
        [mean.toArray(), model.coefficients.toArray(), np.array(model.intercept)],
    )


def predict_angle(inputs: ColumnLike, weights: Weights) -> Column:
    """Predict the angle in radians, strictly between -pi and pi."""
    _, coefficients, intercept = weights
    angle = map_tensors(
        lambda rows: (_normalise_lighting(rows) * coefficients).sum(axis=1) + intercept,
        "double",
        inputs,
    )
    return clip(angle, -MAX_ANGLE, MAX_ANGLE)


def input_saliency(inputs: ColumnLike, weights: Weights) -> Column:
    """Return each input's absolute contribution to the predicted angle, relative to its training mean."""
    mean, coefficients, _ = weights
    return map_tensors(
        lambda rows: np.abs((_normalise_lighting(rows) - mean) * coefficients),
        "array<double>",
        inputs,
    )


def _normalise_lighting(rows: np.ndarray) -> np.ndarray:
    """Normalise each row's brightness and contrast, so dark and bright frames are comparable."""
    return (rows - rows.mean(axis=1, keepdims=True)) / (
        2 * rows.std(axis=1, keepdims=True) + 0.02
    )
