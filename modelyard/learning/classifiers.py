"""Linear and fully connected image classifiers."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame

from modelyard.functions.columns import ColumnLike
from modelyard.functions.pixels import ImageShape, correlate
from modelyard.functions.tensors import map_tensors
from modelyard.learning.blocks import Block, Blocks
from modelyard.operators.pictures import elementwise_mean
from modelyard.sources.metric_log import MetricLog
from modelyard.sources.model_store import Weights, save_model

ORIENTATION_BINS = 8
POOLING_GRIDS = (1, 2, 4)


def edge_histograms(planes: ColumnLike, shape: ImageShape) -> Column:
    """Compute histograms of oriented gradients (HOG; Dalal and Triggs, 2005) from channels-first images.

    Histograms are pooled over coarse grids centred on the edges' centre of mass, so the features describe an object's
    outline regardless of its colour and position. They substitute for the first layers of a convolutional network.
    """

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        stack = values.reshape(-1, shape.height, shape.width).astype(float)
        batch_shape = (len(values), -1, *shape[:2])
        gradient = correlate(stack, (1, 2, 1), (-1, 0, 1)) + 1j * correlate(
            stack, (-1, 0, 1), (1, 2, 1)
        )
        # Squaring doubles the angles, so opposite gradients in different channels add up instead of cancelling.
        squared = (gradient * gradient).reshape(batch_shape).sum(axis=1)
        energy = np.abs(squared) / np.maximum(
            np.abs(squared).sum(axis=(1, 2), keepdims=True), 1e-12
        )
        offset = (
            np.angle(squared)[..., None] * ORIENTATION_BINS / (2 * np.pi)
            - np.arange(ORIENTATION_BINS)
        ) % ORIENTATION_BINS
        votes = energy[..., None] * np.maximum(
            1 - np.minimum(offset, ORIENTATION_BINS - offset), 0
        )
        pooled = []
        for cells in POOLING_GRIDS:
            weights_y = _cell_weights(energy.sum(axis=2), cells)
            weights_x = _cell_weights(energy.sum(axis=1), cells)
            pooled.append(
                np.einsum(
                    "nixd,njx->nijd",
                    np.einsum("nyxd,niy->nixd", votes, weights_y),
                    weights_x,
                )
            )
        return np.sqrt(
            np.hstack([histogram.reshape(len(values), -1) for histogram in pooled])
        )

    return map_tensors(compute_histograms, "array<double>", planes)


def _cell_weights(mass: np.ndarray, cells: int) -> np.ndarray:
    """Soft-assign each pixel row or column to ``cells`` pooling cells that span the bulk of ``mass``."""
    coords = np.arange(mass.shape[1])
    centre = (mass * coords).sum(axis=1, keepdims=True)
    spread = np.sqrt((mass * (coords - centre) ** 2).sum(axis=1, keepdims=True)) + 1
    cell_coords = ((coords - centre) / (3 * spread) + 0.5) * cells - 0.5
    return np.maximum(
        1
        - np.abs(
            cell_coords.clip(0, cells - 1)[:, None, :] - np.arange(cells)[:, None]
        ),
        0,
    )


def fit_softmax(
    train_df: DataFrame, log: MetricLog, steps: int = 40, penalty: float = 0.01
) -> LogisticRegressionModel:
    """Fit multinomial logistic regression on ``features`` and ``label``, logging the training loss per step."""
    model = LogisticRegression(
        family="multinomial", maxIter=steps, regParam=penalty
    ).fit(train_df)
    log.append_curve("train", "loss", model.summary.objectiveHistory)
    return model


def fit_dense_network(
    train_df: DataFrame,
    layers: Sequence[int],
    steps: int,
    checkpoint_every: int,
    log: MetricLog,
    checkpoint_dir: str,
) -> MultilayerPerceptronClassificationModel:
    """Fit a multilayer perceptron, logging the loss and saving a checkpoint every ``checkpoint_every`` steps."""
    network = MultilayerPerceptronClassifier(layers=list(layers), seed=0, tol=1e-9)
    for completed_steps in range(0, steps, checkpoint_every):
        model = network.setMaxIter(min(checkpoint_every, steps - completed_steps)).fit(
            train_df
        )
        # Skip the initial loss, which repeats the final loss of the previous checkpoint interval.
        log.append_curve(
            "train",
            "loss",
            model.summary().objectiveHistory[1:],
            first_step=completed_steps + 1,
        )
        save_model(train_df.sparkSession, checkpoint_dir, model)
        network.setInitialWeights(model.weights)
    return model


def softmax_gradient_descent(
    examples: Blocks,
    num_features: int,
    num_classes: int,
    steps: int,
    learning_rate: float,
    divisor: float = 1.0,
) -> Iterator[tuple[Weights, dict[str, tuple[float, float]]]]:
    """Run full-batch gradient descent from zero-initialised weights, with one pass over the data per step.

    The columns of ``examples`` are ``is_training``, the raw inputs and the label. Yields the weights and each
    non-empty split's mean cross-entropy and accuracy, first for the untrained model and then after each step.
    """

    def sum_metrics_and_gradients(blocks: Iterator[Block], weights: Weights) -> Block:
        metrics = np.zeros((2, 3))
        gradients = [np.zeros_like(array) for array in weights]
        for is_training, values, labels in blocks:
            for split_idx, mask in enumerate((is_training, ~is_training)):
                if count := mask.sum():
                    scaled = values[mask] / divisor
                    logits = scaled @ weights[0] + weights[1]
                    log_probs = logits - np.logaddexp.reduce(
                        logits, axis=1, keepdims=True
                    )
                    one_hot = labels[mask, None] == np.arange(num_classes)
                    metrics[split_idx] += (
                        count,
                        -log_probs[one_hot].sum(),
                        np.sum(logits.argmax(axis=1) == labels[mask]),
                    )
                    if split_idx == 0:
                        errors = np.exp(log_probs) - one_hot
                        gradients[0] += scaled.T @ errors
                        gradients[1] += errors.sum(axis=0)
        return [metrics, *gradients]

    weights = [np.zeros((num_features, num_classes)), np.zeros(num_classes)]
    for _ in range(steps + 1 if examples.row_count else 0):
        metrics, *gradients = examples.sum(sum_metrics_and_gradients, weights)
        if not metrics[0, 0]:
            return
        by_split = zip(("train", "valid"), metrics.tolist())
        yield weights, {
            split: (loss / count, correct / count)
            for split, (count, loss, correct) in by_split
            if count
        }
        weights = [
            array - learning_rate * gradient / metrics[0, 0]
            for array, gradient in zip(weights, gradients)
        ]


def nearest_centroid_scores(
    train_df: DataFrame, column: str, label: str, num_classes: int, num_features: int
) -> Column:
    """Score each zero-based class as minus half the squared distance from ``column`` to the class centroid.

    Classes with no training rows use the zero vector as their centroid.
    """
    centroids = np.zeros((num_classes, num_features))
    labelled_df = train_df.filter(train_df[label].between(0, num_classes - 1))
    for class_id, centroid in elementwise_mean(labelled_df, column, [label]).collect():
        centroids[class_id] = centroid

    def score(rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [-np.square(rows - centroid).sum(axis=1) / 2 for centroid in centroids]
        )

    return map_tensors(score, "array<double>", column)
