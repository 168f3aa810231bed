"""Versioned checkpoints of fitted models. Loading restores the latest complete checkpoint."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from modelyard.sources.filesystem import read_bytes, write_bytes
from modelyard.sources.versions import latest, new_version

Weights = list[np.ndarray]


def save_model(spark: SparkSession, path: str, model: MLWritable) -> None:
    """Save an MLlib model or fitted pipeline as a new checkpoint version."""
    with new_version(spark, path) as version_dir:
        model.write().session(spark).save(f"{version_dir}/model")


def load_model[Loaded: MLReadable](
    spark: SparkSession, path: str, model_class: type[Loaded]
) -> Loaded:
    return model_class.load(f"{latest(spark, path)}/model")


def save_weights(spark: SparkSession, path: str, weights: Sequence[np.ndarray]) -> None:
    """Save a list of weight arrays as a new checkpoint version."""
    archive = io.BytesIO()
    np.savez(archive, *weights)
    with new_version(spark, path) as version_dir:
        write_bytes(spark, f"{version_dir}/weights.npz", archive.getvalue())


def load_weights(spark: SparkSession, path: str) -> Weights:
    with np.load(
        io.BytesIO(read_bytes(spark, f"{latest(spark, path)}/weights.npz"))
    ) as archive:
        return [archive[name] for name in archive.files]
