"""Batch inference with non-Spark models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column

from modelyard.functions.columns import ColumnLike
from modelyard.functions.tensors import map_tensors

# A predictor returns one prediction per row of its input matrix. A loader builds the predictor inside a task.
Predictor = Callable[[np.ndarray], np.ndarray]
ModelLoader = Callable[[], Predictor]


def batch_score(
    inputs: ColumnLike, load_model: ModelLoader, return_type: str, batch_size: int = 128
) -> Column:
    """Return the model's prediction for every row, including those in a final partial batch.

    Each task loads the model once, so non-serialisable models such as ONNX Runtime sessions are supported.
    """
    model_cache: list[Predictor] = []

    def score(rows: np.ndarray) -> np.ndarray:
        if not model_cache:
            model_cache.append(load_model())
        return np.concatenate(
            [
                model_cache[0](rows[i : i + batch_size])
                for i in range(0, len(rows), batch_size)
            ]
        )

    return map_tensors(score, return_type, inputs)
