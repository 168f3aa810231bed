"""Shared helpers for embedding operators: vector validation, cosine similarity and random projections."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from modelyard.functions.tensors import to_numpy


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or zero, or contains a null or non-finite element."""
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector`` from the rows with a non-null id and a valid vector."""
    rows = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    return rows.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


class VectorBatch:
    """A batch of double-precision vectors of the same dimension.

    Each is scaled by a power of two, which prevents norm overflow and leaves cosine similarities exactly unchanged.
    """

    def __init__(self, column: pa.Array):
        values = to_numpy(column).astype(np.float64)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.dimension = values.shape[1]

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: slice = slice(None), columns: slice = slice(None)
    ) -> np.ndarray:
        """Return the pairwise cosine similarity matrix, or a slice of it."""
        return (
            self.values[rows]
            @ self.values[columns].T
            / np.outer(self.norms[rows], self.norms[columns])
        )


def random_directions(count: int, dimension: int, seed: int) -> np.ndarray:
    """Generate random unit vectors in orthogonal blocks, for less redundant projections than independent sampling."""
    rng = np.random.default_rng(seed)
    block_size = min(count, dimension)
    blocks = [
        np.linalg.qr(rng.standard_normal((dimension, block_size)))[0].T
        for _ in range(math.ceil(count / block_size))
    ]
    return np.concatenate(blocks)[:count]
