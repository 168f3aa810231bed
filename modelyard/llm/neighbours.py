"""Approximate nearest neighbour search by counting collisions in query-centred windows.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015). Vectors are sorted along each projection. A vector collides with a query whenever it falls in a
window around the query's projection, and vectors with enough collisions are verified. Widening the windows
searches a larger radius in the same arrays, which avoids rehashing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from modelyard.llm.vectors import VectorBatch, select_valid_vectors, random_directions

# Each task indexes one shard of about this many vector components and projections, or fewer to use all cores.
VALUES_PER_SHARD = 2**21
MIN_ROWS_PER_SHARD = 2_000
# Distances are measured between unit vectors, so they never exceed the diameter of the unit sphere.
FIRST_RADIUS = 0.25
RADIUS_GROWTH = 2.0
DIAMETER = 2.0
CALIBRATION_DRAWS = 2_000


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    projections: int = 128,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` cosine neighbours as ``query_id``, ``rank``, ``neighbour_id`` and exact ``score``.

    Every row is indexed, and a true neighbour is found with probability at least ``recall``. The corpus is
    hash-partitioned by id, so clusters of similar vectors do not cause skew. Each shard is indexed once, and queries
    are replicated to every shard.

    Rows with the query's own id or a different dimension are excluded. Ties go to the smaller id, and neighbours are
    deduplicated by id, keeping the highest score. A query with fewer than ``k`` candidates returns them all. Rows
    without an id or a valid non-zero vector are dropped, the result is empty if either input is empty, and other
    columns are ignored.
    """
    valid_corpus = select_valid_vectors(corpus, id_column, vector)
    valid_queries = select_valid_vectors(queries, id_column, vector)
    row_count, value_count = corpus.agg(
        count("*"), zeroifnull(F.sum(array_size(vector) + projections))
    ).first()
    parallelism = min(
        row_count // MIN_ROWS_PER_SHARD,
        corpus.sparkSession.sparkContext.defaultParallelism,
    )
    num_shards = max(1, parallelism, math.ceil(value_count / VALUES_PER_SHARD))

    sharded_corpus = valid_corpus.selectExpr(
        "*", f"int(pmod(xxhash64(id), {num_shards})) AS shard", "false AS is_query"
    )
    replicated_queries = valid_queries.select(
        "*", explode(sequence(lit(0), lit(num_shards - 1))), lit(True)
    )
    partitioned_df = (
        sharded_corpus.union(replicated_queries)
        .repartitionById(num_shards, "shard")
        .withColumn("dimension", size("vector"))
    )
    search = CollisionSearch(k, recall, projections, seed)
    schema = "query_id bigint, neighbour_id bigint, score double"
    shard_results = partitioned_df.sortWithinPartitions(
        "dimension", "is_query", "id"
    ).mapInArrow(search.answer, schema)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    best_scores = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "neighbour_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = best_scores.select(
        "query_id",
        row_number().over(rank_window).alias("rank"),
        "neighbour_id",
        "score",
    )
    return ranked_df.filter(col("rank") <= k)


class HashFamily:
    """LSH parameters: projection directions, window half-``width`` per unit of radius, and collision threshold.

    A row becomes a candidate once its collision count reaches the threshold, which is calibrated so that a ``recall``
    fraction of the points at exactly the search radius reach it.
    """

    def __init__(self, projections: int, dimension: int, recall: float, seed: int):
        self.directions = random_directions(projections, dimension, seed)
        self.width = 1 / math.sqrt(dimension)
        offsets = np.random.default_rng(seed + 1).standard_normal(
            (dimension, CALIBRATION_DRAWS)
        )
        collisions = (
            np.abs(self.directions @ offsets)
            <= self.width * np.linalg.norm(offsets, axis=0)
        ).sum(axis=0)
        self.threshold = int(np.quantile(collisions, 1 - recall, method="lower"))


class CollisionIndex:
    """One sorted array per projection, offset and concatenated so that one ``searchsorted`` call covers them all."""

    def __init__(self, unit_vectors: np.ndarray, family: HashFamily):
        self.family, self.size = family, len(unit_vectors)
        self.shifts = 4 * DIAMETER * np.arange(len(family.directions))
        projected = family.directions @ unit_vectors.T + self.shifts[:, None]
        order = np.argsort(projected, axis=1)
        self.rows = order.ravel()
        self.places = np.take_along_axis(projected, order, axis=1).ravel()


class QueryWindows:
    """A query's search window on each projection of an index, and the running collision count for each row."""

    def __init__(self, index: CollisionIndex, unit_vector: np.ndarray):
        self.index = index
        self.centres = index.family.directions @ unit_vector + index.shifts
        self.low = self.high = np.searchsorted(index.places, self.centres).tolist()
        self.collisions = np.zeros(index.size, np.int64)

    def widen(self, radius: float) -> np.ndarray:
        """Widen the windows to ``radius``, count the new collisions, and return a mask of the candidate rows."""
        index = self.index
        half_width = radius * self.index.family.width
        low = np.searchsorted(index.places, self.centres - half_width).tolist()
        high = np.searchsorted(
            index.places, self.centres + half_width, side="right"
        ).tolist()
        new_collisions = np.concatenate(
            [
                index.rows[start:end]
                for start, end in zip(low + self.high, self.low + high)
            ]
        )
        self.collisions += np.bincount(new_collisions, minlength=index.size)
        self.low, self.high = low, high
        return self.collisions >= (index.family.threshold if radius < DIAMETER else 0)


class Shard(NamedTuple):
    ids: np.ndarray
    vectors: VectorBatch
    index: CollisionIndex


@dataclass(frozen=True)
class CollisionSearch:
    k: int
    recall: float
    projections: int
    seed: int

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every query's nearest neighbours within one shard.

        For each dimension, corpus rows must precede the queries and be sorted by id.
        """
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["dimension"]).run_ends.to_pylist()]
            )
        )
        for dimension, dimension_chunks in groupby(
            chunks, lambda chunk: chunk["dimension"][0].as_py()
        ):
            corpus_batches, shard = [], None
            for chunk in dimension_chunks:
                corpus_count = chunk["is_query"].false_count
                corpus_batches += [chunk[:corpus_count]] if corpus_count else []
                if corpus_batches and corpus_count < len(chunk):
                    shard = shard or self._indexed(
                        pa.concat_batches(corpus_batches), dimension
                    )
                    yield self._search_all(shard, chunk[corpus_count:])

    def _indexed(self, rows: pa.RecordBatch, dimension: int) -> Shard:
        vectors = VectorBatch(rows["vector"])
        family = HashFamily(self.projections, dimension, self.recall, self.seed)
        return Shard(
            rows["id"].to_numpy(), vectors, CollisionIndex(vectors.units(), family)
        )

    def _search_all(self, shard: Shard, queries: pa.RecordBatch) -> pa.RecordBatch:
        ids = queries["id"].to_numpy()
        vectors = VectorBatch(queries["vector"])
        rows, scores = zip(
            *map(partial(self._search, shard), ids, vectors.values, vectors.norms)
        )
        columns = [
            np.repeat(ids, list(map(len, rows))),
            shard.ids[np.concatenate(rows)],
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, ["query_id", "neighbour_id", "score"])

    def _search(
        self, shard: Shard, query_id: int, query: np.ndarray, norm: float
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k row indices and scores, growing the radius until it covers the k-th nearest verified row."""
        windows = QueryWindows(shard.index, query / norm)
        vectors = shard.vectors
        unverified = shard.ids != query_id
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = FIRST_RADIUS
        while True:
            new_candidates = np.flatnonzero(windows.widen(radius) & unverified)
            unverified[new_candidates] = False
            dot_products = (vectors.values[new_candidates] * query).sum(axis=1)
            rows = np.concatenate([rows, new_candidates])
            scores = np.concatenate(
                [scores, dot_products / (vectors.norms[new_candidates] * norm)]
            )
            order = np.lexsort((rows, -scores))
            top_k = order[
                np.sort(np.unique(shard.ids[rows[order]], return_index=True)[1])[
                    : self.k
                ]
            ]
            rows, scores = rows[top_k], scores[top_k]
            required_radius = (
                math.sqrt(2 - 2 * np.clip(scores[-1], -1, 1))
                if len(rows) == self.k
                else DIAMETER
            )
            if required_radius <= radius:
                return rows, scores
            radius = min(required_radius, radius * RADIUS_GROWTH)
