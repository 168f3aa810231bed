import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.llm import neighbours, queries
from modelyard.llm.neighbours import (
    CollisionIndex,
    HashFamily,
    QueryWindows,
    find_nearest_neighbours,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import cosines

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    exact_scores = cosines(vectors)
    assert [score for *_, score in results] == pytest.approx(
        [exact_scores[query, row] for query, _, row, _ in results], abs=1e-12
    )
    np.fill_diagonal(exact_scores, -2)
    ground_truth = {
        (query, row)
        for query in range(0, len(vectors), 50)
        for row in np.argsort(-exact_scores[query])[:5].tolist()
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(query, row) for query, _, row, _ in results}) / len(
        ground_truth
    )


def test_recall_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    results = collect_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert (
        compute_recall(results, np.array(embeddings["embedding"].to_pylist())) >= 0.95
    )


def test_recall_across_shards_with_skewed_data(table, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 5_000)
    vectors = np.random.default_rng(0).standard_normal((3_000, 16))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert (
        compute_recall(
            collect_rows(find_nearest_neighbours(df.filter("vec_id % 50 = 0"), df)),
            vectors,
        )
        >= 0.95
    )


def test_radius_expansion_counts_collisions_exactly_and_prunes_most_rows():
    unit_vectors = np.random.default_rng(0).standard_normal((2_000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    family = HashFamily(128, 64, 0.97, seed=1)
    windows = QueryWindows(CollisionIndex(unit_vectors, family), unit_vectors[0])
    for radius in (0.25, 0.5, 1.0):
        candidates = windows.widen(radius)
        collision_mask = (
            np.abs((unit_vectors - unit_vectors[0]) @ family.directions.T)
            <= radius * family.width
        )
        assert (windows.collisions == collision_mask.sum(axis=1)).all()
    assert 0 < candidates.mean() < 0.05


def test_handles_edge_case_vectors_ties_duplicates_and_column_name_collisions(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (4, [1e300, 0.0]),
        (4, [1e300, 0.0]),
        (5, [-1e-300, 0.0]),
        (6, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    df = table(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)],
        VECTOR_SCHEMA,
    ).selectExpr("*", "1 id", "2 score")
    query_df = df.filter("vec_id IN (0, 6) OR vec_id >= 20")
    assert_same_rows(
        find_nearest_neighbours(query_df, df),
        [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 5, -1.0)],
    )
    assert (
        find_nearest_neighbours(query_df, df.limit(0)).collect()
        == find_nearest_neighbours(df.limit(0), df).collect()
        == []
    )
