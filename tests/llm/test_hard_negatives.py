"""Compare hard-negative mining with a sort-based reference that uses arbitrary-precision integers."""

import numpy as np
import pytest

from modelyard.llm import hard_negatives
from modelyard.llm.hard_negatives import Mining, mine_hard_negatives
from modelyard.llm.heaps import EMPTY_SLOT, TopKHeaps
from modelyard.llm.queries import hard_negative_triplets
from modelyard.llm.strassen import inner_products
from modelyard.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import mine_triplets

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (7, 13, 5), (33, 17, 64), (64, 64, 64), (3, 5, 0)]
)
def test_strassen_matches_matmul_for_arbitrary_shapes(shape):
    rng, (num_rows, num_cols, dim) = np.random.default_rng(0), shape
    left = rng.integers(-999, 999, (num_rows, dim))
    right = rng.integers(-999, 999, (num_cols, dim + 3))
    assert np.array_equal(
        inner_products(left, right, leaf_size=2), left @ right[:, :dim].T
    )


def test_inner_products_are_exact_despite_intermediate_overflow():
    left = right = np.array([[2**31 - 1, 1], [-3, 2**31 - 5]])
    assert (
        inner_products(left, right, leaf_size=1).tolist()
        == (left.astype(object) @ right.T).tolist()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_heaps_retain_top_k_regardless_of_tile_order(size):
    rng = np.random.default_rng(size)
    heaps = TopKHeaps(6, size)
    scores = np.where(
        rng.random((6, 40)) < np.linspace(0, 1, 6)[:, None],
        rng.integers(-3, 3, (6, 40)),
        EMPTY_SLOT,
    )
    for tile in np.sort(rng.permutation(40).reshape(5, 8)):
        heaps.absorb(np.arange(6), scores[:, tile], tile - 20)
    top_k = [
        sorted(
            (-int(score), i - 20) for i, score in enumerate(row) if score != EMPTY_SLOT
        )[:size]
        for row in scores
    ]
    expected = [
        (heap, candidate_id, -score)
        for heap, entries in enumerate(top_k)
        for score, candidate_id in entries
    ]
    assert sorted(zip(*heaps.entries())) == sorted(expected)


def test_triplet_query_matches_brute_force(spark, data_dir):
    embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding", "vec_id % 3 AS label"
    )
    rows = collect_rows(embeddings)
    expected = mine_triplets([row for row in rows if row[0] % 50 == 0], rows)
    assert len(expected) > 100
    assert_same_rows(hard_negative_triplets(embeddings), expected)


def test_sharded_mining_handles_ties_skew_and_mixed_dimensions(table, monkeypatch):
    for name, value in {
        "SHARD_VALUES": 5_000,
        "TILE_ANCHORS": 32,
        "TILE_CANDIDATES": 37,
    }.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    vectors = [
        rng.integers(-2, 4, rng.choice([0, 3, 40, 40, 40])) / 2 for _ in range(600)
    ]
    vectors[::3] = [np.ones(40) / 2] * 200
    rows = [
        (i - 50, vector.tolist(), int(rng.choice([0, 0, 1, 2])))
        for i, vector in enumerate(vectors)
    ]
    config = Mining(
        positives=4, negatives=6, lowest_percent=20, highest_percent=100, scale=2
    )
    triplets_df = mine_hard_negatives(
        table(rows[::7], SCHEMA), table(rows, SCHEMA), config
    )
    assert_same_rows(triplets_df, mine_triplets(rows[::7], rows, config))


def test_skips_invalid_rows_and_deduplicates_ids(table):
    valid_rows = [
        (0, [1.0], 0),
        (1, [1.0], 0),
        (2, [0.5], 1),
        (3, [0.949], 1),
        (4, [0.96], 1),
        (5, [0.499], 1),
    ]
    invalid_rows = [
        (6, None, 1),
        (7, [0.7, None], 1),
        (8, [0.7, np.nan], 1),
        (9, [0.7, np.inf], 1),
        (10, [0.7, 1e300], 1),
    ]
    duplicate_and_null_rows = [
        valid_rows[0],
        valid_rows[2],
        (2, [0.9], 1),
        (11, [0.7], None),
        (None, [0.7], 1),
    ]
    df = table(valid_rows + invalid_rows + duplicate_and_null_rows, SCHEMA).selectExpr(
        "*", "'x' AS id", "1 AS vector", "2 AS shard", "3 AS rank"
    )
    expected = [(0, 1, 1, 3, 256 * 256, 256 * 242), (0, 1, 2, 2, 256 * 256, 256 * 128)]
    assert_same_rows(hard_negative_triplets(df), expected)
    assert (
        hard_negative_triplets(df.limit(0)).count()
        == mine_hard_negatives(df, df.limit(0)).count()
        == 0
    )


def test_score_bounds_are_exact_beyond_double_precision(table):
    large_value = 2.0**30
    rows = [
        (0, [large_value, 1.0], 0),
        (1, [large_value, 1.0], 0),
        *[(i + 2, [large_value / 2, float(i)], 1) for i in range(2)],
    ]
    triplets_df = mine_hard_negatives(
        table(rows[:1], SCHEMA), table(rows, SCHEMA), Mining(scale=1)
    )
    assert_same_rows(triplets_df, [(0, 1, 1, 3, 2**60 + 1, 2**59 + 1)])
