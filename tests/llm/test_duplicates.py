import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.llm import chosen_path, linking, queries, tiles, vector_duplicates
from modelyard.llm.batches import map_groups
from modelyard.llm.components import connected_components
from modelyard.llm.sketches import SketchBatch, sketch_sets
from modelyard.llm.text_duplicates import (
    Resemblance,
    drop_near_duplicates,
    find_near_duplicate_texts,
)
from modelyard.llm.vector_duplicates import SortedPasses, find_near_duplicate_vectors
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    find_connected_components,
    cluster_texts,
    cluster_vectors,
)

TEXTS = "doc_id bigint, text string"
VECTORS = "vec_id bigint, embedding array<double>"


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the task size limits so that a few hundred rows span multiple tasks."""
    monkeypatch.setattr(chosen_path, "TASK_NODE", 100)
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 64)


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame passed to tile or window comparison."""
    counts = []

    def map_groups_spy(df, *args, **kwargs):
        counts.append(df.count())
        return map_groups(df, *args, **kwargs)

    for module in (linking, vector_duplicates):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return counts


def random_walk(length: int, rng: np.random.Generator) -> np.ndarray:
    """Generate unit vectors, each with a cosine similarity of about 0.97 to the previous one."""
    steps = rng.standard_normal((length, 48))
    steps /= np.linalg.norm(steps, axis=1, keepdims=True)
    for i in range(1, length):
        steps[i] = steps[i - 1] + 0.25 * steps[i]
        steps[i] /= np.linalg.norm(steps[i])
    return steps


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, spoke) for spoke in range(100, 400)],
        (7, 7),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    expected = [
        (node, root)
        for node, root in find_connected_components(range(800), edges).items()
        if node != root
    ]
    assert_same_rows(connected_components(table(edges, "a bigint, b bigint")), expected)


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(table, tiny_tasks):
    members = [(0, i, 1, i >= 150) for i in range(400)] + [
        (1, 900, 1, True),
        (1, 901, 1, True),
    ]
    tiled_df = tiles.assign_comparison_tiles(
        table(members, "group int, id bigint, size int, is_settled boolean")
    )
    members_by_tile = defaultdict(list)
    for row in tiled_df.orderBy("id").collect():
        members_by_tile[row.tile, row.is_diagonal].append((row.id, row.block))
    pair_counts = Counter(
        (left_id, right_id)
        for (_, is_diagonal), rows in members_by_tile.items()
        for (left_id, left_block), (right_id, right_block) in combinations(rows, 2)
        if is_diagonal or left_block != right_block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(400), 2) if pair[0] < 150
    )
    assert max(map(len, members_by_tile.values())) < 3 * 64


def test_text_query_matches_brute_force(spark, data_dir, corpus):
    assert_same_rows(
        queries.document_near_duplicates(spark, data_dir), cluster_texts(corpus, 2)
    )


def test_vector_query_matches_brute_force(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_pylist()
    clusters = cluster_vectors(np.array(embeddings["embedding"].to_pylist()))
    expected = [
        (ids[row], n_links, ids[root], kept) for row, n_links, root, kept in clusters
    ]
    assert_same_rows(queries.embedding_near_duplicates(spark, data_dir), expected)


def test_skewed_groups_above_at_and_below_similarity_threshold(table, tiny_tasks):
    rng = random.Random(0)

    def make_variants(prefix: str, count: int, edit_counts: list[int]) -> list[str]:
        edits = [
            set(rng.sample(range(120), rng.choice(edit_counts))) for _ in range(count)
        ]
        return [
            " ".join(
                str(rng.random()) if i in edit else f"{prefix}{i}" for i in range(120)
            )
            for edit in edits
        ]

    shifted_texts = [
        " ".join(f"d{i}" for i in range(start, start + 100))
        for start in range(0, 160, 8)
    ]
    groups = (
        make_variants("a", 300, [0])
        + make_variants("b", 400, [1, 1, 2, 3])
        + make_variants("c", 250, [2, 3, 6])
        + shifted_texts
    )
    texts = dict(enumerate(rng.sample(groups, len(groups))))
    assert_same_rows(
        find_near_duplicate_texts(table(texts.items(), TEXTS)), cluster_texts(texts, 5)
    )


def test_parity_bound_has_no_false_negatives_and_prunes_small_dissimilar_sets():
    elements = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    spans = [
        (shift * size // 18, size)
        for size in (18, 180, 540, 7_200)
        for shift in range(5)
    ]
    sets = [elements[start : start + size] for start, size in spans]
    sketches = SketchBatch(
        pa.record_batch({"sketch": sketch_sets(sets, 0), "size": list(map(len, sets))})
    )
    indices = np.arange(len(sets))
    candidate_mask = sketches.may_reach(indices[:, None], indices, 0.8)
    for i, j in combinations(indices, 2):
        similarity = len(np.intersect1d(sets[i], sets[j])) / len(
            np.union1d(sets[i], sets[j])
        )
        if similarity >= 0.8 or len(sets[i]) < 1_000:
            assert candidate_mask[i, j] == (similarity >= 0.8)


def test_skips_full_comparison_of_texts_sharing_only_a_template(table, compared_rows):
    template = " ".join(f"t{i}" for i in range(144))
    texts = {
        doc_id: " ".join([template, *(f"u{doc_id}x{i}" for i in range(30))])
        for doc_id in range(2_000)
    }
    texts |= {
        5_000 + doc_id: f"{texts[doc_id]} and more" for doc_id in range(0, 2_000, 100)
    }
    duplicates_df = (
        find_near_duplicate_texts(table(texts.items(), TEXTS))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_same_rows(
        duplicates_df, [(doc_id, doc_id - 5_000) for doc_id in texts if doc_id >= 5_000]
    )
    assert sum(compared_rows) < 200


def test_large_sparse_candidate_pool_falls_back_to_per_cell_comparison(
    table, tiny_tasks, compared_rows
):
    def are_equal(items: pa.Array) -> np.ndarray:
        return np.equal.outer(items.to_numpy(), items.to_numpy())

    costs = []
    for count in (1_000, 4_000):
        cells = [
            (start, 0, member, 1)
            for start in range(1, count, 10)
            for member in (0, *range(start, start + 10))
        ]
        items = [
            (item_id, item_id - (item_id % 100 == 5)) for item_id in range(count + 1)
        ]
        input_dfs = table(cells, linking.CELLS_SCHEMA), table(
            items, "id bigint, item bigint"
        )
        assert_same_rows(
            linking.find_verified_components(*input_dfs, are_equal),
            [row for row in items if row[0] != row[1]],
        )
        costs.append(sum(compared_rows) - sum(costs))
    assert costs[1] <= 4.5 * costs[0]


def test_comparison_cost_scales_linearly_with_vector_chain_length(
    table, tiny_tasks, compared_rows
):
    rng, costs = np.random.default_rng(0), []
    for length in (500, 2_000):
        chain = random_walk(length, rng)
        dense_clusters = [
            chain[i] + 0.01 * rng.standard_normal((length // 5, 48)) for i in (100, 400)
        ]
        vectors = rng.permutation(
            np.concatenate([chain, *dense_clusters, chain[95:105]])
        )
        config = SortedPasses(window=64, recall=0.999999)
        result_df = find_near_duplicate_vectors(
            table(enumerate(vectors.tolist()), VECTORS), config
        )
        assert_same_rows(result_df, cluster_vectors(vectors))
        costs.append(sum(compared_rows) - sum(costs))
    assert costs[1] <= 6 * costs[0]


def test_handles_edge_case_texts_ties_duplicates_and_column_name_collisions(table):
    words = [f"w{i}" for i in range(200_000)]
    texts = [
        None,
        None,
        "",
        " \t",
        "One",
        "\vone ",
        "É",
        "é",
        "a b c d e",
        "A b\nc d e f",
        "p q r s",
        "p q r s t",
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                "x y",
                "x y",
                " ".join(words),
                " ".join(words[9_000:]),
                " ".join(words[:99_000]),
            ]
        )
    )
    df = table([*texts.items(), (4, "One"), (None, "one")], TEXTS).selectExpr(
        "*", "1 id", "2 kept", "3 row", "4 key"
    )
    similarity = Resemblance(shingle_words=2)
    expected = cluster_texts(texts, 2)
    assert [doc_id for doc_id, *_, kept in expected if not kept] == [5, 9, 15]
    assert_same_rows(
        find_near_duplicate_texts(df, similarity),
        [*expected, expected[4], (None, 1, None, None)],
    )

    retained_rows = [
        (doc_id, texts[doc_id]) for doc_id, *_, kept in expected if kept
    ] + [(None, "one")]
    assert_same_rows(
        drop_near_duplicates(df, similarity),
        [(*row, 1, 2, 3, 4) for row in retained_rows],
    )
    assert find_near_duplicate_texts(df.limit(0)).collect() == []


def test_vector_links_match_brute_force_for_clusters_larger_than_window(
    table, tiny_tasks
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1_500, 48))
    vectors[:500] = vectors[0] + rng.uniform(0.02, 0.3, (500, 1)) * rng.standard_normal(
        (500, 48)
    )
    vectors[500:600] = vectors[1]
    vectors[600:800] = vectors[800:1_000] + 0.3 * rng.standard_normal((200, 48))
    vectors = rng.permutation(vectors)
    result_df = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), VECTORS),
        SortedPasses(window=16, recall=0.9999),
    )
    assert_same_rows(result_df, cluster_vectors(vectors))


def test_handles_edge_case_vectors_duplicates_and_column_name_collisions(table):
    step = math.acos(0.95)
    arc = [
        [math.cos(angle), math.sin(angle)]
        for angle in (0, step - 1e-9, 2 * step - 2e-9, 3 * step)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    edge_case_rows = [
        (4, [1e300, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [-1.0, -1.0]),
        (6, [-1.0, -1.0]),
        (None, [1.0, 0.0]),
    ]
    df = table(
        [*enumerate(arc), *edge_case_rows, *enumerate(invalid_vectors, 20)], VECTORS
    ).selectExpr("*", "1 id", "2 n_links")
    linked = [
        (0, 2, 0, True),
        (1, 3, 0, False),
        (2, 1, 0, False),
        (4, 2, 0, False),
        (6, 1, 6, True),
        (6, 1, 6, True),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 5, *range(20, 28))]
    assert_same_rows(
        find_near_duplicate_vectors(df), [*linked, *singletons, (None, 0, None, None)]
    )
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("first_text", ["alpha beta", "gamma delta"])
def test_null_id_rows_are_retained_without_affecting_deduplication(table, first_text):
    # Spark hashes null to 42, so an all-null row could collide with doc_id 42.
    rows = [
        (None, None),
        (None, None),
        (None, "gamma delta"),
        (1, first_text),
        (42, "gamma delta"),
    ]
    deduplicated_df = drop_near_duplicates(table(rows, TEXTS))
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        rows if first_text == "alpha beta" else rows[:-1]
    )


def test_duplicate_id_resolution_is_independent_of_row_order(table, without_broadcasts):
    rows = [
        (1, None, "a"),
        (1, "two", "a"),
        *[(1, "one", "c")] * 50,
        (1, "one", "b"),
        (2, "one", "a"),
        (3, "", "a"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = drop_near_duplicates(
            table(ordered_rows, "doc_id bigint, text string, row string")
        )
        assert sorted(map(tuple, deduplicated_df.collect())) == [
            (1, "one", "b"),
            (3, "", "a"),
        ]
