from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from modelyard.operators import splits
from modelyard.operators.encoding import add_balanced_weights
from tests.comparison import collect_column, collect_rows


@pytest.mark.parametrize("rows, expected", [(7, [0, 0, 0, 1, 1, 2, 2]), (2, [0, 1])])
def test_kfold_assigns_remainder_to_first_folds(spark, rows, expected):
    assert (
        collect_column(
            splits.kfold(spark.range(0, 10 * rows, 10), ["id"], 3), "fold", "id"
        )
        == expected
    )


def test_random_split_has_exact_size_and_ignores_partitioning_and_row_order(spark):
    first = sorted(
        collect_rows(
            splits.random_split(spark.range(1_000, numPartitions=2), "id", 0.07, seed=1)
        )
    )
    second = sorted(
        collect_rows(
            splits.random_split(spark.range(999, -1, -1, 7), "id", 0.07, seed=1)
        )
    )
    holdout_ids = [row_id for row_id, _, role in first if role == "valid"]
    assert first == second
    assert sorted(position for _, position, _ in first) == list(range(1_000))
    assert len(holdout_ids) == 70
    assert 20 < sum(row_id < 500 for row_id in holdout_ids) < 50


def test_stratified_holdout_and_folds_preserve_class_proportions(spark):
    df = spark.range(203).withColumn(
        "label", when(col("id") < 2, 9).when(col("id") < 50, 1).otherwise(2)
    )
    rows = collect_rows(
        splits.stratified_split(df, "id", "label", 0.1, folds=5, seed=0)
    )
    assert Counter(
        label for _, label, role, fold in rows if role == "holdout" and fold is None
    ) == {1: 5, 2: 16}
    for labels in ({1}, {2}, {1, 2, 9}):
        fold_sizes = Counter(
            fold for _, label, role, fold in rows if role == "train" and label in labels
        )
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )

    fold_sizes_df = (
        splits.stratified_kfold(df, "id", "label", 5, seed=0)
        .filter("label = 1")
        .groupBy("fold")
        .count()
    )
    assert sorted(size for _, size in collect_rows(fold_sizes_df)) == [9, 9, 10, 10, 10]


def test_stratified_holdout_handles_skewed_high_cardinality_labels(
    spark, without_broadcasts
):
    df = spark.range(9_000).selectExpr("id", "if(id < 3000, -1, id % 2500) AS label")
    rows = collect_rows(
        splits.stratified_split(df, "id", "label", 0.3, folds=4, seed=0)
    )
    class_sizes = Counter(label for _, label, *_ in rows)
    quotas = Counter({label: size * 3 // 10 for label, size in class_sizes.items()})
    quotas.update(
        sorted(class_sizes, key=lambda label: (-(class_sizes[label] * 3 % 10), label))[
            : 2_700 - quotas.total()
        ]
    )
    assert Counter(label for _, label, role, _ in rows if role == "holdout") == quotas
    assert Counter(fold for *_, fold in rows) == {
        None: 2_700,
        **dict.fromkeys(range(4), 1_575),
    }


def test_balanced_weights_handle_skewed_high_cardinality_labels_with_nulls(
    spark, without_broadcasts
):
    df = spark.range(9_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, -1, id % 2500), 7) AS label"
    )
    rows = collect_rows(add_balanced_weights(df, "label"))
    class_sizes = Counter(label for _, label, _ in rows)
    assert len(rows) == 9_000 and len(class_sizes) == 2_501 and None in class_sizes
    assert [weight for *_, weight in rows] == pytest.approx(
        [9_000 / (2_501 * class_sizes[label]) for _, label, _ in rows]
    )


def test_balanced_weights_count_only_rows_matching_condition(table):
    df = table(
        [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "c")], "id int, label string"
    )
    assert collect_column(
        add_balanced_weights(df, "label", col("id") < 4), "weight", "id"
    ) == [0.75, 0.75, 1.5, 1.5, None]
    assert (
        collect_column(add_balanced_weights(df, "label", lit(False)), "weight", "id")
        == [1.0] * 5
    )


@pytest.mark.parametrize(
    "start, stop, expected",
    [(1, 3, [7, 14]), (3, None, [21, 28]), (3, 99, [21, 28]), (9, 11, [])],
)
def test_row_range_slices_by_position_not_id(spark, start, stop, expected):
    assert (
        collect_column(
            splits.row_range(spark.range(0, 35, 7), "id", start, stop), "id", "id"
        )
        == expected
    )


def test_tail_split_caps_validation_size(spark):
    roles = collect_column(
        splits.tail_split(spark.range(10), ["id"], 0.5, at_most=2), "role", "id"
    )
    assert roles == ["train"] * 8 + ["valid"] * 2


def test_epoch_batches_reshuffle_all_rows_after_first_epoch(spark):
    rows = collect_rows(
        splits.epoch_batches(spark.range(70), "id", size=32, epochs=3, seed=0).orderBy(
            "batch", "slot"
        )
    )
    ids_by_epoch = [
        [row_id for row_id, epoch, *_ in rows if epoch == target_epoch]
        for target_epoch in range(3)
    ]
    assert ids_by_epoch[0] == list(range(64))
    assert [len(set(ids)) for ids in ids_by_epoch] == [64] * 3
    assert ids_by_epoch[1] != ids_by_epoch[2] and max(ids_by_epoch[1]) >= 64


def test_cyclic_batches_wrap_around(spark):
    batches = splits.cyclic_batches(
        splits.number_rows(spark.range(3), ["id"]), size=2, steps=4
    )
    assert [row[0] for row in collect_rows(batches.orderBy("step", "slot"))] == [
        0,
        1,
        2,
        0,
        1,
        2,
        0,
        1,
    ]
