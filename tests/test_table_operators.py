"""Tests for cleaning, encoding, profiling, wide tables, text vectors and metrics on small inline DataFrames."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col

from modelyard.operators import encoding, metrics
from modelyard.sources.model_store import load_model, save_model
from tests.comparison import assert_same_rows, collect_column

NAN = math.nan


def test_loaded_pipeline_uses_latest_saved_model(spark, table, tmp_path):
    schema = "id int, price double, colour string, code string"
    train_df = table(
        [(0, 1.0, "b", "2"), (1, 3.0, "a", "10"), (2, math.inf, None, None)], schema
    )
    pipeline = Pipeline(
        stages=[
            encoding.MeanImputer(["price"]),
            encoding.ModeImputer(["colour"]),
            encoding.LabelEncoder(["code"]),
        ]
    )
    save_model(
        spark, str(tmp_path), PipelineModel([encoding.ImputerModel({"price": -1.0})])
    )
    save_model(spark, str(tmp_path), pipeline.fit(train_df))
    test_df = table(
        [(0, NAN, None, "2"), (1, 9.0, "z", None), (2, None, "b", "unseen")], schema
    )
    assert_same_rows(
        load_model(spark, str(tmp_path), PipelineModel).transform(test_df),
        [(0, 2.0, "a", "2", 1), (1, 9.0, "z", None, 2), (2, 2.0, "b", "unseen", None)],
    )


def test_dummy_pages_cover_all_categories(spark):
    pages = list(
        encoding.iter_dummy_pages(
            spark.range(5).withColumn("c", col("id")), ["c"], page_size=2
        )
    )
    assert [page.columns for page in pages] == [
        ["id", "c_0", "c_1"],
        ["id", "c_2", "c_3"],
        ["id", "c_4"],
    ]
    assert collect_column(pages[1], "c_3", "id") == [0, 0, 0, 1, 0]


def test_dummy_columns_avoid_name_collisions(table):
    (dummies_df,) = encoding.iter_dummy_pages(
        table(enumerate(["A", "a", "a.", None]), "id int, c string"), ["c"]
    )
    assert dummies_df.columns == ["id", "c_A", "c_a__2", "c_a_"]
    assert_same_rows(
        dummies_df, [(0, 1, 0, 0), (1, 0, 1, 0), (2, 0, 0, 1), (3, 0, 0, 0)]
    )


def test_max_scaling_uses_the_signed_maximum(table):
    scaled_df = encoding.max_scale(
        table([(-8, 0), (2, -3)], "a int, b int"), ["a", "b"]
    )
    assert_same_rows(scaled_df, [(-4.0, None), (1.0, None)])


def test_target_bins_ignore_duplicate_values(table):
    binned_df = encoding.add_target_bins(
        table(enumerate([1, 1, 1, 2, 3, 4, 5]), "id int, y int"), "y", [2, 9]
    )
    assert collect_column(binned_df, "class_2", "id") == [0, 0, 0, 0, 1, 1, 1]
    assert collect_column(binned_df, "class_9", "id") == [8] * 7


def test_auc_gives_ties_half_credit_and_requires_both_classes(table):
    df = table(
        [("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9), ("b", 1, 0.3)],
        "g string, y int, p double",
    )
    assert_same_rows(
        metrics.roc_auc(df, "y", "p", ["g"]), [("a", 2, 2, 0.875), ("b", 1, 0, None)]
    )


def test_macro_f1_includes_classes_that_are_never_predicted(table):
    df = table([(0, 0), (0, 1), (1, 1), (2, 1)], "y int, p int")
    assert_same_rows(metrics.macro_f1(df, "y", "p"), [(7 / 18,)])
