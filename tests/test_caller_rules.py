"""Test that user-defined rules receive exact values and process many groups per call."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from modelyard.operators.custom import (
    GROUP,
    Aggregate,
    aggregate_groups,
    apply_row_rule,
    make_per_group_reducer,
)
from tests.comparison import assert_same_rows, collect_rows

FLOAT64_EXACT_INT_LIMIT = 2**53


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(GROUP)[["total"]].sum()


SUM_AGGREGATE = Aggregate(add_up, add_up, "total bigint")


def test_applies_custom_row_rule_and_per_group_reducers(spark):
    df = spark.range(0, 1_000, 1, 5).withColumn("key", when(col("id") > 0, "hot"))
    doubled_df = apply_row_rule(
        df, "twice", lambda rows: rows["id"] * 2, ["id"], "bigint"
    )
    reducers = make_per_group_reducer(
        lambda rows: {"total": rows.twice.sum()}
    ), make_per_group_reducer(lambda partial_sums: {"total": partial_sums.total.sum()})
    assert_same_rows(
        aggregate_groups(doubled_df, ["key"], Aggregate(*reducers, "total long")),
        [("hot", 999_000), (None, 0)],
    )


def test_nullable_bigints_preserve_precision(table):
    df = table(
        [
            (FLOAT64_EXACT_INT_LIMIT,),
            (FLOAT64_EXACT_INT_LIMIT + 1,),
            (FLOAT64_EXACT_INT_LIMIT + 1,),
            (None,),
        ],
        "key bigint",
    ).coalesce(1)
    result_df = apply_row_rule(df, "total", lambda rows: rows.key, ["key"], "bigint")
    assert all(key == total for key, total in collect_rows(result_df))
    assert_same_rows(
        aggregate_groups(result_df, ["key"], SUM_AGGREGATE),
        [
            (FLOAT64_EXACT_INT_LIMIT, FLOAT64_EXACT_INT_LIMIT),
            (FLOAT64_EXACT_INT_LIMIT + 1, 2 * FLOAT64_EXACT_INT_LIMIT + 2),
            (None, 0),
        ],
    )


def test_row_rule_can_return_struct(table):
    df = table([("a b",), (None,)], "text string")
    schema = "struct<text: string, size: int>"
    result_df = apply_row_rule(
        df,
        "sized",
        lambda rows: rows.assign(size=rows.text.str.len()),
        ["text"],
        schema,
    )
    assert_same_rows(result_df.select("sized.*"), [("a b", 3), (None, None)])


def test_aggregate_groups_matches_spark_for_edge_case_keys_across_batches(spark, table):
    keys = [
        (number, text)
        for number in (None, math.nan, 0.0, -0.0, 1.5)
        for text in (None, "", "a")
    ]
    df = table(
        [(*keys[i**2 % 31 % len(keys)], i) for i in range(200)],
        "number double, text string, total bigint",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        result_df = aggregate_groups(df, ["number", "text"], SUM_AGGREGATE)
        assert_same_rows(
            result_df, collect_rows(df.groupBy("number", "text").sum("total"))
        )
        assert aggregate_groups(df.limit(0), ["text"], SUM_AGGREGATE).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("key", ["id DIV 2", "0"])
def test_call_count_and_batch_size_are_bounded_for_high_cardinality_or_skewed_keys(
    spark, key
):
    call_count = spark.sparkContext.accumulator(0)

    def sum_and_count_calls(rows: pd.DataFrame) -> pd.DataFrame:
        call_count.add(1)
        assert len(rows) <= 10_001
        return rows.groupby(GROUP)[["total"]].sum()

    df = spark.range(2_000_000).selectExpr(f"{key} AS key", "id AS total")
    result_df = aggregate_groups(
        df, ["key"], Aggregate(sum_and_count_calls, sum_and_count_calls, "total bigint")
    )
    assert (
        result_df.exceptAll(df.groupBy("key").sum("total")).count() == 0
        and call_count.value < 1_000
    )
    assert result_df.count() == df.select("key").distinct().count()
