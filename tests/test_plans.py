"""Tests for physical plan properties that affect job performance on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest, lit, spark_partition_id

from modelyard.operators.joins import join_lookup
from modelyard.plans.frames.queries import (
    lane_edge_points,
    lane_fit,
    lane_paint_segments,
)
from modelyard.plans.scenes.queries import street_mask_overlay


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def make_clicks_df(spark, ip_expr: str) -> DataFrame:
    category_exprs = [
        f"int(id % {cardinality}) AS {name}"
        for cardinality, name in zip((7, 2, 5, 11), ("app", "device", "os", "channel"))
    ]
    click_time_expr = (
        "timestamp_ntz'2024-01-31' + make_dt_interval(0, 0, id) AS click_time"
    )
    return spark.range(5_000).selectExpr(
        "id AS row_no", f"{ip_expr} AS ip", *category_exprs, click_time_expr
    )


@pytest.mark.parametrize(
    "query", [lane_edge_points, lane_paint_segments], ids=lambda query: query.__name__
)
def test_frame_udf_is_evaluated_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("ArrowEvalPython") == 1


def test_images_are_not_broadcast(spark, data_dir):
    assert "Broadcast" not in get_physical_plan(street_mask_overlay(spark, data_dir))


def test_large_lookup_join_spreads_skewed_key_across_partitions(
    spark, without_broadcasts
):
    skewed_df = spark.range(20_000).withColumn("key", greatest("id", lit(10_000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        partition_sizes = (
            joined.groupBy(spark_partition_id()).agg(count("count")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        "Broadcast" not in get_physical_plan(joined)
        and max(size for _, size in partition_sizes) < 5_000
    )
