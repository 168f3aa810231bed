import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from modelyard.functions import strings
from modelyard.functions.tensors import map_tensors
from tests.comparison import assert_same_rows

NAN, INF = math.nan, math.inf


def test_hash_buckets_spread_evenly(spark):
    buckets = spark.range(20_000).select(
        strings.hash_bucket(strings.composite_key("id", lit(1))).alias("bucket")
    )
    distinct_count, min_bucket, max_bucket = buckets.agg(
        count_distinct("bucket"), F.min("bucket"), F.max("bucket")
    ).first()
    assert distinct_count > 19_985 and min_bucket >= 0 and max_bucket < 2**26


def test_map_tensors_batches_by_shape_and_propagates_nulls(table):
    rows = [
        (0, [1, 2], 2),
        (1, None, 2),
        (2, [5], 3),
        (3, [3, 4], 2),
        (4, [7], None),
        (5, [], 2),
    ]
    tiled_col = map_tensors(
        lambda values, times: np.tile(values, times), "array<int>", "values", "times"
    )
    result_df = (
        table(rows, "id int, values array<int>, times int")
        .coalesce(1)
        .select("id", tiled_col)
    )
    assert_same_rows(
        result_df,
        [
            (0, [1, 2, 1, 2]),
            (1, None),
            (2, [5, 5, 5]),
            (3, [3, 4, 3, 4]),
            (4, None),
            (5, []),
        ],
    )
