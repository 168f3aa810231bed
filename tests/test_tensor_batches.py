"""Python worker memory for array columns stays bounded regardless of partition size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, arrow_udf

from modelyard.functions.tensors import map_tensors


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    images_df = spark.range(0, 2_000, 1, 1).select(
        array_repeat("id", 3_000).alias("pixels")
    )

    def get_batch_bytes(pixels: pa.Array) -> pa.Array:
        return pa.array(np.full(len(pixels), pixels.nbytes))

    pixel_sum = map_tensors(lambda batch: batch.sum(axis=1), "bigint", "pixels")
    total, max_batch_bytes = images_df.agg(
        F.sum(pixel_sum), F.max(arrow_udf(get_batch_bytes, "bigint")("pixels"))
    ).first()
    assert total == 3_000 * sum(range(2_000))
    assert max_batch_bytes < 2**23


def test_batch_size_is_bounded_when_output_is_much_larger_than_input(spark):
    def pad_with_batch_size(ids: np.ndarray) -> np.ndarray:
        return np.column_stack([ids, np.full((len(ids), 3_000), len(ids))])

    wide_df = spark.range(0, 2_000, 1, 1).withColumn(
        "wide", map_tensors(pad_with_batch_size, "array<bigint>", array("id"))
    )
    num_aligned_rows, max_batch_rows = wide_df.selectExpr(
        "count_if(wide[0] = id)", "max(wide[1])"
    ).first()
    assert num_aligned_rows == 2_000
    assert max_batch_rows < 200
