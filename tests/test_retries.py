"""Tests that inject mid-task failures to verify that task retries do not change results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from modelyard.operators.splits import random_split
from modelyard.sources.picture_files import encode_png, scan_images, write_images
from tests.comparison import assert_same_rows, collect_rows


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_after_first_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    return df.mapInArrow(fail_after_first_batch, df.schema)


def test_write_images_is_idempotent_on_task_retry(spark, tmp_path):
    def encode_with_transient_failure(image: np.ndarray) -> bytes:
        if image[0, 0, 0] == 5 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return encode_png(image)

    columns = [
        "id || '.png' AS path",
        "1 AS height",
        "1 AS width",
        "1 AS channels",
        "array(int(id)) AS pixels",
    ]
    images_df = spark.range(0, 9, 1, 1).selectExpr(*columns)
    write_images(images_df, str(tmp_path), encode_with_transient_failure)
    assert_same_rows(
        scan_images(spark, str(tmp_path)).drop("readable"), collect_rows(images_df)
    )
