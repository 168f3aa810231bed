"""Large tables are split into enough partitions to bound the number of rows per task."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from modelyard import runtime
from modelyard.operators.ordering import with_position


def test_high_cardinality_window_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", 500)
    numbered_df = with_position(
        spark.range(20_000).withColumn("key", col("id") % 5_000), ["id"], ["key"]
    )
    valid_counts_df = (
        numbered_df.filter("position = id DIV 5000")
        .groupBy(spark_partition_id())
        .count()
    )
    num_valid_rows, max_partition_rows = valid_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert num_valid_rows == 20_000
    assert max_partition_rows < 1_000
