"""Read Parquet tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
