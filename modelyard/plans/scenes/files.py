"""Shared helpers for the street and road datasets, both stored as tables of decoded image files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.pixels import ImageShape
from modelyard.functions.strings import file_name
from modelyard.operators.ordering import OrderStatistics
from modelyard.operators.splits import holdout_size
from modelyard.sources.output import OutputStore
from modelyard.sources.picture_files import scan_images

VALIDATION_FRACTION = 0.1


def is_png_under(folder: str) -> Column:
    return col("path").startswith(folder) & col("path").endswith(".png")


def to_image_rows(
    df: DataFrame, pixels: ColumnLike, shape: ImageShape, path: Column | None = None
) -> DataFrame:
    """Build image rows for writing. The output path defaults to the file name in each row's ``path``."""
    path = file_name("path") if path is None else path
    return df.select(
        path.alias("path"), *shape.columns(), as_column(pixels).alias("pixels")
    )


def with_training_flag(pairs: DataFrame) -> DataFrame | None:
    """Add ``is_training``, false for the last 10% of the sorted paths. Return None if the training split is empty.

    Only the paths are ranked, to avoid shuffling pixel data.
    """
    path_stats = OrderStatistics(pairs, "path")
    train_count = path_stats.count - holdout_size(
        path_stats.count, VALIDATION_FRACTION, round_up=True
    )
    if train_count == 0:
        return None
    (first_validation_path,) = path_stats.values_at(train_count)
    return pairs.withColumn("is_training", col("path") < first_validation_path)


def run_decode_folder(
    spark: SparkSession, folder: str, output_dir: str, glob: str = "*.png"
) -> DataFrame:
    """Decode a directory of image files into the Parquet table that the scene jobs read."""
    return OutputStore(spark, output_dir).table(
        "files", scan_images(spark, folder, glob).drop("readable")
    )
