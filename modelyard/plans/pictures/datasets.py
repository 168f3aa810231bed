"""Preprocess stored images into model input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from modelyard.functions.arrays import one_hot
from modelyard.functions.pixels import ImageShape
from modelyard.operators.pictures import (
    centre_by_train_mean,
    channels_first,
    unit_scale,
)
from modelyard.runtime import ensure_min_partitions
from modelyard.sources.output import OutputStore

CLASSES = 10


@dataclass(frozen=True)
class ImageDataset:
    """A dataset identified by its ``image_set`` value. Planar datasets store pixels in channels-first order."""

    name: str
    shape: ImageShape
    planar: bool = False

    def usable(self, images: DataFrame) -> DataFrame:
        """Return this dataset's images that have the expected number of pixel values."""
        return ensure_min_partitions(
            images.filter(
                (col("image_set") == self.name) & (size("pixels") == self.shape.size)
            )
        )

    def report_wrong_lengths(self, images: DataFrame, output: OutputStore) -> None:
        """Record this dataset's images with the wrong number of pixel values in the ``rejected`` table."""
        invalid_images = images.filter(
            (col("image_set") == self.name) & (size("pixels") != self.shape.size)
        )
        output.table(
            "rejected",
            invalid_images.select(
                "image_id", "split", size("pixels").alias("value_count")
            ),
        )


DIGITS = ImageDataset("digits", ImageShape(28, 28, 1))
OBJECTS = ImageDataset("objects", ImageShape(32, 32), planar=True)
HOUSE_NUMBERS = ImageDataset("numbers", ImageShape(32, 32))


def mean_centre_objects(images: DataFrame) -> DataFrame:
    """Return the object images with a ``centred`` column: pixels scaled to [0, 1], minus the mean training image."""
    centred = centre_by_train_mean(
        OBJECTS.usable(images), "pixels", col("split") == "train"
    )
    return centred.withColumn("centred", unit_scale("pixels")).drop("pixels")


def prepare_objects(images: DataFrame, output: OutputStore) -> DataFrame:
    """Write mean-centred object images with one-hot labels to ``dataset``, partitioned by split."""
    OBJECTS.report_wrong_lengths(images, output)
    dataset = mean_centre_objects(images).select(
        "image_id", "split", "centred", one_hot("label", CLASSES).alias("one_hot")
    )
    output.table("dataset", dataset, partition_by=["split"])
    return dataset


def prepare_numbers(images: DataFrame, output: OutputStore) -> DataFrame:
    """Write channels-first house number images with one-hot labels (1-based) to ``dataset``, partitioned by split."""
    HOUSE_NUMBERS.report_wrong_lengths(images, output)
    dataset = HOUSE_NUMBERS.usable(images).select(
        "image_id",
        "split",
        unit_scale(channels_first("pixels", HOUSE_NUMBERS.shape)).alias("planes"),
        one_hot("label", CLASSES, base=1).alias("one_hot"),
    )
    output.table("dataset", dataset, partition_by=["split"])
    return dataset


def run_prepare_pictures(
    spark: SparkSession, images_table: str, output_dir: str
) -> None:
    """Write the object and house number images in a Parquet table as train and test sets."""
    images = spark.read.parquet(images_table)
    prepare_objects(images, OutputStore(spark, f"{output_dir}/{OBJECTS.name}"))
    prepare_numbers(images, OutputStore(spark, f"{output_dir}/{HOUSE_NUMBERS.name}"))
