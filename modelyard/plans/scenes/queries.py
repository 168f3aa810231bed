"""Scene queries over the ``scene_files`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from modelyard.operators.pictures import is_valid_image, max_pool, unpool
from modelyard.plans.scenes import road, street
from modelyard.runtime import ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def street_mask_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map mask colours to 32 class IDs, rejecting files with the wrong shape."""
    return street.convert_masks(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def street_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair images with accepted masks by position and flag mismatched file names."""
    return street.write_pair_manifest(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def street_mask_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additive and weighted blends of each image with its mask."""
    return street.overlay_masks(_read_scene_files(spark, data_dir))


def street_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate masks and images side by side in natural sort order."""
    return street.build_review_sheets(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def street_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-pixel classes and their colours for the held-out street images."""
    return street.segment_streets(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def road_dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each road file, with valid masks converted to two classes."""
    return road.prepare_dataset(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def road_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the road training and test manifests."""
    return road.write_manifests(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def road_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join road images to their masks by name and return model inputs and binary road masks."""
    return road.build_training_pairs(_read_scene_files(spark, data_dir))


def road_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict road pixels for the held-out and unlabelled images."""
    return road.segment_roads(
        _read_scene_files(spark, data_dir), OutputStore.scratch(spark)
    )


def image_max_pool_unpool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 2x2 max pooling to each valid image and return the pooled values, argmax offsets and unpooled image."""
    pooled = max_pool(
        ensure_min_partitions(
            _read_scene_files(spark, data_dir).filter(is_valid_image())
        )
    )
    return pooled.select(
        "path",
        "pooled",
        "offsets",
        unpool("pooled", "offsets", size("pixels")).alias("restored"),
    )


def _read_scene_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_files")
