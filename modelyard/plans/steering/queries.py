"""Steering queries over the ``drive_log`` and ``drive_frames`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.steering import logs, models
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def steering_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation manifest lines with centre camera paths and steering angles."""
    return logs.write_angle_manifests(
        _read_drive_log(spark, data_dir), OutputStore.scratch(spark)
    )


def steering_wheel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wheel sensor readings in radians with a random 80/20 split."""
    centre_log = _read_drive_log(spark, data_dir).filter(logs.is_centre())
    readings = centre_log.select(
        "line_no", logs.frame_path().alias("path"), "wheel_degrees"
    )
    return logs.split_wheel_readings(readings, OutputStore.scratch(spark))


def frame_folder_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target directory for each drive's numbered files, and whether each source frame exists."""
    return logs.split_frame_folders(
        _read_drive_log(spark, data_dir),
        _read_frames(spark, data_dir),
        OutputStore.scratch(spark),
    )


def steering_cyclic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training batches that cycle through the examples without reshuffling."""
    return logs.build_training_batches(_read_drive_log(spark, data_dir))


def steering_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each drive's steering angles in time order."""
    return logs.smooth_angles(_read_drive_log(spark, data_dir))


def steering_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cropped, resized and scaled frames with their steering angles."""
    return _load_examples(spark, data_dir).select("line_no", "angle", "inputs")


def steering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model on frames and predict steering angles for the held-out route."""
    examples_df = _load_examples(spark, data_dir)
    output = OutputStore.scratch(spark)
    models.train_steering(examples_df, output)
    return models.score_steering(examples_df, output)


def steering_transfer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear head on frozen features and predict steering angles for the held-out route."""
    return models.fit_transfer_head(
        _read_drive_log(spark, data_dir),
        _read_frames(spark, data_dir),
        OutputStore.scratch(spark),
    )


def steering_saliency_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted angle and a saliency overlay for each held-out frame."""
    output = OutputStore.scratch(spark)
    models.train_steering(_load_examples(spark, data_dir), output)
    return models.render_saliency_overlays(
        _read_drive_log(spark, data_dir), _read_frames(spark, data_dir), output
    )


def _read_drive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_log")


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_frames")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.examples(
        _read_drive_log(spark, data_dir),
        _read_frames(spark, data_dir),
        models.model_inputs(),
    )
