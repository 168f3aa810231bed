"""Predict the steering angle from centre camera frames."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from modelyard.functions.numbers import is_finite, squash_to_angle
from modelyard.functions.pixels import ImageShape, resize
from modelyard.functions.tensors import map_tensors, rowwise_product
from modelyard.learning.angles import (
    DEFAULT_PENALTY,
    input_saliency,
    predict_angle,
    train_angle_model,
)
from modelyard.learning.linear import Ridge
from modelyard.learning.scoring import ModelLoader, Predictor, batch_score
from modelyard.operators.joins import join_lookup
from modelyard.operators.metrics import regression_metrics
from modelyard.operators.pictures import preprocess_pixels
from modelyard.plans.frames.camera import (
    FRAME_SHAPE,
    FRAME_KEY,
    sky_crop,
    filter_complete_frames,
    frame_output_path,
)
from modelyard.plans.steering.logs import frame_path, is_centre, route_role
from modelyard.runtime import materialize, small_table
from modelyard.sources.manifests import format_number_line
from modelyard.sources.model_store import Weights, load_weights, save_model
from modelyard.sources.output import OutputStore

# Model inputs have the sky cropped out. For the angle model, they are then downsampled to this shape.
MODEL_INPUT_SHAPE = ImageShape(7, 20)
CELL_ROWS, CELL_COLUMNS = 5, 16
HEAD_PENALTY = 1.0
# Blend weight of the frame in a saliency overlay; the heatmap gets the remainder.
FRAME_OPACITY = 0.3


def model_inputs(shape: ImageShape = FRAME_SHAPE) -> Column:
    return preprocess_pixels(
        "pixels", shape, rows=sky_crop(shape), size=MODEL_INPUT_SHAPE[:2], divisor=255
    )


def examples(
    log: DataFrame, frames: DataFrame, inputs: Column, shape: ImageShape = FRAME_SHAPE
) -> DataFrame:
    """Return log rows with a finite angle and a complete centre frame, adding ``role``, ``path`` and ``inputs``.

    Inputs are computed before deduplication and the join, so full frames are never shuffled.
    """
    frame_inputs = (
        filter_complete_frames(frames, shape)
        .select(*FRAME_KEY, inputs.alias("inputs"))
        .dropDuplicates(FRAME_KEY)
    )
    input_lookup = materialize(
        frame_inputs.select("drive_id", _centre_filename().alias("filename"), "inputs")
    )
    labels = log.filter(is_centre() & is_finite("angle")).select(
        "line_no", "drive_id", "filename", "route", "angle"
    )
    joined = join_lookup(labels, input_lookup, ["drive_id", "filename"]).filter(
        "inputs IS NOT NULL"
    )
    return joined.select(
        "line_no",
        route_role().alias("role"),
        frame_path().alias("path"),
        "angle",
        "inputs",
    )


def train_steering(
    examples_df: DataFrame, output: OutputStore, penalty: float = DEFAULT_PENALTY
) -> None:
    """Train the angle model on ``examples_df``, writing weights to ``checkpoints`` and losses to ``metrics``."""
    train_angle_model(
        examples_df.filter("role IS NOT NULL"),
        output.metric_log(),
        output.path("checkpoints"),
        penalty,
    )


def score_steering(examples_df: DataFrame, output: OutputStore) -> DataFrame:
    """Score the validation examples with the latest checkpoint and write the results to ``predictions``."""
    prediction = predict_angle(
        "inputs", load_weights(output.spark, output.path("checkpoints"))
    ).alias("prediction")
    scored = materialize(
        examples_df.filter("role = 'valid'").select(
            "line_no", "path", "angle", prediction
        )
    )
    output.manifest(
        "predictions", scored, format_number_line("path", "prediction"), ["line_no"]
    )
    return scored


def render_saliency_overlays(
    log: DataFrame,
    frames: DataFrame,
    output: OutputStore,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Compute a ``prediction`` and a saliency overlay for each validation frame using the latest checkpoint.

    Writes the ``overlays`` images and the ``overlay_angles`` manifest.
    """
    weights = load_weights(output.spark, output.path("checkpoints"))
    complete_frames = filter_complete_frames(frames, shape).withColumn(
        "filename", _centre_filename()
    )
    validation_keys = (
        log.filter(is_centre() & (route_role() == "valid"))
        .select("drive_id", "filename")
        .distinct()
    )
    joined = join_lookup(
        complete_frames,
        materialize(validation_keys.withColumn("is_wanted", lit(True))),
        validation_keys.columns,
    )
    validation_frames = joined.filter("is_wanted").dropDuplicates(FRAME_KEY)
    overlay = map_tensors(
        partial(_overlay_heatmap, shape=shape),
        "array<int>",
        "pixels",
        input_saliency("inputs", weights),
    )
    rendered = validation_frames.withColumn("inputs", model_inputs(shape)).select(
        *FRAME_KEY,
        frame_output_path().alias("path"),
        predict_angle("inputs", weights).alias("prediction"),
        *shape.columns(),
        overlay.alias("pixels"),
    )
    overlays = materialize(rendered)
    output.pictures("overlays", overlays)
    output.manifest(
        "overlay_angles", overlays, format_number_line("path", "prediction"), FRAME_KEY
    )
    return overlays


def cell_brightness(shape: ImageShape = FRAME_SHAPE) -> Predictor:
    """Return a baseline frozen feature extractor: mean brightness per grid cell, with the sky cropped out."""

    def extract_features(values: np.ndarray) -> np.ndarray:
        grid_rows = np.array_split(
            values.reshape(-1, *shape)[:, sky_crop(shape)], CELL_ROWS, axis=1
        )
        cells = [
            cell
            for grid_row in grid_rows
            for cell in np.array_split(grid_row, CELL_COLUMNS, axis=2)
        ]
        return np.column_stack([cell.mean(axis=(1, 2, 3)) for cell in cells]) / 255

    return extract_features


def fit_transfer_head(
    log: DataFrame,
    frames: DataFrame,
    output: OutputStore,
    load_backbone: ModelLoader | None = None,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Fit a ridge regression head on features from a frozen backbone and return validation predictions.

    The backbone defaults to ``cell_brightness``. Writes the model to ``head`` and its MAE to ``validation``.
    """
    load_backbone = load_backbone or partial(cell_brightness, shape)
    examples_df = examples(
        log, frames, batch_score("pixels", load_backbone, "array<double>"), shape
    )
    features_df = materialize(
        examples_df.withColumns(
            {"features": array_to_vector("inputs"), "label": col("angle")}
        )
    )
    train_df = features_df.filter("role = 'train'")
    if train_df.isEmpty():
        return small_table(
            output.spark, [], "line_no bigint, angle double, prediction double"
        )
    head = Ridge(HEAD_PENALTY).fit(train_df)
    save_model(output.spark, output.path("head"), head)
    predictions = head.transform(features_df.filter("role = 'valid'")).select(
        "line_no", "angle", "prediction"
    )
    output.report(
        "validation",
        mae=regression_metrics(predictions, "angle", "prediction").first().mae,
    )
    return predictions


def linear_model(weights: Weights) -> Predictor:
    """Build a linear predictor from saved coefficients and a bias. Pixel values are scaled to [0, 1]."""
    coefficients, bias = weights
    return (
        lambda values: rowwise_product(values / 255, coefficients[:, None])[:, 0] + bias
    )


def score_frames(
    frames: DataFrame,
    checkpoints: str,
    output: OutputStore,
    build_model: Callable[[Weights], Predictor] = linear_model,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Score every complete frame with the latest checkpoint and write the angles to ``predictions``.

    ``build_model`` creates a predictor for raw frames from the saved weights. Its output is squashed to an angle.
    """
    raw_score = batch_score(
        "pixels",
        partial(build_model, load_weights(output.spark, checkpoints)),
        "double",
    )
    predictions = filter_complete_frames(frames, shape).select(
        *FRAME_KEY, squash_to_angle(raw_score).alias("prediction")
    )
    scored = materialize(predictions.dropDuplicates(FRAME_KEY))
    manifest_df = scored.withColumn("filename", _centre_filename())
    output.manifest(
        "predictions",
        manifest_df,
        format_number_line(frame_path(), "prediction"),
        FRAME_KEY,
    )
    return scored


def run_train_steering(
    spark: SparkSession,
    log_table: str,
    frames_table: str,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
    shape: ImageShape = FRAME_SHAPE,
) -> None:
    """Train the steering model on the training routes in the Parquet log and frame tables."""
    examples_df = examples(
        spark.read.parquet(log_table),
        spark.read.parquet(frames_table),
        model_inputs(shape),
        shape,
    )
    train_steering(examples_df, OutputStore(spark, output_dir), penalty)


def run_score_steering(
    spark: SparkSession,
    log_table: str,
    frames_table: str,
    output_dir: str,
    overlays: bool = False,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Score the validation route with the latest checkpoint in the output directory, optionally rendering overlays."""
    log = spark.read.parquet(log_table)
    frames = spark.read.parquet(frames_table)
    output = OutputStore(spark, output_dir)
    if overlays:
        render_saliency_overlays(log, frames, output, shape)
    return score_steering(examples(log, frames, model_inputs(shape), shape), output)


def run_score_frames(
    spark: SparkSession,
    frames_table: str,
    checkpoints: str,
    output_dir: str,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Score every complete frame in a Parquet table with the latest saved linear model."""
    return score_frames(
        spark.read.parquet(frames_table),
        checkpoints,
        OutputStore(spark, output_dir),
        shape=shape,
    )


def run_transfer_head(
    spark: SparkSession,
    log_table: str,
    frames_table: str,
    output_dir: str,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Fit a linear steering head on coarse brightness features."""
    log = spark.read.parquet(log_table)
    frames = spark.read.parquet(frames_table)
    return fit_transfer_head(log, frames, OutputStore(spark, output_dir), shape=shape)


def _centre_filename() -> Column:
    return format_string("center/%d.jpg", "frame_no")


def _overlay_heatmap(
    values: np.ndarray, saliency: np.ndarray, shape: ImageShape
) -> np.ndarray:
    """Blend each frame with its saliency heatmap, using a black-red-yellow-white colour map."""
    sky_height = sky_crop(shape).start
    heatmap = resize(
        saliency.reshape(-1, *MODEL_INPUT_SHAPE).sum(axis=-1),
        shape.height - sky_height,
        shape.width,
    )
    heatmap /= np.maximum(heatmap.max(axis=(1, 2), keepdims=True), 1e-30)
    heatmap_rgb = 255 * (
        3 * np.pad(heatmap, ((0, 0), (sky_height, 0), (0, 0)))[..., None] - np.arange(3)
    ).clip(0, 1)
    return np.rint(
        FRAME_OPACITY * values.reshape(-1, *shape) + (1 - FRAME_OPACITY) * heatmap_rgb
    )
