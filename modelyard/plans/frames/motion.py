"""Estimate motion between consecutive frames, skipping over missing and truncated frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.pixels import ImageShape
from modelyard.operators.motion import (
    estimate_block_flow,
    estimate_dense_flow,
    estimate_global_motion,
    frame_difference,
    grey_pixels,
    encode_flow,
    flow_to_image,
)
from modelyard.operators.ordering import OrderedGroups
from modelyard.operators.sequences import consecutive_pairs
from modelyard.plans.frames.camera import (
    FRAME_SHAPE,
    FRAME_KEY,
    FRAME_SCHEMA,
    filter_complete_frames,
    frame_output_path,
    sky_and_bonnet_crop,
)
from modelyard.runtime import materialize
from modelyard.sources.output import OutputStore
from modelyard.streaming.files import StreamFolder, read_file_stream
from modelyard.streaming.sequences import stream_pairs


def pair_consecutive_frames(
    frames: DataFrame, shape: ImageShape = FRAME_SHAPE
) -> DataFrame:
    """Return ``grey``, ``previous_no`` and ``previous_grey`` for every frame except the first of each drive."""
    grey_frames = filter_complete_frames(frames, shape).select(
        *FRAME_KEY, grey_pixels("pixels").alias("grey")
    )
    pairs = consecutive_pairs(
        materialize(grey_frames.dropDuplicates(FRAME_KEY)), ["drive_id"], ["frame_no"]
    )
    return pairs.selectExpr(
        *FRAME_KEY,
        "grey",
        "previous.frame_no AS previous_no",
        "previous.grey AS previous_grey",
    )


def compute_block_vectors(
    frames: DataFrame, shape: ImageShape = FRAME_SHAPE
) -> DataFrame:
    """Compute one motion vector per frame pair and 16x16 block, with its encoded direction and magnitude."""
    pairs = pair_consecutive_frames(frames, shape)
    return encode_flow(
        estimate_block_flow(
            pairs, [*FRAME_KEY, "previous_no"], "previous_grey", "grey", shape
        )
    )


def render_flow_images(
    frames: DataFrame, output: OutputStore, shape: ImageShape = FRAME_SHAPE
) -> DataFrame:
    """Render a cropped dense optical flow image for each frame pair and write the images to ``motion``."""
    row_slice, col_slice = sky_and_bonnet_crop(shape)
    crop_shape = ImageShape(
        row_slice.stop - row_slice.start, col_slice.stop - col_slice.start
    )
    flow_image = flow_to_image(
        estimate_dense_flow("previous_grey", "grey", shape), shape, row_slice, col_slice
    )
    images = pair_consecutive_frames(frames, shape).select(
        *FRAME_KEY, "previous_no", flow_image.alias("picture")
    )
    images_with_paths = images.select(
        *FRAME_KEY,
        "previous_no",
        frame_output_path().alias("path"),
        *crop_shape.columns(),
        "picture.*",
    )
    result = materialize(images_with_paths)
    output.pictures("motion", result)
    return result


def run_motion_pictures(
    spark: SparkSession,
    frames_table: str,
    output_dir: str,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Write an optical flow image for each pair of consecutive frames in a Parquet table."""
    return render_flow_images(
        spark.read.parquet(frames_table), OutputStore(spark, output_dir), shape
    )


def camera_paths(clips: DataFrame, shape: ImageShape = FRAME_SHAPE) -> DataFrame:
    """Separate camera motion from object motion for every frame except the first of each ``clip_id``.

    Returns the ``estimate_global_motion`` fields for each frame pair, plus ``offset_x`` and ``offset_y``, the cumulative
    background displacement since the start of the clip. Shifting each frame back by these offsets stabilises the clip.
    """
    pairs = pair_consecutive_frames(
        clips.selectExpr("clip_id AS drive_id", "frame_no", "pixels"), shape
    )
    motion_df = pairs.withColumn(
        "motion", estimate_global_motion("previous_grey", "grey", shape)
    )
    pans = materialize(
        motion_df.selectExpr(
            "drive_id AS clip_id", "frame_no", "previous_no", "motion.*"
        )
    )
    ordered_pans = OrderedGroups.of(pans, ["frame_no"], ["clip_id"])
    previous_offsets = (
        ordered_pans.sum_before("offset_x", "pan_x")
        .sum_before("offset_y", "pan_y")
        .rows()
    )
    return previous_offsets.withColumns(
        {f"offset_{axis}": col(f"offset_{axis}") + col(f"pan_{axis}") for axis in "xy"}
    )


def run_camera_paths(
    spark: SparkSession,
    clips_table: str,
    output_dir: str,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Write the camera trajectory and per-frame amount of foreground motion for each clip in a Parquet table."""
    return OutputStore(spark, output_dir).table(
        "camera_paths", camera_paths(spark.read.parquet(clips_table), shape)
    )


def emit_frame_changes(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    max_files: int | None = None,
    interval: str | None = None,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Write the difference between each incoming frame and the previous frame."""

    def compute_differences(pairs: DataFrame) -> DataFrame:
        differences = pairs.withColumn(
            "change", frame_difference("previous.pixels", "pixels")
        )
        return differences.select(
            *FRAME_KEY, col("previous.frame_no").alias("previous_no"), "change.*"
        )

    frames = filter_complete_frames(
        read_file_stream(spark, arrivals, FRAME_SCHEMA, max_files), shape
    )
    sink = StreamFolder(spark, output_dir, interval)
    return stream_pairs(
        frames, ["drive_id"], "frame_no", compute_differences, sink, repeats=True
    )
