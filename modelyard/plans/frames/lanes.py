"""Detect lane lines in camera frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, inline, size, struct

from modelyard.functions.pixels import ImageShape
from modelyard.operators.joins import attach_columns
from modelyard.operators.lanes import (
    draw_lanes,
    detect_edges,
    fit_lanes,
    extract_line_segments,
    lane_marking_positions,
)
from modelyard.plans.frames.camera import (
    FRAME_SHAPE,
    FRAME_KEY,
    FRAME_SCHEMA,
    filter_complete_frames,
    frame_output_path,
    road_region,
)
from modelyard.runtime import materialize
from modelyard.sources.output import OutputStore
from modelyard.streaming.files import StreamFolder, read_file_stream, deduplicate_stream


def extract_road_edges(frames: DataFrame, shape: ImageShape = FRAME_SHAPE) -> DataFrame:
    """Return one row with ``x``, ``y`` and ``strength`` per edge pixel in the road region."""
    edges = detect_edges("pixels", road_region(shape)).alias("edges")
    frame_edges = filter_complete_frames(frames, shape).select(*FRAME_KEY, edges)
    points = frame_edges.dropDuplicates(FRAME_KEY).select(*FRAME_KEY, inline("edges"))
    x = col("position") % shape.width
    y = (col("position") / shape.width).cast("int")
    return points.select(*FRAME_KEY, x.alias("x"), y.alias("y"), "strength")


def extract_marking_segments(
    frames: DataFrame, shape: ImageShape = FRAME_SHAPE
) -> DataFrame:
    """Extract line segments from each frame's lane markings."""
    marking_positions = lane_marking_positions("pixels", road_region(shape))
    return extract_line_segments(
        filter_complete_frames(frames, shape), FRAME_KEY, marking_positions, shape.width
    )


def detect_lanes(
    frames: DataFrame,
    output: OutputStore,
    paint_only: bool = False,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Fit up to two lane lines per frame to the line segments extracted from its edges.

    ``paint_only`` restricts edge detection to lane markings and uses a larger blur kernel. Writes the lines to
    ``lanes``, and every frame that has line segments to ``frames``, with its lane lines drawn in red.
    """
    complete_frames = filter_complete_frames(frames, shape)
    region = road_region(shape)
    edges = detect_edges(
        "pixels", region, blur=5 if paint_only else 3, paint_only=paint_only
    )
    segments = materialize(
        extract_line_segments(
            complete_frames, FRAME_KEY, edges["position"], shape.width
        )
    )
    fitted_lanes = fit_lanes(segments, FRAME_KEY, region.y_near, region.y_far)
    endpoints = [col(name).try_cast("int").alias(name) for name in ("x_near", "x_far")]
    lanes = output.table(
        "lanes", fitted_lanes.select(*FRAME_KEY, "slope_sign", *endpoints).dropna()
    )

    lines = lanes.groupBy(*FRAME_KEY).agg(
        collect_list(struct("x_near", "x_far")).alias("lines")
    )
    frames_with_segments = attach_columns(
        segments.select(*FRAME_KEY).distinct(),
        complete_frames.dropDuplicates(FRAME_KEY),
        *FRAME_KEY
    )
    frames_with_lines = attach_columns(frames_with_segments, lines, *FRAME_KEY)
    annotated_pixels = coalesce(
        draw_lanes("pixels", "lines.x_near", "lines.x_far", region), "pixels"
    ).alias("pixels")
    output.pictures(
        "frames",
        frames_with_lines.select(
            frame_output_path().alias("path"), *shape.columns(), annotated_pixels
        ),
    )
    return lanes


def run_lane_detection(
    spark: SparkSession,
    frames_table: str,
    output_dir: str,
    paint_only: bool = False,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Detect lane lines in a Parquet table of frames and write the annotated frames."""
    return detect_lanes(
        spark.read.parquet(frames_table),
        OutputStore(spark, output_dir),
        paint_only,
        shape,
    )


def emit_lane_paint(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    max_files: int | None = None,
    interval: str | None = None,
    shape: ImageShape = FRAME_SHAPE,
) -> DataFrame:
    """Write the lane marking positions of each incoming frame once, skipping frames without markings.

    Duplicates can arrive arbitrarily late, so the state store retains the keys of written frames, but not their pixels.
    """
    frames = filter_complete_frames(
        read_file_stream(spark, arrivals, FRAME_SCHEMA, max_files), shape
    )
    markings = frames.select(
        *FRAME_KEY,
        lane_marking_positions("pixels", road_region(shape)).alias("positions")
    )
    nonempty_markings = markings.select(
        *FRAME_KEY, size("positions").alias("paint_count"), "positions"
    ).filter("paint_count > 0")
    return StreamFolder(spark, output_dir, interval).append(
        deduplicate_stream(nonempty_markings, FRAME_KEY)
    )
