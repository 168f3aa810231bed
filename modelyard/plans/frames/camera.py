"""Schema and helpers for centre camera frames. Input frames may be duplicated or truncated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, size

from modelyard.functions.pixels import ImageShape
from modelyard.operators.lanes import RoadRegion
from modelyard.runtime import ensure_min_partitions

FRAME_SCHEMA = "drive_id bigint, frame_no bigint, pixels array<smallint>"
FRAME_KEY = ["drive_id", "frame_no"]
FRAME_SHAPE = ImageShape(48, 64)


def road_region(shape: ImageShape) -> RoadRegion:
    """Return the road's region of interest, from just below the horizon down to the bonnet."""
    height, width, _ = shape
    return RoadRegion(
        shape, height * 3 // 4, height * 25 // 48, width * 3 // 8, width * 5 // 8
    )


def sky_crop(shape: ImageShape) -> slice:
    """Return the row slice that crops out the sky, keeping the bottom five eighths of a frame."""
    return slice(shape.height * 3 // 8, shape.height)


def sky_and_bonnet_crop(shape: ImageShape) -> tuple[slice, slice]:
    """Return the row and column slices for the centre of a frame, where scene motion is visible."""
    margin = shape.width * 7 // 64
    return slice(shape.height // 4, shape.height * 7 // 8), slice(
        margin, shape.width - margin
    )


def filter_complete_frames(frames: DataFrame, shape: ImageShape) -> DataFrame:
    """Keep frames with the expected number of pixel values, including duplicates.

    Callers deduplicate their results instead, which are far cheaper to shuffle than the frames.
    """
    complete_frames = frames.filter(size("pixels") == shape.size).select(
        *FRAME_KEY, "pixels"
    )
    return (
        complete_frames
        if frames.isStreaming
        else ensure_min_partitions(complete_frames)
    )


def frame_output_path() -> Column:
    """Build the relative output path for an image rendered from a frame."""
    return format_string("drive_%d/frame_%d.png", *FRAME_KEY)
