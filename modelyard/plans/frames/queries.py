"""Frame queries over the ``drive_frames``, ``clip_frames`` and ``lane_segments`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.lanes import fit_lanes
from modelyard.plans.frames import lanes, motion
from modelyard.plans.frames.camera import FRAME_KEY
from modelyard.runtime import materialize
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def lane_edge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge pixels within each frame's road region."""
    return lanes.extract_road_edges(_read_frames(spark, data_dir))


def lane_paint_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line segments from each frame's lane markings."""
    return lanes.extract_marking_segments(_read_frames(spark, data_dir))


def lane_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one lane line per frame and side to the stored line segments, assuming a frame height of 480 pixels."""
    return fit_lanes(
        read_table(spark, data_dir, "lane_segments"),
        ["video_id", "frame_no"],
        y_near=360,
        y_far=250,
    )


def lane_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lane lines from the edges in each frame."""
    return lanes.detect_lanes(_read_frames(spark, data_dir), OutputStore.scratch(spark))


def lane_paint_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lane lines in each frame using only the edges of white and yellow lane markings."""
    return lanes.detect_lanes(
        _read_frames(spark, data_dir), OutputStore.scratch(spark), paint_only=True
    )


def frame_block_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one motion vector per block between consecutive frames."""
    return motion.compute_block_vectors(_read_frames(spark, data_dir))


def dense_motion_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense optical flow image and the mean speed for each pair of consecutive frames."""
    return motion.render_flow_images(
        _read_frames(spark, data_dir), OutputStore.scratch(spark)
    )


def clip_camera_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frame-to-frame camera pan, cumulative offset and foreground motion for each clip."""
    return motion.camera_paths(read_table(spark, data_dir, "clip_frames"))


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_frames")
