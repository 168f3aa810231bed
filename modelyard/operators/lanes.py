"""Lane detection in camera frames: edge detection, Hough line segments and lane line fitting.

Frame size is bounded, so points and segments are extracted map-side. Only those sparse results are shuffled.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, try_divide, when

from modelyard.functions.columns import ColumnLike, as_column, typed_literal
from modelyard.functions.pixels import ImageShape, correlate, to_greyscale
from modelyard.functions.tensors import map_tensors

# Minimum red and green values for lane markings. Blue is ignored so that both white and yellow pass.
PAINT_RED, PAINT_GREEN = 200, 150
# Binomial blur weights by kernel size.
BLUR_WEIGHTS = {3: (1, 2, 1), 5: (1, 4, 6, 4, 1)}
# Offset (dy, dx) to a pixel's next neighbour in row-major order, for gradients of 0, 45, 90 and 135 degrees.
GRADIENT_STEPS = ((0, 1), (1, 1), (1, 0), (1, -1))


class RoadRegion(NamedTuple):
    """A trapezoidal region of interest: full frame width at ``y_near``, ``far_left`` to ``far_right`` at ``y_far``."""

    shape: ImageShape
    y_near: int
    y_far: int
    far_left: int
    far_right: int

    def contains[Coordinate: (Column, np.ndarray)](
        self, x: Coordinate, y: Coordinate
    ) -> Coordinate:
        """Return whether each point lies inside the trapezoid or on its border."""
        depth = self.y_near - self.y_far
        rise = self.y_near - y
        width = self.shape.width
        between_sides = (x * depth >= self.far_left * rise) & (
            (width - x) * depth >= (width - self.far_right) * rise
        )
        return between_sides & (rise >= 0) & (rise <= depth)

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the frame's pixels that lie in the region."""
        y, x = np.indices(self.shape[:2])
        return self.contains(x, y)


def filter_by_region(points_df: DataFrame, region: RoadRegion) -> DataFrame:
    """Keep the rows whose ``x`` and ``y`` lie in the region."""
    return points_df.filter(region.contains(col("x"), col("y")))


def lane_marking_positions(pixels: ColumnLike, region: RoadRegion) -> Column:
    """Return the flat indices (``y * width + x``) of lane marking pixels in the region, in ascending order."""
    pixels = as_column(pixels)
    region_indices = typed_literal(np.flatnonzero(region.mask()).tolist(), "array<int>")
    return F.filter(
        region_indices,
        lambda i: (pixels[i * 3] >= PAINT_RED) & (pixels[i * 3 + 1] >= PAINT_GREEN),
    )


def detect_edges(
    pixels: ColumnLike,
    region: RoadRegion,
    low: int = 50,
    high: int = 150,
    blur: int = 3,
    paint_only: bool = False,
) -> Column:
    """Return the ``position`` and ``strength`` of every Canny edge pixel in the region, using integer arithmetic.

    With ``paint_only``, all pixels except lane markings are zeroed first.
    """
    region_mask = region.mask()
    weights = BLUR_WEIGHTS[blur]
    kernel_sum = sum(weights) ** 2

    def detect_batch(batch: np.ndarray) -> list[np.ndarray]:
        frames = batch.reshape(-1, *region.shape)
        if paint_only:
            frames = frames * (
                (frames[..., :1] >= PAINT_RED) & (frames[..., 1:2] >= PAINT_GREEN)
            )
        blurred = (
            correlate(to_greyscale(frames), weights, weights) + kernel_sum // 2
        ) // kernel_sum
        gx = correlate(blurred, (1, 2, 1), (-1, 0, 1))
        gy = correlate(blurred, (-1, 0, 1), (1, 2, 1))
        magnitude = np.abs(gx) + np.abs(gy)
        candidates = (magnitude > low) & _is_local_maximum(magnitude, gx, gy)
        edges = (
            _apply_hysteresis(candidates & (magnitude > high), candidates) & region_mask
        )
        return [
            np.column_stack([np.flatnonzero(is_edge), frame[is_edge]])
            for is_edge, frame in zip(edges, magnitude)
        ]

    return map_tensors(
        detect_batch, "array<struct<position: int, strength: int>>", pixels
    )


def hough_segments(
    positions: ColumnLike,
    width: int,
    min_votes: int = 5,
    min_length: int = 10,
    max_gap: int = 2,
) -> Column:
    """Detect line segments in a frame's points with an exhaustive Hough transform at one-degree resolution.

    Each segment has its endpoints, ordered by x and then y, and its point count as ``votes``. Gaps of up to
    ``max_gap`` pixels are allowed. Adjacent angles can produce the same endpoints with different vote counts.
    """
    angles = np.radians(np.arange(180))[:, None]
    cos, sin = np.cos(angles), np.sin(angles)

    def find_segments(points: np.ndarray) -> np.ndarray:
        if len(points) < min_votes:
            return np.empty((0, 5), int)
        y, x = np.divmod(points, width)
        # The 1e-6 epsilon breaks ties for points exactly halfway between two rho bins.
        rho = np.floor(x * cos + y * sin + 0.500001).astype(np.int64)
        projection = ((y * cos - x * sin) * 256).astype(np.int64) + 2**23
        # Pack each vote into one integer that sorts by rho, then along the line, with the point index in the low bits.
        packed_votes = np.sort(rho << 47 | projection << 23 | np.arange(len(points)))
        x = x[packed_votes & (2**23 - 1)]
        y = y[packed_votes & (2**23 - 1)]
        rho = packed_votes >> 47
        is_boundary = (np.diff(rho) != 0) | (
            np.maximum(abs(np.diff(x)), abs(np.diff(y))) > max_gap + 1
        )
        first = np.flatnonzero(
            np.pad(is_boundary, ((0, 0), (1, 0)), constant_values=True)
        )
        votes = np.diff(first, append=rho.size)
        first = first[votes >= min_votes]
        votes = votes[votes >= min_votes]
        x = x.ravel()
        y = y.ravel()
        last = first + votes - 1
        dx, dy = x[last] - x[first], y[last] - y[first]
        is_forward = (dx > 0) | ((dx == 0) & (dy > 0))
        start = np.where(is_forward, first, last)
        end = np.where(is_forward, last, first)
        segments = np.column_stack([x[start], y[start], x[end], y[end], votes])
        return segments[np.maximum(abs(dx), abs(dy)) >= min_length]

    return_type = "array<struct<x1: int, y1: int, x2: int, y2: int, votes: int>>"
    return map_tensors(
        lambda frames: [find_segments(points) for points in frames],
        return_type,
        positions,
    )


def extract_line_segments(
    frames_df: DataFrame, keys: list[str], positions: ColumnLike, width: int
) -> DataFrame:
    """Explode ``hough_segments`` into rows, deduplicated by frame and endpoints. Duplicate frames count once."""
    segments_df = frames_df.select(*keys, inline(hough_segments(positions, width)))
    return segments_df.groupBy(*keys, "x1", "y1", "x2", "y2").agg(
        F.max("votes").alias("votes")
    )


def fit_lanes(
    segments_df: DataFrame, keys: list[str], y_near: int, y_far: int
) -> DataFrame:
    """Fit a least-squares line through the segment endpoints for each frame and ``slope_sign``.

    Only segments with 0.5 <= |dy / dx| < 1 are used. ``x_near`` and ``x_far`` are the line's truncated x values at
    ``y_near`` and ``y_far``. The sums are exact integers, so a zero slope is detected exactly and results do not
    depend on row order.
    """
    x1, y1, x2, y2 = (col(name).cast("bigint") for name in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    candidates_df = segments_df.filter(
        (2 * F.abs(dy) >= F.abs(dx)) & (F.abs(dy) < F.abs(dx))
    )

    def sum_as_decimal(value: Column) -> Column:
        return F.sum(value.cast("decimal(19,0)"))

    point_count = 2 * count("*")
    sum_x = sum_as_decimal(x1 + x2)
    sum_y = sum_as_decimal(y1 + y2)
    covariance = (point_count * sum_as_decimal(x1 * y1 + x2 * y2) - sum_x * sum_y).cast(
        "double"
    )
    variance = (point_count * sum_as_decimal(x1 * x1 + x2 * x2) - sum_x * sum_x).cast(
        "double"
    )
    fits_df = candidates_df.groupBy(
        *keys, when((dx > 0) == (dy > 0), 1).otherwise(-1).alias("slope_sign")
    ).agg(
        count("*").alias("segment_count"),
        (covariance / variance).alias("slope"),
        (sum_x.cast("double") / point_count).alias("mean_x"),
        (sum_y.cast("double") / point_count).alias("mean_y"),
    )

    def x_at(y: int) -> Column:
        return F.round(
            col("mean_x") + try_divide(y - col("mean_y"), "slope"), 6
        ).try_cast("bigint")

    intercept = col("mean_y") - col("slope") * col("mean_x")
    lines_df = fits_df.withColumns(
        {"intercept": intercept, "x_near": x_at(y_near), "x_far": x_at(y_far)}
    )
    return lines_df.drop("mean_x", "mean_y")


def draw_lanes(
    pixels: ColumnLike,
    x_near: ColumnLike,
    x_far: ColumnLike,
    region: RoadRegion,
    thickness: float = 2.0,
) -> Column:
    """Overlay lane lines by setting the red channel to 255. Each x column is an array with one value per line."""
    y, x = np.mgrid[region.y_far : region.y_near + 1, : region.shape.width]
    depth = region.y_near - region.y_far

    def draw_batch(batch: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        near, dx = near[..., None, None], (far.astype(float) - near)[..., None, None]
        distance = np.abs((x - near) * depth - dx * (region.y_near - y)) / np.hypot(
            dx, depth
        )
        frames = batch.reshape(-1, *region.shape).copy()
        frames[:, region.y_far : region.y_near + 1, :, 0][
            (distance <= thickness / 2).any(axis=1)
        ] = 255
        return frames

    return map_tensors(draw_batch, "array<smallint>", pixels, x_near, x_far)


def _is_local_maximum(
    magnitude: np.ndarray, gx: np.ndarray, gy: np.ndarray
) -> np.ndarray:
    """Return the non-maximum suppression mask along the gradient. Ties keep the first pixel in row-major order."""
    sector = np.rint(np.arctan2(gy, gx) / (np.pi / 4)).astype(int) % 4
    padded = np.pad(magnitude, ((0, 0), (1, 1), (1, 1)))
    _, height, width = magnitude.shape
    is_maximum = np.zeros(magnitude.shape, bool)
    for i, (dy, dx) in enumerate(GRADIENT_STEPS):
        prev_magnitude = padded[:, 1 - dy : 1 - dy + height, 1 - dx : 1 - dx + width]
        next_magnitude = padded[:, 1 + dy : 1 + dy + height, 1 + dx : 1 + dx + width]
        is_maximum |= (
            (sector == i) & (magnitude > prev_magnitude) & (magnitude >= next_magnitude)
        )
    return is_maximum


def _apply_hysteresis(strong_edges: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return a mask of the candidate pixels that are 8-connected to a strong edge, directly or via other candidates."""
    edges = strong_edges.astype(np.int8)
    active_frames = np.arange(len(strong_edges))
    while len(active_frames):
        dilated = (
            correlate(edges[active_frames], (1, 1, 1), (1, 1, 1)) > 0
        ) & candidates[active_frames]
        changed = (dilated != edges[active_frames]).any(axis=(1, 2))
        edges[active_frames] = dilated
        active_frames = active_frames[changed]
    return edges.astype(bool)
