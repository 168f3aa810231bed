"""Motion estimation between consecutive frames, using Lucas-Kanade (1981) optical flow and phase correlation."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    floor,
    hypot,
    least,
    lit,
    posexplode,
    try_divide,
)

from modelyard.functions.columns import ColumnLike
from modelyard.functions.pixels import (
    ImageShape,
    box_sum,
    correlate,
    resize,
    to_greyscale,
)
from modelyard.functions.tensors import map_tensors

# Brightness that encodes a flow magnitude of one pixel per frame.
STRENGTH_PER_PIXEL = 4
PAN_CANDIDATES = 8
# Two pixels match if they differ by at most this fraction of the mean brightness.
TOLERANCE = 0.015
# Candidate shifts are scored on a PATCH x PATCH window and must bring the error below SNAP_RATIO times the current best.
PATCH, SNAP_RATIO = 5, 0.5
# Noise floor in grey levels, added to every matching error so that a flat patch, which fits any shift, keeps its flow.
NOISE = 2.0


def grey_pixels(pixels: ColumnLike) -> Column:
    """Convert an RGB image to greyscale, which reduces the shuffle size to a third."""
    return map_tensors(
        lambda values: to_greyscale(values.reshape(len(values), -1, 3)),
        "array<smallint>",
        pixels,
    )


def frame_difference(prev_frame: ColumnLike, next_frame: ColumnLike) -> Column:
    """Return a struct of ``changed_values`` (count of differing values) and ``mean_change`` (mean absolute difference)."""

    def compute_diff(
        before: np.ndarray, after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        abs_diff = np.abs(after.astype(np.int32) - before)
        return np.count_nonzero(abs_diff, axis=1), abs_diff.mean(axis=1)

    return map_tensors(
        compute_diff,
        "struct<changed_values: int, mean_change: double>",
        prev_frame,
        next_frame,
    )


def estimate_block_flow(
    pairs: DataFrame,
    keep_cols: Sequence[ColumnLike],
    prev_col: str,
    next_col: str,
    shape: ImageShape,
    block_size: int = 16,
) -> DataFrame:
    """Estimate a flow vector ``fx``, ``fy`` per greyscale frame pair and block; zero where the system is singular."""
    row_starts = range(0, shape.height, block_size)
    col_starts = range(0, shape.width, block_size)

    def sum_blocks(*frames: np.ndarray) -> list[np.ndarray]:
        before, after = (
            frame.reshape(-1, shape.height, shape.width).astype(np.int32)
            for frame in frames
        )
        products = np.stack(_normal_equation_terms(before, after), axis=-1)
        sums = np.add.reduceat(
            np.add.reduceat(products, row_starts, axis=1, dtype=np.int64),
            col_starts,
            axis=2,
        )
        return list(sums.reshape(len(sums), -1, 5))

    sums_type = (
        "array<struct<xx: bigint, xy: bigint, yy: bigint, xt: bigint, yt: bigint>>"
    )
    blocks = pairs.select(
        *keep_cols,
        posexplode(map_tensors(sum_blocks, sums_type, prev_col, next_col)).alias(
            "_no", "_sums"
        ),
    )
    fx, fy, determinant = _solve_normal_equations(
        *(col("_sums")[name] for name in ("xx", "xy", "yy", "xt", "yt"))
    )
    flow_cols = {
        "block_y": (col("_no") / len(col_starts)).cast("int"),
        "block_x": col("_no") % len(col_starts),
        "fx": coalesce(try_divide(fx, determinant), lit(0.0)),
        "fy": coalesce(try_divide(fy, determinant), lit(0.0)),
    }
    return blocks.withColumns(flow_cols).drop("_no", "_sums")


def encode_flow(flow: DataFrame) -> DataFrame:
    """Add each flow vector's ``direction`` as a hue from 0 to 180 and its ``strength`` as a brightness up to 255."""
    direction = (atan2("fy", "fx") + math.pi) * 90 / math.pi
    strength = least(STRENGTH_PER_PIXEL * hypot("fx", "fy"), lit(255.0))
    codes = {"direction": direction, "strength": strength}
    # The epsilon stops floating-point error from flooring an exact integer to the one below.
    return flow.withColumns(
        {name: floor(code + 1e-9).cast("int") for name, code in codes.items()}
    )


def estimate_dense_flow(
    prev_frame: ColumnLike,
    next_frame: ColumnLike,
    shape: ImageShape,
    window: int = 15,
    levels: int = 3,
) -> Column:
    """Estimate per-pixel flow (fx, fy) between two greyscale frames, compensating for exposure changes.

    Fits a smooth flow over the ``window`` around each pixel, coarse to fine on a pyramid with ``levels`` levels. This
    blurs motion boundaries, so a pixel snaps to a candidate shift wherever that gives a much lower matching error.
    The flow is zero if either frame is blank.
    """

    def estimate(*frames: np.ndarray) -> np.ndarray:
        before, after = (
            frame.reshape(-1, shape.height, shape.width).astype(np.float32)
            for frame in frames
        )
        shifts = _find_candidate_shifts(before, after)
        after = after / shifts.gain[0, :, None, None].astype(np.float32)
        flow = _snap_flow_to_shifts(
            before,
            after,
            _fit_pyramidal_flow(before, after, window, levels),
            shifts,
            window / 2,
        )
        return flow * _have_texture(before, after)[:, None, None, None]

    return map_tensors(estimate, "array<float>", prev_frame, next_frame)


def flow_to_image(
    flow: ColumnLike,
    shape: ImageShape,
    rows: slice = slice(None),
    columns: slice = slice(None),
) -> Column:
    """Render a crop of a dense flow field as a struct of ``mean_speed`` and RGB ``pixels``.

    Hue encodes direction and brightness encodes magnitude, at full saturation.
    """

    def render(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fx, fy = np.split(
            vectors.reshape(-1, shape.height, shape.width, 2)[:, rows, columns],
            2,
            axis=-1,
        )
        speed = np.hypot(fx, fy)
        hue_sector = (np.arctan2(fy, fx) + np.pi) * 3 / np.pi
        phase = (hue_sector + np.array([5, 3, 1])) % 6
        brightness = np.floor(np.minimum(STRENGTH_PER_PIXEL * speed, 255))
        return speed.mean(axis=(1, 2, 3)), np.rint(
            brightness * (1 - np.minimum(phase, 4 - phase).clip(0, 1))
        )

    return map_tensors(render, "struct<mean_speed: double, pixels: array<int>>", flow)


def estimate_global_motion(
    prev_frame: ColumnLike,
    next_frame: ColumnLike,
    shape: ImageShape,
    tolerance: float = TOLERANCE,
) -> Column:
    """Estimate the integer translation between greyscale frames as a struct of ``pan_x``, ``pan_y`` and ``changed_share``.

    Phase correlation gives one peak per moving surface, whereas a fitted flow would blend them. Of the top peaks, the
    pan is the one with the most pixels matching within ``tolerance``, relative to mean brightness. ``changed_share``
    is the fraction of overlapping pixels that do not match. A blank frame gives zero pan and a ``changed_share`` of 1.
    """

    def estimate(*frames: np.ndarray) -> tuple[np.ndarray, ...]:
        before, after = (
            frame.reshape(-1, shape.height, shape.width) for frame in frames
        )
        dx, dy, _, match_count, overlap_count = (
            ranked[0] for ranked in _find_candidate_shifts(before, after, tolerance)
        )
        has_texture = _have_texture(before, after)
        return (
            dx * has_texture,
            dy * has_texture,
            1 - match_count * has_texture / overlap_count,
        )

    return map_tensors(
        estimate,
        "struct<pan_x: int, pan_y: int, changed_share: double>",
        prev_frame,
        next_frame,
    )


class _ShiftCandidates(NamedTuple):
    """Integer shifts indexed by rank and frame pair, with brightness gain and matching and overlapping pixel counts."""

    dx: np.ndarray
    dy: np.ndarray
    gain: np.ndarray
    agreeing: np.ndarray
    visible: np.ndarray


def _find_candidate_shifts(
    before: np.ndarray, after: np.ndarray, tolerance: float = TOLERANCE
) -> _ShiftCandidates:
    """Return the shifts at the top phase correlation peaks, ranked by number of matching pixels."""
    batch_size, height, width = before.shape
    means = [
        frame.mean(axis=(1, 2), keepdims=True).clip(min=1) for frame in (before, after)
    ]
    before, after = before / means[0], after / means[1]
    # Taper the frame borders, which never move and would otherwise produce a spurious peak.
    taper = np.sqrt(np.outer(np.hanning(height), np.hanning(width)))
    cross_power = (
        np.fft.rfft2((after - 1) * taper) * np.fft.rfft2((before - 1) * taper).conj()
    )
    correlation = np.fft.irfft2(
        cross_power / np.abs(cross_power).clip(min=1e-9), taper.shape
    ).reshape(batch_size, -1)
    candidates = []
    for peak in np.argsort(-correlation, axis=1, kind="stable")[:, :PAN_CANDIDATES].T:
        dy, dx = (
            (index + size // 2) % size - size // 2
            for index, size in zip(np.divmod(peak, width), taper.shape)
        )
        aligned, in_bounds = _shift_planes(after, dx[:, None, None], dy[:, None, None])
        exposure = np.median(
            aligned / before.clip(min=tolerance), axis=(1, 2), keepdims=True
        )
        is_match = in_bounds & (np.abs(aligned - exposure * before) <= tolerance)
        gain = np.where(exposure > 0, exposure, 1) * means[1] / means[0]
        candidates.append(
            _ShiftCandidates(
                dx,
                dy,
                gain.ravel(),
                is_match.sum(axis=(1, 2)),
                in_bounds.sum(axis=(1, 2)),
            )
        )
    order = np.argsort(
        [-candidate.agreeing for candidate in candidates], axis=0, kind="stable"
    )
    return _ShiftCandidates(
        *[
            np.take_along_axis(np.array(values), order, axis=0)
            for values in zip(*candidates)
        ]
    )


def _fit_pyramidal_flow(
    before: np.ndarray, after: np.ndarray, window: int, levels: int
) -> np.ndarray:
    """Fit Lucas-Kanade flow coarse to fine. Damping retains the coarser estimate in flat or single-edge windows."""
    pyramid = [[before, after]]
    damping = window * window
    flow = np.zeros((len(before), 1, 1, 2))
    for _ in range(levels - 1):
        pyramid.append(
            [
                correlate(frame, (1, 2, 1), (1, 2, 1))[:, ::2, ::2] / 16
                for frame in pyramid[-1]
            ]
        )
    for frames in reversed(pyramid):
        initial_flow = 2 * resize(flow, *frames[0].shape[1:])
        xx, xy, yy, xt, yt = (
            box_sum(term, window)
            for term in _warped_equation_terms(*frames, initial_flow)
        )
        prior_x, prior_y = np.moveaxis(initial_flow, -1, 0) * damping / 2
        fx, fy, determinant = _solve_normal_equations(
            xx + damping, xy, yy + damping, xt - prior_x, yt - prior_y
        )
        flow = np.stack([fx / determinant, fy / determinant], axis=-1)
    return flow


def _snap_flow_to_shifts(
    before: np.ndarray,
    after: np.ndarray,
    fitted_flow: np.ndarray,
    shifts: _ShiftCandidates,
    max_distance: float,
) -> np.ndarray:
    """Apply each candidate shift in turn wherever its patch error is below ``SNAP_RATIO`` times the current best.

    A shift must be within ``max_distance`` of the fitted flow, to avoid matching unrelated highlights across the frame.
    """

    def compute_patch_error(aligned: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
        error_sum = box_sum(np.abs(aligned - before) * in_bounds, PATCH)
        valid_count = box_sum(in_bounds, PATCH)
        return np.where(
            valid_count >= PATCH, NOISE + error_sum / valid_count.clip(min=1), np.inf
        )

    flow = fitted_flow
    best_error = compute_patch_error(*_warp_bilinear(after, fitted_flow))
    for dx, dy in zip(shifts.dx[..., None, None], shifts.dy[..., None, None]):
        error = compute_patch_error(*_shift_planes(after, dx, dy))
        shift = np.stack([dx, dy], axis=-1)
        is_better = (error < SNAP_RATIO * best_error) & (
            np.abs(shift - fitted_flow).max(axis=-1) <= max_distance
        )
        flow = np.where(is_better[..., None], shift, flow)
        best_error = np.where(is_better, error, best_error)
    return flow


def _shift_planes(
    planes: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the planes at integer offsets, wrapping at the edges. Return the values and an in-bounds mask."""
    batch_size, height, width = planes.shape
    to_y = np.arange(height)[:, None] + dy
    to_x = np.arange(width) + dx
    in_bounds = (to_y % height == to_y) & (to_x % width == to_x)
    return (
        planes[np.arange(batch_size)[:, None, None], to_y % height, to_x % width],
        in_bounds,
    )


def _warp_bilinear(
    planes: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_shift_planes``, but with bilinear interpolation for subpixel offsets."""
    values = 0
    weights = 0
    floored = np.floor(flow).astype(int)
    for corner in np.ndindex(2, 2):
        aligned, in_bounds = _shift_planes(
            planes, *np.moveaxis(floored + corner, -1, 0)
        )
        weight = (1 - np.abs(floored + corner - flow)).prod(axis=-1) * in_bounds
        values = values + weight * aligned
        weights = weights + weight
    return values / weights.clip(min=0.5), weights >= 0.5


def _have_texture(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (np.ptp(before, axis=(1, 2)) > 0) & (np.ptp(after, axis=(1, 2)) > 0)


def _normal_equation_terms(before: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """Compute the five terms of the normal equations. Spatial gradients are doubled so integer inputs stay integers."""
    gx = correlate(before, (1,), (-1, 0, 1))
    gy = correlate(before, (-1, 0, 1), (1,))
    gt = after - before
    return [gx * gx, gx * gy, gy * gy, gx * gt, gy * gt]


def _warped_equation_terms(
    before: np.ndarray, after: np.ndarray, flow: np.ndarray
) -> list[np.ndarray]:
    """Compute ``_normal_equation_terms`` with ``after`` warped by ``flow``, clamped to the frame bounds."""
    batch_size, height, width = before.shape
    y, x = np.indices((height, width))
    to_x = np.rint(x + flow[..., 0]).clip(0, width - 1).astype(int)
    to_y = np.rint(y + flow[..., 1]).clip(0, height - 1).astype(int)
    xx, xy, yy, xt, yt = _normal_equation_terms(
        before, after[np.arange(batch_size)[:, None, None], to_y, to_x]
    )
    half_dx, half_dy = (to_x - x) / 2, (to_y - y) / 2
    return [
        xx,
        xy,
        yy,
        xt - xx * half_dx - xy * half_dy,
        yt - xy * half_dx - yy * half_dy,
    ]


def _solve_normal_equations[Sum: (Column, np.ndarray)](
    xx: Sum, xy: Sum, yy: Sum, xt: Sum, yt: Sum
) -> tuple[Sum, Sum, Sum]:
    """Return the numerators of fx and fy and their common denominator, the determinant."""
    return 2 * (xy * yt - yy * xt), 2 * (xy * xt - xx * yt), xx * yy - xy * xy
