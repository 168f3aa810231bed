"""Test camera path estimation and dense optical flow on clips cropped from a known scene."""

import numpy as np
import pytest

from modelyard.functions.pixels import ImageShape, box_sum
from modelyard.operators.motion import estimate_dense_flow
from modelyard.plans.frames.motion import camera_paths
from modelyard.plans.frames.queries import clip_camera_paths
from tests.comparison import collect_rows, run_sql

CLIP_SCHEMA = "clip_id bigint, frame_no bigint, pixels array<smallint>"


def make_texture(seed: int) -> np.ndarray:
    smoothed_noise = box_sum(
        box_sum(np.random.default_rng(seed).standard_normal((1, 120, 140)), 5), 5
    )[0]
    return (128 + 45 * smoothed_noise / smoothed_noise.std()).clip(0, 255).astype(int)


def frame(offset_x: int, offset_y: int, foreground_x: int | None = None) -> list[int]:
    crop = make_texture(0)[30 - offset_y : 78 - offset_y, 30 - offset_x : 94 - offset_x]
    if foreground_x is not None:
        crop[12:34, foreground_x : foreground_x + 22] = make_texture(1)[20:42, 20:42]
    return np.repeat(crop, 3).tolist()


def compute_optical_flow(table, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    frame_pair_df = table(
        [(np.ravel(before).tolist(), np.ravel(after).tolist())],
        "before array<int>, after array<int>",
    )
    return np.reshape(
        frame_pair_df.select(
            estimate_dense_flow("before", "after", ImageShape(48, 64))
        ).first()[0],
        (48, 64, 2),
    )


@pytest.mark.parametrize("dimming", [1, 3])
def test_flow_separates_foreground_and_background_motion_across_exposures(
    table, dimming
):
    before = np.array(frame(0, 0, 20)[::3])
    after = np.array(frame(2, -1, 17)[::3]) // dimming
    expected = np.full((48, 64, 2), (2, -1))
    expected[12:34, 20:42] = (-3, 0)
    is_correct = (
        np.linalg.norm(compute_optical_flow(table, before, after) - expected, axis=-1)
        < 0.5
    )
    assert is_correct.mean() > 0.8 and is_correct[15:31, 23:39].mean() > 0.95


def test_flow_is_subpixel_accurate_for_zoom_and_zero_for_black_frame(table):
    y, x = np.indices((48, 64)) - np.array([24, 32])[:, None, None]
    waves = (
        128 + 60 * np.sin(x / zoom / 4) + 60 * np.sin(y / zoom / 3)
        for zoom in (1, 1.04)
    )
    before, after = (np.rint(wave).astype(int) for wave in waves)
    errors = np.linalg.norm(
        compute_optical_flow(table, before, after) - 0.04 * np.stack([x, y], axis=-1),
        axis=-1,
    )
    assert errors[6:-6, 6:-6].mean() < 0.15
    assert not compute_optical_flow(table, before, 0 * after).any()


def test_pans_accumulate_across_missing_truncated_and_duplicate_frames_and_ignore_foreground(
    table,
):
    offsets = {0: (0, 0), 1: (2, -1), 2: (2, -1), 5: (5, 1), 6: (4, 1)}
    rows = [(1, frame_no, frame(*offset)) for frame_no, offset in offsets.items()]
    rows += [
        rows[1],
        (1, 3, frame(3, 0)[:100]),
        (2, 0, frame(0, 0, 20)),
        (2, 1, frame(2, 0, 19)),
        (3, 0, frame(0, 0)),
    ]
    *static_scene_rows, foreground_row = sorted(
        collect_rows(camera_paths(table(rows, CLIP_SCHEMA)))
    )
    assert [row[1:5] for row in static_scene_rows] == [
        (1, 0, 2, -1),
        (2, 1, 0, 0),
        (5, 2, 3, 2),
        (6, 5, -1, 0),
    ]
    assert all(
        row[6:] == offsets[row[1]] and row[5] < 0.05 for row in static_scene_rows
    )
    assert foreground_row[:5] == (2, 1, 0, 2, 0) and 0.1 < foreground_row[5] < 0.35
    assert camera_paths(table([], CLIP_SCHEMA)).collect() == []


def test_pan_is_recovered_for_dark_frame_and_zero_for_black_frame(table):
    rows = [
        (1, 0, frame(0, 0)),
        (1, 1, [value // 2 for value in frame(-3, 2)]),
        (1, 2, [0] * 9_216),
    ]
    dark_row, black_row = sorted(collect_rows(camera_paths(table(rows, CLIP_SCHEMA))))
    assert dark_row[3:5] == (-3, 2) and dark_row[5] < 0.05
    assert black_row[3:] == (0, 0, 1.0, -3, 2)


def test_clip_camera_paths_match_brute_force_shift_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    frame_rows = collect_rows(
        run_sql(
            "SELECT clip_id, frame_no, pixels FROM clip_frames WHERE len(pixels) = 9216",
            data_dir,
        )
    )
    frames = {
        (clip_id, frame_no): np.reshape(pixels, (48, 64, 3)).mean(axis=2)
        for clip_id, frame_no, pixels in frame_rows
    }
    paths = collect_rows(clip_camera_paths(spark, data_dir))
    shifts = [(x, y) for x in range(-8, 9) for y in range(-8, 9)]
    assert len(paths) == len(frames) - len({clip_id for clip_id, _ in frames})

    def count_matching_pixels(
        before: np.ndarray, after: np.ndarray, x: int, y: int
    ) -> int:
        return np.sum(
            np.pad(after, 8, constant_values=-1)[8 + y : 56 + y, 8 + x : 72 + x]
            == before
        )

    # Exact pixel matching is a valid reference only when both frames have the same exposure.
    pan_matches = []
    for clip_id, frame_no, prev_frame_no, x, y, *_ in paths:
        counts = [
            count_matching_pixels(
                frames[clip_id, prev_frame_no], frames[clip_id, frame_no], *shift
            )
            for shift in shifts
        ]
        if max(counts) > 48 * 64 / 3:
            pan_matches.append(shifts[np.argmax(counts)] == (x, y))
    assert len(pan_matches) > 0.8 * len(paths) and np.mean(pan_matches) > 0.98
