"""Tests for image, lane and motion operators against naive per-pixel reference implementations."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import size

from modelyard.cli import main
from modelyard.functions.pixels import ImageShape
from modelyard.operators import masks, pictures
from modelyard.operators.lanes import fit_lanes, filter_by_region
from modelyard.plans.frames import lanes, motion
from modelyard.plans.frames.camera import FRAME_SHAPE, FRAME_SCHEMA, road_region
from modelyard.plans.steering.models import model_inputs
from modelyard.sources.picture_files import scan_images
from tests.comparison import assert_same_rows, collect_rows

PIXEL_COORDS = list(product(range(48), range(64)))
NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def make_noisy_frame(seed: int) -> np.ndarray:
    """Generate a frame of random patches with strong, weak and tied edges. Odd seeds add noise."""
    rng = np.random.default_rng(seed)
    patches = rng.integers(60, 160, (8, 8, 3)).repeat(6, axis=0).repeat(8, axis=1)
    return patches + rng.integers(0, 12, FRAME_SHAPE) * (seed % 2)


def make_frames_df(table, frames: dict[int, np.ndarray]):
    """Build a DataFrame for one drive with every frame duplicated, plus one truncated frame."""
    rows = [
        (1, frame_no, frame.astype(int).ravel().tolist())
        for frame_no, frame in frames.items()
    ]
    return table([*rows, *rows, (1, 2, [1, 2, 3])], FRAME_SCHEMA)


def to_greyscale(frame: np.ndarray) -> dict:
    return {
        coord: (int(frame[coord] @ [299, 587, 114]) + 500) // 1000
        for coord in PIXEL_COORDS
    }


def get_clamped_pixel(image: dict, y: int, x: int) -> int:
    return image[min(max(y, 0), 47), min(max(x, 0), 63)]


def compute_reference_edges(frame: np.ndarray) -> list[tuple]:
    grey = to_greyscale(frame)
    blurred = {
        (y, x): (
            sum(
                (2 - abs(dy)) * (2 - abs(dx)) * get_clamped_pixel(grey, y + dy, x + dx)
                for dy, dx in NEIGHBOUR_OFFSETS
            )
            + 8
        )
        // 16
        for y, x in PIXEL_COORDS
    }
    gx = {
        (y, x): sum(
            dx * (2 - abs(dy)) * get_clamped_pixel(blurred, y + dy, x + dx)
            for dy, dx in NEIGHBOUR_OFFSETS
        )
        for y, x in PIXEL_COORDS
    }
    gy = {
        (y, x): sum(
            dy * (2 - abs(dx)) * get_clamped_pixel(blurred, y + dy, x + dx)
            for dy, dx in NEIGHBOUR_OFFSETS
        )
        for y, x in PIXEL_COORDS
    }
    magnitude = {coord: abs(gx[coord]) + abs(gy[coord]) for coord in PIXEL_COORDS}
    candidates = set()
    for y, x in PIXEL_COORDS:
        angle = math.radians(
            45 * round(math.degrees(math.atan2(gy[y, x], gx[y, x])) / 45)
        )
        dy, dx = round(math.sin(angle)), round(math.cos(angle))
        prev_mag, next_mag = (
            magnitude.get(coord, 0)
            for coord in sorted([(y + dy, x + dx), (y - dy, x - dx)])
        )
        if magnitude[y, x] > max(50, prev_mag) and magnitude[y, x] >= next_mag:
            candidates.add((y, x))
    edges = [coord for coord in candidates if magnitude[coord] > 150]
    for y, x in edges:
        edges += (
            {(y + dy, x + dx) for dy, dx in NEIGHBOUR_OFFSETS} & candidates
        ) - set(edges)
    return [
        (x, y, magnitude[y, x])
        for y, x in edges
        if 25 <= y <= 36 and 11 * min(x, 64 - x) >= 24 * (36 - y)
    ]


def test_edge_points(table):
    frames = {
        0: make_noisy_frame(0),
        1: make_noisy_frame(1),
        3: make_noisy_frame(3),
        4: np.zeros(FRAME_SHAPE, int),
    }
    expected = [
        (1, frame_no, *edge)
        for frame_no, frame in frames.items()
        for edge in compute_reference_edges(frame)
    ]
    assert any(magnitude <= 150 for *_, magnitude in expected)
    assert_same_rows(lanes.extract_road_edges(make_frames_df(table, frames)), expected)


def test_block_motion(table):
    ramp = np.broadcast_to(np.arange(64)[:, None] * 3, FRAME_SHAPE)
    frames = {
        0: make_noisy_frame(1),
        1: np.roll(make_noisy_frame(1), 1, axis=1),
        5: ramp,
        6: make_noisy_frame(2),
    }
    expected = []
    for previous_no, frame_no in [(0, 1), (1, 5), (5, 6)]:
        before, after = to_greyscale(frames[previous_no]), to_greyscale(
            frames[frame_no]
        )
        for block in product(range(3), range(4)):
            coords = [(y, x) for y, x in PIXEL_COORDS if (y // 16, x // 16) == block]
            gradients = [
                [
                    get_clamped_pixel(before, y, x + 1)
                    - get_clamped_pixel(before, y, x - 1),
                    get_clamped_pixel(before, y + 1, x)
                    - get_clamped_pixel(before, y - 1, x),
                ]
                for y, x in coords
            ]
            flow, _, rank, _ = np.linalg.lstsq(
                np.array(gradients) / 2,
                [before[coord] - after[coord] for coord in coords],
            )
            fx, fy = np.round(flow, 12) + 0.0 if rank == 2 else (0.0, 0.0)
            colour_codes = (math.atan2(fy, fx) + math.pi) * 90 / math.pi, min(
                4 * math.hypot(fx, fy), 255
            )
            expected.append(
                (
                    1,
                    frame_no,
                    previous_no,
                    *block,
                    fx,
                    fy,
                    *[math.floor(code + 1e-9) for code in colour_codes],
                )
            )
    assert_same_rows(
        motion.compute_block_vectors(make_frames_df(table, frames)), expected
    )


def test_dense_optical_flow_recovers_known_shift(spark, table, output):
    y, x, _ = np.indices(FRAME_SHAPE)
    waves = [
        128 + 60 * np.sin((x - shift) / 4) + 60 * np.sin(y / 4) for shift in (0, 1)
    ]
    result = motion.render_flow_images(
        make_frames_df(table, {0: waves[0], 1: waves[1], 3: waves[1]}), output
    )
    moving, stationary = result.orderBy("frame_no").collect()
    assert moving.mean_speed == pytest.approx(1, abs=0.05)
    red, green, blue = np.reshape(moving.pixels, (-1, 3)).T
    assert not red.any() and green.min() >= 3 and blue.min() >= 3
    assert stationary.previous_no == 1 and not any(stationary.pixels)
    written = scan_images(spark, output.latest("motion"))
    assert_same_rows(
        written.select("path", "pixels"), collect_rows(result.select("path", "pixels"))
    )


def test_dense_optical_flow_recovers_multi_pixel_shift(table, output):
    frames_df = make_frames_df(
        table,
        {0: make_noisy_frame(1), 1: np.roll(make_noisy_frame(1), (3, -4), axis=(0, 1))},
    )
    assert motion.render_flow_images(
        frames_df, output
    ).first().mean_speed == pytest.approx(5, abs=0.25)


@pytest.mark.parametrize("paint_only", [False, True])
def test_synthetic_lanes_are_detected_and_annotated(spark, table, output, paint_only):
    road = np.full(FRAME_SHAPE, 70)
    for y in range(22, 44):
        for x in (round(10 + (36 - y) * 1.5), round(54 - (36 - y) * 1.5)):
            road[y, max(x - 1, 0) : x + 1] = 240
    lanes_df = lanes.detect_lanes(
        make_frames_df(table, {0: road, 1: np.full(FRAME_SHAPE, 240)}),
        output,
        paint_only,
    )
    assert (
        np.abs(
            np.array(sorted(collect_rows(lanes_df)))
            - [(1, 0, -1, 10, 26), (1, 0, 1, 54, 37)]
        ).max()
        <= 2
    )
    (written,) = scan_images(spark, output.latest("frames")).collect()
    overlay = np.reshape(written.pixels, FRAME_SHAPE) - road
    assert (
        overlay[25:37, :, 0].any(axis=1).all()
        and not overlay[..., 1:].any()
        and not overlay[:25].any()
    )


def test_lane_fit_filters_slopes_and_handles_zero_slope_fit(table):
    segments = [
        (0, 0, 10, 40, 40),
        (0, 5, 0, 5, 9),
        (0, 0, 0, 9, 9),
        (0, 3, 3, 3, 3),
        (1, 0, 1, 2, 2),
        (1, 2, 0, 4, 1),
    ]
    fitted = fit_lanes(
        table(segments, "frame int, x1 int, y1 int, x2 int, y2 int"), ["frame"], 101, 50
    )
    assert_same_rows(
        fitted, [(0, 1, 1, 0.75, 10.0, 121, 53), (1, 1, 2, 0.0, 1.0, None, None)]
    )


def test_model_inputs_interpolate_bottom_rows(table):
    frame, expected = make_noisy_frame(5), []
    for i, j, channel in product(range(7), range(20), range(3)):
        x_interpolated = [
            np.interp((j + 0.5) * 64 / 20 - 0.5, range(64), row)
            for row in frame[18:, :, channel]
        ]
        expected.append(
            np.interp((i + 0.5) * 30 / 7 - 0.5, range(30), x_interpolated) / 255
        )
    assert_same_rows(
        table([(1, 0, frame.ravel().tolist())], FRAME_SCHEMA).select(model_inputs()),
        [(expected,)],
    )


def test_pooling_and_unpooling(table):
    rows = [
        (0, 3, 3, 2, list(range(1, 19))),
        (1, 1, 3, 1, [5, 5, 0]),
        (2, 2, 2, 1, [1, 7, 7, 7]),
    ]
    pooled = pictures.max_pool(
        table(
            rows, "id int, height int, width int, channels int, pixels array<smallint>"
        ).coalesce(1)
    )
    result = pooled.select(
        "id", "pooled", "offsets", pictures.unpool("pooled", "offsets", size("pixels"))
    )
    maxima = [9, 10, 11, 12, 15, 16, 17, 18]
    first_row = (
        0,
        maxima,
        [value - 1 for value in maxima],
        [value * (value in maxima) for value in range(1, 19)],
    )
    assert_same_rows(
        result, [first_row, (1, [5, 0], [0, 2], [5, 0, 0]), (2, [7], [1], [0, 7, 0, 0])]
    )


@pytest.mark.parametrize("columns_first", [False, True])
def test_contact_sheets(table, columns_first):
    tiles = np.random.default_rng(0).integers(10, 30, (8, 2, 3, 1))
    expected = np.zeros((2, 2 * 3, 3 * 4, 1))
    for i, tile in enumerate(tiles):
        row, column = divmod(i % 6, 2)[::-1] if columns_first else divmod(i % 6, 3)
        scaled = (tile - tiles.min()) / (tiles.max() - tiles.min())
        expected[i // 6, 3 * row + 1 : 3 * row + 3, 4 * column + 1 : 4 * column + 4] = (
            scaled
        )
    df = table(
        [(10 * i, tile.ravel().tolist()) for i, tile in enumerate(tiles)],
        "id int, pixels array<int>",
    )
    sheets = pictures.build_contact_sheets(
        pictures.minmax_scale(df, "pixels"),
        ["id"],
        ImageShape(2, 3, 1),
        (2, 3),
        1,
        columns_first,
    )
    assert_same_rows(
        sheets,
        [(i, 6, 12, 1, sheet.ravel().tolist()) for i, sheet in enumerate(expected)],
    )


def test_channel_layout_and_palette_round_trips(table):
    shape = ImageShape(1, 2)
    colours = [(4, 5, 6), (1, 2, 3)]
    planes = pictures.channels_first("pixels", shape)
    classes = masks.mask_to_classes("pixels", {(1, 2, 3): 1, (9, 9, 9): 7}, default=0)
    converted = table([([1, 2, 3, 4, 5, 6],)], "pixels array<int>").select(
        planes.alias("planes"), classes.alias("classes")
    )
    restored = converted.select(
        "*",
        pictures.channels_last("planes", shape),
        masks.classes_to_colours("classes", colours),
    )
    assert collect_rows(restored) == [
        ([1, 4, 2, 5, 3, 6], [1, 0], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 6])
    ]


def test_cli_accepts_custom_frame_shape(spark, table, tmp_path, output):
    y, x, _ = np.indices((120, 160, 3))
    road = np.where(abs(x - 25 - (90 - y) * 1.5) < 2, 240, 70)
    make_frames_df(table, {0: road, 1: road}).write.parquet(str(tmp_path / "frames"))
    for command in ("frames-lanes", "frames-motion"):
        main([command, str(tmp_path / "frames"), output.root, "--shape", "120x160"])
    assert (
        np.abs(np.array(output.read_table("lanes").first())[2:] - (-1, 25, 67)).max()
        <= 2
    )
    assert collect_rows(
        scan_images(spark, output.latest("motion")).select("height", "width")
    ) == [(75, 126)]


def test_streaming_command_resumes_from_previous_run(spark, table, tmp_path, output):
    input_dir = str(tmp_path / "arrivals")
    for frame_no, value in enumerate([10, 13]):
        table([(1, frame_no, [value] * FRAME_SHAPE.size)], FRAME_SCHEMA).write.mode(
            "append"
        ).parquet(input_dir)
        main(["frames-stream-changes", input_dir, output.root])
    assert_same_rows(
        motion.emit_frame_changes(spark, input_dir, output.root),
        [(1, 1, 0, FRAME_SHAPE.size, 3.0)],
    )


def test_argmax_selects_highest_scoring_class_per_pixel(table):
    scores = [1, 2, 3, 4, 5, 6, 8, 7, 9, 10, 11, 12, 13, 14, 16, 15, 17, 17]
    classes = table([(scores,)], "scores array<int>").select(
        masks.argmax_classes("scores", 2)
    )
    assert classes.first()[0] == [1, 1, 1, 0, 1, 1, 1, 0, 0]


def test_road_region_includes_corners(table):
    corners = [(0, 36), (24, 25), (40, 25), (64, 36)]
    outside = [(23, 25), (41, 25), (32, 24), (32, 37), (2, 35)]
    assert_same_rows(
        filter_by_region(
            table(corners + outside, "x int, y int"), road_region(FRAME_SHAPE)
        ),
        corners,
    )
