"""Tests for image models on small synthetic images, evaluated on held-out data. Some inputs are truncated."""

from pathlib import Path

import numpy as np
import pytest

from modelyard.plans.frames.camera import FRAME_SHAPE, FRAME_SCHEMA
from modelyard.plans.pictures import classification, generation
from modelyard.plans.scenes import road, street
from modelyard.plans.steering import logs
from modelyard.plans.steering import models as steering
from modelyard.sources.model_store import load_weights, save_weights
from tests.comparison import assert_same_rows, collect_column, collect_rows

IMAGE_SCHEMA = (
    "image_id bigint, image_set string, split string, label int, pixels array<smallint>"
)
FILE_SCHEMA = "path string, height int, width int, channels int, pixels array<smallint>"
SPLITS = np.array(["train", "train", "train", "valid", "test"] * 24)
LABELS = np.arange(len(SPLITS)) % 3


def make_bar_images(size: int) -> np.ndarray:
    """Generate one image per label: a horizontal, vertical or diagonal bar with a small random offset."""
    y, x = np.indices((size, size)) - size // 2
    shifts = np.random.default_rng(0).integers(-1, 2, len(LABELS))
    return np.array(
        [
            200 * (abs((y, x, x - y)[label] - shift) < 3)
            for label, shift in zip(LABELS, shifts)
        ]
    )


def make_image_rows(
    image_set: str, images: np.ndarray, first_id: int = 0
) -> list[tuple]:
    labelled = zip(
        SPLITS.tolist(), LABELS.tolist(), images.reshape(len(images), -1).tolist()
    )
    return [
        (first_id + i, image_set, *row)
        for i, row in enumerate([*labelled, ("train", 0, [1]), ("test", 0, [])])
    ]


def read_output_lines(directory: str) -> list[str]:
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.fixture
def digits(table):
    return table(make_image_rows("digits", make_bar_images(28)), IMAGE_SCHEMA)


@pytest.fixture
def colour_pictures(table):
    objects = np.stack([make_bar_images(32)] * 3, axis=1)
    numbers = np.stack([make_bar_images(32)] * 3, axis=-1)
    return table(
        make_image_rows("objects", objects)
        + make_image_rows("numbers", numbers, first_id=1_000),
        IMAGE_SCHEMA,
    )


def test_digit_recognition_from_pixel_columns(spark, tmp_path, output):
    pixels = make_bar_images(28).reshape(len(LABELS), -1)
    header = ",".join(classification.PIXEL_COLUMNS)
    np.savetxt(
        tmp_path / "train.csv",
        np.column_stack([LABELS, pixels])[:90],
        "%d",
        ",",
        header=f"label,{header}",
        comments="",
    )
    np.savetxt(
        tmp_path / "test.csv",
        pixels[90:],
        "%d",
        ",",
        header=header,
        footer="0,0,0",
        comments="",
    )
    scores = classification.run_digit_recognition(
        spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv", output.root
    )
    assert collect_column(scores, "prediction", "image_no") == LABELS[90:].tolist()
    assert np.array(collect_column(scores, "probabilities", "image_no")).shape == (
        30,
        10,
    )
    assert output.read_table("rejected").first().value_count == 3


def test_dense_network_scores_with_latest_checkpoint(digits, output):
    scores = classification.train_dense_network(
        digits, output, hidden=(8,), steps=16, checkpoint_every=8
    )
    assert collect_column(scores, "prediction", "image_id") == LABELS.tolist()
    assert output.latest("checkpoints").endswith("2")
    losses = collect_column(output.metric_log().read(), "value", "step")
    assert losses == sorted(losses, reverse=True)


def test_object_classifier(colour_pictures, output):
    classification.classify_objects(colour_pictures, output)
    assert output.read_report("accuracy") == {
        "examples": 24,
        "correct": 24,
        "accuracy": 1.0,
    }


def test_softmax_gradient_descent_matches_numpy(digits, output):
    inputs = np.column_stack(
        [make_bar_images(28).reshape(len(LABELS), -1) / 255, np.ones(len(LABELS))]
    )
    weights = np.zeros((785, 10))
    expected = []
    train_mask = SPLITS == "train"
    for step in range(4):
        probs = np.exp(inputs @ weights)
        probs /= probs.sum(axis=1, keepdims=True)
        losses, correct = (
            -np.log(probs[np.arange(len(LABELS)), LABELS]),
            probs.argmax(axis=1) == LABELS,
        )
        expected += [
            (
                step,
                s,
                losses[SPLITS == s].mean(),
                correct[SPLITS == s].mean(),
                step == 3,
            )
            for s in ("train", "valid")
        ]
        best_weights = weights
        weights = (
            weights
            - 0.5
            * inputs[train_mask].T
            @ (probs - np.eye(10)[LABELS])[train_mask]
            / train_mask.sum()
        )
    assert_same_rows(
        classification.train_softmax_by_descent(digits, output, steps=3), expected
    )
    assert np.allclose(
        np.vstack(load_weights(output.spark, output.path("best"))), best_weights
    )
    assert (
        classification.train_softmax_by_descent(
            digits.filter("split = 'valid'"), output
        ).count()
        == 0
    )


def test_nearest_centroid_report_matches_numpy(digits):
    inputs = make_bar_images(28).reshape(len(LABELS), -1) / 255
    centroids = np.zeros((10, 784))
    centroids[:3] = [
        inputs[(SPLITS == "train") & (LABELS == label)].mean(axis=0)
        for label in range(3)
    ]
    scores = -np.square(inputs[:, None] - centroids).sum(axis=2) / 2
    losses = (
        np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(LABELS)), LABELS]
    )
    expected = [
        (split, count, 1.0, 1.0, 1.0, losses[SPLITS == split].mean())
        for split, count in (("train", 72), ("valid", 24))
    ]
    assert_same_rows(classification.evaluate_nearest_centroid(digits), expected, 1e-12)


def test_2d_latent_codes_reconstruct_held_out_digits(digits, output):
    encoded = generation.encode_digits(digits, output)
    originals = make_bar_images(28).reshape(len(LABELS), -1)[SPLITS != "train"] / 255
    assert (
        np.mean(
            (np.array(collect_column(encoded, "decoded", "image_id")) - originals) ** 2
        )
        < 0.5 * originals.var(axis=0).mean()
    )
    assert output.read_table("losses").count() == 3


def test_generator_reconstructs_and_samples(colour_pictures, output):
    generated = generation.generate_images(colour_pictures, output, rounds=2)
    originals = np.tile(
        make_bar_images(32)[SPLITS == "test"].repeat(3).reshape(24, -1), (2, 1)
    )
    assert (
        np.mean(
            (
                np.array(collect_column(generated, "reconstruction", "image_id"))
                - originals
            )
            ** 2
        )
        < 0.5 * originals.var(axis=0).mean()
    )
    assert len(np.unique(collect_column(generated, "sample", "image_id"), axis=0)) == 48
    assert len(list(Path(output.root).glob("*/*/*/sheet_0.png"))) == 4


def make_image_and_mask(
    shape, index: int, image_colours: list, mask_colours: list
) -> tuple[tuple, tuple]:
    """Return an image of a box on a background and its mask, each as (height, width, channels, pixels)."""
    class_map = np.zeros(shape[:2], int)
    class_map[5 + index % 7 :, 2 * index : 2 * index + 20] = 1
    return tuple(
        (*shape, np.array(colours)[class_map].ravel().tolist())
        for colours in (image_colours, mask_colours)
    )


def test_street_model_trains_and_scores_from_manifests(spark, table, tmp_path, output):
    rows = [("street/masks/notes.txt", None, None, None, None)]
    for i in range(12):
        image, mask = make_image_and_mask(
            street.SHAPE,
            i,
            [(90, 160, 230), (70, 70, 70)],
            [street.COLOURS[21], street.COLOURS[17]],
        )
        rows += [
            (f"street/stills/frame_{i}.png", *image),
            (f"street/masks/frame_{i}.png", *mask),
        ]
    files_path = str(tmp_path / "files")
    table(rows, FILE_SCHEMA).write.parquet(files_path)
    street.run_prepare_streets(spark, files_path, output.root)
    street.run_train_streets(spark, output.latest("manifest"), files_path, output.root)
    (tmp_path / "held_out.txt").write_text("street/stills/frame_9.png\n")
    (scored,) = street.run_score_streets(
        spark, str(tmp_path / "held_out.txt"), files_path, output.root
    ).collect()
    assert scored.colours == next(
        row[-1] for row in rows if row[0] == "street/masks/frame_9.png"
    )
    assert {path.name for path in Path(output.latest("predictions")).glob("*.png")} == {
        "prediction_0.png",
        "still_0.png",
    }


def test_road_segmentation(table, output):
    rows = [("road/stills/um_99.png", *road.SHAPE, [0])]
    for i in range(10, 20):
        image, mask = make_image_and_mask(
            road.SHAPE, i, [(60, 140, 50), (90, 90, 90)], [(255, 0, 0), (255, 0, 255)]
        )
        rows += [
            (f"road/stills/uu_{i}.png", *image),
            (f"road/masks/uu_road_{i}.png", *mask),
        ]
    files_df = table([*rows, ("road/testing/uu_0.png", *image)], FILE_SCHEMA)
    classes = [int(blue == 0) for blue in mask[-1][2::3]]
    expected = [
        ("road/stills/uu_19.png", "valid", classes),
        ("road/testing/uu_0.png", "test", classes),
    ]
    assert_same_rows(road.segment_roads(files_df, output), expected)
    assert collect_rows(output.read_table("stills_without_mask")) == [
        ("road/stills/um_99.png",)
    ]
    assert road.segment_roads(table(rows[:3], FILE_SCHEMA), output).count() == 0


@pytest.fixture(scope="module")
def drive() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return frames, steering angles and a validation mask. A bright vertical bar's position determines each angle."""
    bar_positions = np.random.default_rng(0).integers(16, 44, 120)
    frames = np.full((len(bar_positions), *FRAME_SHAPE), 60)
    for frame, bar_x in zip(frames, bar_positions):
        frame[20:, bar_x : bar_x + 5] = 250
    return frames, (bar_positions - 30) / 50, np.arange(len(bar_positions)) % 4 == 0


@pytest.fixture
def drive_tables(table, drive):
    frames, angles, val_mask = drive
    log_rows = [
        (i, 1, 3 if val_mask[i] else 1, None, f"center/{i}.jpg", angle)
        for i, angle in enumerate(angles)
    ]
    invalid_rows = [
        (900, 1, 3, None, "center/00.jpg", 0.0),
        (901, 1, 3, None, "center/0.jpg", np.nan),
        (902, 1, 3, None, None, 0.0),
    ]
    frame_rows = [
        (1, frame_no, frame.ravel().tolist()) for frame_no, frame in enumerate(frames)
    ]
    return table(log_rows + invalid_rows, logs.LOG_SCHEMA), table(
        [*frame_rows, frame_rows[0]], FRAME_SCHEMA
    )


def test_steering_model_predicts_angles_and_saliency_highlights_bar(
    drive, drive_tables, output
):
    frames, angles, val_mask = drive
    examples = steering.examples(*drive_tables, steering.model_inputs())
    steering.train_steering(examples, output)
    predicted = np.array(
        collect_column(
            steering.score_steering(examples, output), "prediction", "line_no"
        )
    )
    assert np.sqrt(np.mean((predicted - angles[val_mask]) ** 2)) < 0.3 * angles.std()
    assert (
        read_output_lines(output.latest("predictions"))[0]
        == f"drive_1/center/0.jpg {predicted[0]:.10f}"
    )

    overlays = np.reshape(
        collect_column(
            steering.render_saliency_overlays(*drive_tables, output),
            "pixels",
            "frame_no",
        ),
        (-1, *FRAME_SHAPE),
    )
    saliency = overlays - steering.FRAME_OPACITY * frames[val_mask]
    bar_mask = frames[val_mask] == 250
    assert saliency[bar_mask].mean() > 5 * saliency[~bar_mask].mean()


def test_transfer_head_matches_normal_equations(drive, drive_tables, output):
    frames, angles, val_mask = drive
    cell_means = [
        frames[:, y : y + 6, x : x + 4].mean(axis=(1, 2, 3)) / 255
        for y in range(18, 48, 6)
        for x in range(0, 64, 4)
    ]
    design_matrix = np.column_stack([*cell_means, np.ones(len(frames))])
    x_train = design_matrix[~val_mask]
    weights = np.linalg.solve(
        x_train.T @ x_train + np.diag([1] * 80 + [0]), x_train.T @ angles[~val_mask]
    )
    predicted = collect_column(
        steering.fit_transfer_head(*drive_tables, output), "prediction", "line_no"
    )
    assert predicted == pytest.approx(design_matrix[val_mask] @ weights, abs=1e-6)


def test_custom_model_scores_each_frame_once(drive, drive_tables, output):
    save_weights(output.spark, output.path("saved"), [np.array(1e-3)])
    scored = steering.score_frames(
        drive_tables[1],
        output.path("saved"),
        output,
        lambda weights: lambda batch: weights[0] * batch.argmax(axis=1),
    )
    expected = 2 * np.arctan(1e-3 * drive[0].reshape(120, -1).argmax(axis=1))
    assert collect_column(scored, "prediction", "frame_no") == pytest.approx(expected)


def test_manifests_from_one_log_file_per_drive(spark, tmp_path, output):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/drive_2.csv").write_text(
        "filename,angle\ncenter/1.jpg,0.25\nleft/1.jpg,0.25\ncenter/2.jpg,\n"
    )
    (tmp_path / "logs/drive_3.csv").write_text("filename,angle\ncenter/7.jpg,-1e-3\n")
    logs.run_angle_manifests(spark, str(tmp_path / "logs"), output.root)
    assert read_output_lines(output.latest("train_manifest")) == [
        "drive_2/center/1.jpg 0.2500000000"
    ]
    assert read_output_lines(output.latest("valid_manifest")) == [
        "drive_3/center/7.jpg -0.0010000000"
    ]
    assert output.read_table("without_angle").first().path == "drive_2/center/2.jpg"


def test_wheel_dataset_from_text_file(spark, tmp_path, output):
    readings = ["180 extra", "-90.0", "+0", "1", "2", "3", "12,5", "NaN", "1.", ""]
    (tmp_path / "wheel.txt").write_text(
        "".join(f"{i}.jpg {reading}\n" for i, reading in enumerate(readings))
    )
    dataset = logs.run_wheel_dataset(
        spark, str(tmp_path / "wheel.txt"), output.root, prefix="data/"
    )
    assert collect_column(dataset, "accepted", "line_no") == [True] * 6 + [False] * 4
    train = read_output_lines(output.latest("train_manifest"))
    valid = read_output_lines(output.latest("valid_manifest"))
    assert (len(train), len(valid)) == (
        4,
        2,
    ) and "data/0.jpg 3.1415926536" in train + valid
    assert output.read_table("quarantine").count() == 4
