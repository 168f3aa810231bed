"""Tests for file I/O round trips and recovery from interrupted runs. Malformed records and files are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, format_string

from modelyard.runtime import materialize, get_checkpoint_dir
from modelyard.sources import delimited, manifests, picture_files
from modelyard.sources.feature_cache import get_or_build_features
from modelyard.sources.metric_log import MetricLog, best_steps
from modelyard.sources.model_store import load_weights, save_weights
from modelyard.sources.versions import COMPLETION_MARKER, new_version
from tests.comparison import assert_same_rows, collect_rows

PICTURE_SCHEMA = "path string, height int, width int, channels int, pixels array<int>"


def test_materialize_checkpoints_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed = materialize(spark.range(3))
    assert (
        get_checkpoint_dir(spark) == str(checkpoint_dir)
        and len(set(checkpoint_dir.glob("*/rdd-*")) - before) == 1
    )
    assert checkpointed.count() == 3


def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path):
    rng = random.Random(0)
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\t",
        "\r",
        "\n",
        "\r\n",
        " ",
        "NULL",
        "#",
        "я",
        "😀",
        " ",
        "﻿",
        "007",
        "\0",
    ]
    texts = [
        None,
        "",
        *tokens,
        *["".join(rng.choices(tokens, k=5)) for _ in range(500)],
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, id int, last string"
    path = str(tmp_path / "texts")
    delimited.write_csv(table(rows, schema), path)
    assert_same_rows(delimited.read_csv(spark, path, schema, multi_line=True), rows)


def test_columns_are_resolved_by_name_and_rows_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "z_train.csv").write_text("Extra,Y,X\r\nq,1,30\r\nq,0,20\r\n")
    (tmp_path / "a_test.csv").write_text("x\n10\n")
    paths = [str(tmp_path / name) for name in ("z_train.csv", "a_test.csv")]
    combined = delimited.read_train_test(spark, *paths, "row_no bigint, x int, y int")
    assert_same_rows(
        combined, [(0, 30, 1, "train"), (1, 20, 0, "train"), (2, 10, None, "test")]
    )


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,unit price,note\n1,2.5,"a,b"\n')
    inferred = delimited.read_csv(
        spark, str(tmp_path), delimited.infer_schema(spark, str(tmp_path))
    )
    assert collect_rows(inferred) == [(1, 2.5, "a,b")]


def test_invalid_records_retain_raw_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,code,note\n1,5,x\n2,,x\n3,x,x\n4,70000,x\n5,99999999999,x\n6,5\n7,5,x,x\n"
    )
    validated = delimited.read_validated_csv(
        spark, str(tmp_path), "id int, code int", {"code": (0, 65_535)}, keep=["id"]
    )
    bad_lines = ["3,x,x", "4,70000,x", "5,99999999999,x", "6,5", "7,5,x,x"]
    expected = [
        (1, 5, True, None),
        (2, None, True, None),
        *[(int(line[0]), None, False, line) for line in bad_lines],
    ]
    assert_same_rows(validated, expected)


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,code\n1,5\n")
    (tmp_path / "b.csv").write_text("code,id\n5,2\n")
    with pytest.raises(PySparkException, match="column order"):
        delimited.read_validated_csv(
            spark, str(tmp_path), "id int, code int", {}
        ).collect()


def test_manifest_is_written_in_order_and_round_trips(spark, output):
    entries_df = spark.range(0, 30, 1, 4).select(
        (-col("id")).alias("place"), format_string("%d.jpg", "id").alias("path")
    )
    output.manifest(
        "list",
        entries_df,
        manifests.format_number_line("path", col("place") / 8),
        ["place"],
    )
    written = "".join(
        part.read_text() for part in sorted(Path(output.latest("list")).glob("part-*"))
    )
    assert written.splitlines() == [f"{i}.jpg {-i / 8:.10f}" for i in range(29, -1, -1)]
    loaded = manifests.read_manifest(
        spark, output.latest("list"), "double", prefix="frames/"
    )
    assert_same_rows(loaded, [(f"frames/{i}.jpg", -i / 8) for i in range(30)])


def test_rerun_replaces_output_unless_interrupted(spark, output):
    output.table("numbers", spark.range(5))
    output.table("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, output.path("numbers")
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert output.read_table("numbers").count() == 2
    assert (
        output.table("numbers", spark.range(3)).count()
        == output.read_table("numbers").count()
        == 3
    )


def test_restores_latest_complete_checkpoint(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_weights(spark, str(tmp_path))
    for step in range(11):
        save_weights(spark, str(tmp_path), [np.full(2, step + i) for i in range(12)])
    (tmp_path / "v000012").mkdir()
    assert [array[0] for array in load_weights(spark, str(tmp_path))] == list(
        range(10, 22)
    )


def test_feature_cache_hits_only_for_same_input_and_parameters(spark, tmp_path):
    build_calls = []

    def get_features(source_df, factor: int) -> list:
        def build_features(df):
            build_calls.append(factor)
            return df.select((col("id") * factor).alias("value"))

        return sorted(
            collect_rows(
                get_or_build_features(
                    source_df, {"factor": factor}, build_features, str(tmp_path)
                )
            )
        )

    assert (
        get_features(spark.range(3), 2)
        == get_features(spark.range(2, -1, -1), 2)
        == [(0,), (2,), (4,)]
    )
    assert build_calls == [2]
    next(tmp_path.glob(f"*/*/{COMPLETION_MARKER}")).unlink()
    assert get_features(spark.range(3), 2) == [(0,), (2,), (4,)]
    assert get_features(spark.range(3), 3) == [(0,), (3,), (6,)]
    assert get_features(spark.range(1, 4), 3) == [(3,), (6,), (9,)]
    assert build_calls == [2, 2, 3, 3]


def test_metric_log_finds_best_step_per_run(spark, tmp_path):
    first_log = MetricLog(spark, str(tmp_path), "first")
    second_log = MetricLog(spark, str(tmp_path), "second")
    first_log.append_curve("valid", "loss", [3.0, 1.0, 1.0])
    first_log.append_curve("train", "loss", [0.0, 9.0, 9.0])
    second_log.append([(4, "valid", "loss", np.float32(2)), (5, "valid", "loss", None)])
    assert_same_rows(
        best_steps(first_log.read(), "loss", "min"),
        [("first", 1, 1.0), ("second", 4, 2.0)],
    )
    assert_same_rows(
        best_steps(first_log.read(), "loss", "max"),
        [("first", 0, 3.0), ("second", 4, 2.0)],
    )


def test_image_round_trip_with_special_characters_in_paths(spark, table, tmp_path):
    images = [
        ("a b/100%+é.png", 2, 1, 3, [1, 2, 3, 250, 251, 252]),
        ("x=1/%41.png", 1, 3, 1, [0, 31, 255]),
        ("alpha.png", 1, 1, 4, [9, 8, 7, 6]),
    ]
    image_dir = tmp_path / "my pictures"
    picture_files.write_images(table(images, PICTURE_SCHEMA), str(image_dir))
    (image_dir / "cut.png").write_bytes((image_dir / "alpha.png").read_bytes()[:30])
    (image_dir / "other.PNG").write_bytes((image_dir / "alpha.png").read_bytes())
    expected = [(path, True, *image) for path, *image in images] + [
        ("cut.png", False, None, None, None, None)
    ]
    assert_same_rows(picture_files.scan_images(spark, str(image_dir)), expected)


def test_image_round_trip_with_custom_codec(spark, table, tmp_path):
    image = ("a b%.raw", 1, 2, 3, [1, 2, 3, 4, 5, 6])
    picture_files.write_images(
        table([image], PICTURE_SCHEMA), str(tmp_path), lambda array: array.tobytes()
    )
    (tmp_path / "cut.raw").write_bytes(b"12345")
    scanned = picture_files.scan_images(
        spark,
        str(tmp_path),
        "*.raw",
        lambda content: np.frombuffer(content, np.uint8).reshape(1, 2, 3),
    )
    assert_same_rows(
        scanned,
        [(image[0], True, *image[1:]), ("cut.raw", False, None, None, None, None)],
    )


def test_write_images_rejects_path_traversal(table, tmp_path):
    with pytest.raises(PySparkException, match="plain relative path"):
        picture_files.write_images(
            table([("../out.png", 1, 1, 1, [0])], PICTURE_SCHEMA), str(tmp_path / "in")
        )
    assert not (tmp_path / "out.png").exists()


def test_scan_images_includes_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "_d").mkdir()
    readable_files = ["a.png", "_b.png", ".c.png", "_d/e.png", "_x=1.png"]
    for intensity, name in enumerate(readable_files):
        (tmp_path / name).write_bytes(
            picture_files.encode_png(np.full((1, 1, 3), intensity))
        )
    for name in ("empty.png", "_d/.empty.png", "_notes.txt"):
        (tmp_path / name).touch()
    expected = [
        (name, True, 1, 1, 3, [intensity] * 3)
        for intensity, name in enumerate(readable_files)
    ]
    expected += [
        (name, False, None, None, None, None) for name in ("empty.png", "_d/.empty.png")
    ]
    assert_same_rows(picture_files.scan_images(spark, str(tmp_path)), expected)
