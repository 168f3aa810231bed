"""Streaming output must be the same regardless of batch boundaries, restarts and replayed batches."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from modelyard.plans.clicks.ingest import CLICK_SCHEMA
from modelyard.plans.clicks.streams import emit_next_gaps, maintain_hour_counts
from modelyard.plans.frames.camera import FRAME_SHAPE, FRAME_SCHEMA
from modelyard.plans.frames.lanes import emit_lane_paint
from modelyard.plans.frames.motion import emit_frame_changes
from modelyard.plans.steering.logs import LOG_SCHEMA, emit_smoothed_angles
from modelyard.streaming import batches
from modelyard.streaming.files import StreamFolder, read_file_stream
from modelyard.streaming.last_rows import get_previous_rows
from tests.comparison import assert_same_rows

START_TIME = datetime(2024, 1, 31, 23, 59)


@pytest.fixture
def replay(spark, table, tmp_path):
    """Run a job after each input batch. Delete the second batch's commit and rerun it to simulate crash recovery."""

    def run(job, schema: str, input_batches: list[list[tuple]]):
        paths = str(tmp_path / "arrivals"), str(tmp_path / "output")
        for batch_id, rows in enumerate(input_batches):
            table(rows[::-1], schema).write.parquet(paths[0], "append")
            sink_df = job(spark, *paths)
            if batch_id == 1:
                for commit_file in Path(paths[1], "progress", "commits").glob("*1*"):
                    commit_file.unlink()
                sink_df = job(spark, *paths)
        return sink_df

    return run


def make_click_row(row_no: int, ip: int, seconds: float) -> tuple:
    return row_no, ip, 1, 1, 1, 1, START_TIME + timedelta(seconds=seconds), None, None


def test_stream_without_input_files_has_empty_sink(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    for job in (maintain_hour_counts, emit_next_gaps, emit_lane_paint):
        assert (
            job(spark, str(tmp_path / "arrivals"), str(tmp_path / job.__name__)).count()
            == 0
        )


@pytest.mark.parametrize("compact_after", [2, 16])
def test_hour_counts_include_late_clicks_and_are_idempotent(
    replay, monkeypatch, compact_after
):
    monkeypatch.setattr(batches, "COMPACT_AFTER", compact_after)
    input_batches = [
        [make_click_row(1, 7, 0), make_click_row(2, 7, 0)],
        [make_click_row(3, 7, 90), make_click_row(4, 8, 90)],
        [make_click_row(5, 7, -30)],
    ]
    counts = Counter(
        (ip, time.day, time.hour)
        for rows in input_batches
        for _, ip, *_, time, _, _ in rows
    )
    assert_same_rows(
        replay(maintain_hour_counts, CLICK_SCHEMA, input_batches),
        [(*key, n) for key, n in counts.items()],
    )


def test_gaps_span_batches_where_key_is_absent(replay):
    input_batches = [
        [make_click_row(1, 7, 0.9), make_click_row(2, 8, 5)],
        [make_click_row(3, 8, 5), make_click_row(4, 9, 6)],
        [make_click_row(5, 8, 2)],
        [make_click_row(6, 7, 100.1), make_click_row(7, 9, 7), make_click_row(8, 8, 3)],
    ]
    expected = [(2, 3, 0), (3, 5, -3), (1, 6, 100), (4, 7, 1), (5, 8, 1)]
    assert_same_rows(replay(emit_next_gaps, CLICK_SCHEMA, input_batches), expected)


def test_gaps_persist_state_in_table_and_support_null_keys(replay, tmp_path):
    input_batches = [
        [make_click_row(1, None, 0), make_click_row(2, 8, 1), make_click_row(3, 8, 4)],
        [make_click_row(4, None, 9), make_click_row(5, 8, 6)],
    ]
    assert_same_rows(
        replay(emit_next_gaps, CLICK_SCHEMA, input_batches),
        [(2, 3, 3), (1, 4, 9), (3, 5, 2)],
    )
    assert not list(tmp_path.glob("output/progress/state/*"))
    assert list(tmp_path.glob("output/batches/1/*/state/*/*.parquet"))


def test_state_updates_after_restart_scale_with_distinct_keys_despite_skew(
    spark, tmp_path
):
    input_path = str(tmp_path / "arrivals")
    state_groups = StreamFolder(spark, str(tmp_path)).state_groups()

    def run_batch(start: int, stop: int, key_expr: str) -> int:
        batch_df = spark.range(start, stop).selectExpr(
            f"{key_expr} AS key", "id AS place", "timestamp_micros(id) AS moment"
        )
        batch_df.write.parquet(input_path, "append")
        previous_df = get_previous_rows(
            read_file_stream(spark, input_path, batch_df.schema),
            ["key"],
            "place",
            state_groups,
        )
        writer = previous_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        query = writer.trigger(availableNow=True).start(str(tmp_path / "carried"))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert run_batch(0, 8_000, "nullif(id, 3)") > 7_000
    assert run_batch(8_000, 100_000, "if(id < 9000, id - 8000, NULL)") <= 1_001
    previous_df = spark.read.parquet(str(tmp_path / "carried")).selectExpr(
        "key", "place", "unix_micros(moment)"
    )
    assert_same_rows(
        previous_df, [(None if key == 3 else key, key, key) for key in range(1_000)]
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER", 2)
    all_keys_df = spark.range(4_000).selectExpr("id", "0 AS version")
    log = batches.BatchLog(spark, str(tmp_path), all_keys_df.schema, ["id"], "version")
    log.publish(0, all_keys_df)
    single_key_df = all_keys_df.filter("id = 7")
    for batch_id in (1, 2):
        log.publish(batch_id, single_key_df.selectExpr("id", f"{batch_id} AS version"))

    state_df = log.state_of(single_key_df, 3)
    assert_same_rows(state_df, [(7, 2)])
    assert 1 < spark.read.parquet(*state_df.inputFiles()).count() < 1_000
    assert len(list(tmp_path.glob("2/*/state/*/*.parquet"))) == 1
    assert_same_rows(log.state(), [(key, 2 * (key == 7)) for key in range(4_000)])


def test_smoothing_drops_stale_rows_and_keeps_state_across_batches(replay):
    rng = np.random.default_rng(3)
    log_rows = [
        (
            row_no,
            int(row_no % 5 == 0),
            1,
            START_TIME + timedelta(seconds=int(row_no - lag)),
            "center/0.jpg",
            angle,
        )
        for row_no, (lag, angle) in enumerate(
            zip(rng.choice([0, 0, 1, 9], 90), rng.normal(size=90))
        )
    ]
    state, expected = {}, []
    for row_no, drive, _, time, _, angle in log_rows:
        latest_time, smoothed = state.get(drive, (datetime.min, angle))
        if time > latest_time:
            state[drive] = time, (smoothed + angle) / 2
            expected.append((row_no, drive, angle, state[drive][1]))
    ignored_rows = [
        (900, 0, 1, START_TIME + timedelta(days=1), "left/0.jpg", 1.0),
        (901, 0, 1, START_TIME, "center/0.jpg", np.nan),
    ]
    assert_same_rows(
        replay(
            emit_smoothed_angles,
            LOG_SCHEMA,
            [log_rows[:41], log_rows[41:], ignored_rows],
        ),
        expected,
        1e-13,
    )


def test_frame_changes_skip_truncated_and_duplicate_frames(replay, caplog):
    def make_frame_row(
        frame_no: int, pixel_value: int, length: int = FRAME_SHAPE.size
    ) -> tuple:
        return 1, frame_no, [pixel_value] * length

    input_batches = [
        [make_frame_row(0, 10), make_frame_row(1, 12)],
        [
            make_frame_row(1, 12),
            make_frame_row(2, 0, 9),
            make_frame_row(4, 9),
            make_frame_row(4, 9),
        ],
        [make_frame_row(0, 10)],
    ]
    expected = [(1, 1, 0, FRAME_SHAPE.size, 2.0), (1, 4, 1, FRAME_SHAPE.size, 3.0)]
    assert_same_rows(replay(emit_frame_changes, FRAME_SCHEMA, input_batches), expected)
    assert "Passed over 1 rows" in caplog.text


def test_lane_paint_is_written_once_per_frame(replay):
    image = np.zeros(FRAME_SHAPE, int)
    image[36, 0] = image[25, 40] = image[25, 41] = image[37, 30] = (200, 150, 0)
    painted = image.ravel().tolist()
    blank = [0] * FRAME_SHAPE.size
    input_batches = [
        [(1, 0, painted), (1, 1, blank)],
        [(1, 0, painted), (2, 0, painted), (2, 1, painted[:-1])],
    ]
    positions = [25 * 64 + 40, 36 * 64]
    assert_same_rows(
        replay(emit_lane_paint, FRAME_SCHEMA, input_batches),
        [(1, 0, 2, positions), (2, 0, 2, positions)],
    )


def test_single_run_processes_backlog_in_multiple_batches(spark, table, tmp_path):
    for row_no in range(3):
        table([make_click_row(row_no, 7, row_no**2)], CLICK_SCHEMA).write.parquet(
            str(tmp_path / "arrivals"), "append"
        )
    gaps_df = emit_next_gaps(
        spark, str(tmp_path / "arrivals"), str(tmp_path / "output"), max_files=1
    )
    assert_same_rows(gaps_df, [(0, 1, 1), (1, 2, 3)])
    assert len(list((tmp_path / "output" / "batches").iterdir())) == 3
