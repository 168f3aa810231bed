"""Build manifests, datasets, training batches and smoothed steering angles from drive logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    radians,
    regexp_extract,
    when,
)

from modelyard.functions.numbers import is_finite, integer_divide
from modelyard.functions.strings import (
    ascii_token,
    extract_full_match_group,
    file_number,
)
from modelyard.operators.joins import attach_columns
from modelyard.operators.ordering import OrderedGroups, with_position
from modelyard.operators.sequences import ewma
from modelyard.operators.splits import (
    cyclic_batches,
    number_rows,
    random_split,
    validation_role,
)
from modelyard.plans.frames.camera import FRAME_KEY
from modelyard.runtime import map_concurrently, materialize
from modelyard.sources.delimited import read_csv
from modelyard.sources.manifests import format_number_line, read_manifest
from modelyard.sources.output import OutputStore
from modelyard.streaming.files import StreamFolder, read_file_stream
from modelyard.streaming.sequences import stream_ewma

LOG_SCHEMA = "line_no bigint, drive_id bigint, route int, logged_at timestamp_ntz, filename string, angle double"
ROUTES, VALIDATION_ROUTE = [1, 2, 3, 4, 5, 6], 3
DECIMAL_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
WHEEL_VALID_SHARE, SEED = 0.2, 0
# Train/test split ratio: the first 40,000/45,568 of each drive's frames are used for training.
TRAINING_FRAMES, OUT_OF_FRAMES = 40_000, 45_568
BATCH_SIZE, EPOCHS = 128, 32


def is_centre() -> Column:
    return col("filename").startswith("center")


def route_role() -> Column:
    """Return ``valid`` for the validation route, ``train`` for other known routes and null otherwise."""
    return when(
        col("route").isin(ROUTES), validation_role(col("route") == VALIDATION_ROUTE)
    )


def frame_path() -> Column:
    return format_string("drive_%d/%s", "drive_id", "filename")


def read_drive_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file per drive, with at least the columns ``filename`` and ``angle``.

    When missing, ``drive_id`` defaults to the last number in the file path, ``route`` to the drive ID,
    and ``line_no`` to the row's position in file order.
    """
    records = with_position(
        materialize(read_csv(spark, path, LOG_SCHEMA, origin=True)), ["origin"]
    )
    drive_id = coalesce(
        "drive_id",
        regexp_extract("origin.file", r"([0-9]+)[^0-9]*\z", 1).try_cast("bigint"),
    )
    route = coalesce("route", drive_id.try_cast("int"))
    line_no = coalesce("line_no", "position")
    return records.withColumns(
        {"drive_id": drive_id, "route": route, "line_no": line_no}
    ).drop("origin", "position")


def write_angle_manifests(drive_log: DataFrame, output: OutputStore) -> DataFrame:
    """Return the centre-camera records with their ``role``, ``path`` and manifest ``line``.

    Writes one manifest per role. Records with a null or non-finite angle go to ``without_angle``.
    """
    centre_records = drive_log.filter(is_centre() & col("route").isin(ROUTES))
    records = centre_records.select(
        "line_no", route_role().alias("role"), frame_path().alias("path"), "angle"
    )
    output.table(
        "without_angle", records.filter(col("angle").isNull() | ~is_finite("angle"))
    )
    entries = records.filter(is_finite("angle")).withColumn(
        "line", format_number_line("path", "angle")
    )
    _publish_by_role(entries, col("line"), "line_no", output)
    return entries


def split_wheel_readings(readings: DataFrame, output: OutputStore) -> DataFrame:
    """Convert readings (``line_no``, ``path``, raw ``wheel_degrees``) to ``radians`` and randomly split them 80/20.

    Writes one shuffled manifest per role. Readings that are not plain decimals go to ``quarantine``.
    """
    degrees = extract_full_match_group(
        ascii_token("wheel_degrees", 0), DECIMAL_PATTERN
    ).cast("double")
    parsed = readings.withColumn("radians", radians(degrees)).withColumn(
        "accepted", col("radians").isNotNull()
    )
    rejected = output.table("quarantine", parsed.filter("NOT accepted"))
    accepted = materialize(
        random_split(parsed.filter("accepted"), "line_no", WHEEL_VALID_SHARE, SEED)
    )
    _publish_by_role(
        accepted, format_number_line("path", "radians"), "position", output
    )
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return combined.select("line_no", "path", "accepted", "radians", "role")


def split_frame_folders(
    drive_log: DataFrame, frames: DataFrame, output: OutputStore
) -> DataFrame:
    """Split each drive by frame number, assigning earlier frames to ``train_data`` and the rest to ``test_data``.

    Writes the frames that exist to the ``frames`` table, partitioned by ``folder``.
    """
    numbered = drive_log.select(
        "drive_id",
        "filename",
        file_number("filename", "center/", ".jpg").alias("frame_no"),
    )
    files_by_drive = OrderedGroups.of(
        materialize(numbered.dropna().distinct()),
        ["frame_no", "filename"],
        ["drive_id"],
    )
    ranked = (
        files_by_drive.position("position")
        .statistics({"files": (count("*"), [])})
        .rows()
    )
    is_training = col("position") < integer_divide(
        col("files") * TRAINING_FRAMES, OUT_OF_FRAMES
    )
    folder = when(is_training, "train_data").otherwise("test_data")
    assignments = materialize(ranked.withColumn("folder", folder).drop("files"))

    unique_frames = frames.select(*FRAME_KEY, "pixels").dropDuplicates(FRAME_KEY)
    written = output.table(
        "frames",
        attach_columns(assignments, unique_frames, *FRAME_KEY).dropna(),
        partition_by=["folder"],
    )
    copied_flags = written.select("drive_id", "filename", lit(True).alias("copied"))
    flagged = attach_columns(assignments, copied_flags, "drive_id", "filename").fillna(
        False, "copied"
    )
    return flagged.select("drive_id", "filename", "position", "folder", "copied")


def build_training_batches(
    drive_log: DataFrame, batch_size: int = BATCH_SIZE, epochs: int = EPOCHS
) -> DataFrame:
    """Build batches by cycling through the training records in ``line_no`` order."""
    records = drive_log.filter(
        is_centre() & is_finite("angle") & (route_role() == "train")
    ).select("line_no", "angle")
    examples = number_rows(records, ["line_no"])
    num_steps = epochs * max(1, examples.count // batch_size)
    return cyclic_batches(examples, batch_size, num_steps).select(
        "step", "slot", "line_no", "angle"
    )


def smooth_angles(drive_log: DataFrame) -> DataFrame:
    """Compute the EWMA of each drive's angles as ``smoothed``, in event-time order and including late records."""
    smoothed = ewma(
        _centre_angles(drive_log),
        ["drive_id"],
        ["logged_at", "line_no"],
        "angle",
        "smoothed",
    )
    return smoothed.drop("logged_at")


def emit_smoothed_angles(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write a streaming EWMA of each drive's angles, dropping late records."""
    records = _centre_angles(read_file_stream(spark, arrivals, LOG_SCHEMA, max_files))
    stream_folder = StreamFolder(spark, output_dir, interval)
    return stream_ewma(
        records,
        ["drive_id"],
        "line_no",
        "logged_at",
        "angle",
        "smoothed",
        stream_folder,
    ).drop("logged_at")


def run_angle_manifests(
    spark: SparkSession, logs_csv: str, output_dir: str
) -> DataFrame:
    """Write training and validation manifests of centre-camera files and angles from per-drive CSV logs."""
    return write_angle_manifests(
        materialize(read_drive_logs(spark, logs_csv)), OutputStore(spark, output_dir)
    )


def run_wheel_dataset(
    spark: SparkSession, manifest: str, output_dir: str, prefix: str = ""
) -> DataFrame:
    """Split a manifest of files and wheel angles in degrees into shuffled training and validation manifests in radians."""
    entries = materialize(read_manifest(spark, manifest, prefix=prefix, origin=True))
    numbered = with_position(entries, ["origin"], name="line_no")
    readings = numbered.select("line_no", "path", col("label").alias("wheel_degrees"))
    return split_wheel_readings(materialize(readings), OutputStore(spark, output_dir))


def run_frame_split(
    spark: SparkSession, log_table: str, frames_table: str, output_dir: str
) -> DataFrame:
    """Copy each drive's earlier frames to a training partition and the rest to a test partition."""
    drive_log = spark.read.parquet(log_table)
    frames = spark.read.parquet(frames_table)
    return split_frame_folders(drive_log, frames, OutputStore(spark, output_dir))


def _centre_angles(drive_log: DataFrame) -> DataFrame:
    return drive_log.filter(is_centre() & is_finite("angle")).select(
        "line_no", "drive_id", "logged_at", "angle"
    )


def _publish_by_role(
    entries: DataFrame, line_expr: Column, order: str, output: OutputStore
) -> None:
    def write_role_manifest(role: str) -> None:
        output.manifest(
            f"{role}_manifest", entries.filter(col("role") == role), line_expr, [order]
        )

    map_concurrently(output.spark, write_role_manifest, ["train", "valid"])
