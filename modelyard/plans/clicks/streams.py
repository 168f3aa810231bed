"""Streaming jobs that update click features incrementally as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from modelyard.functions.dates import epoch_seconds
from modelyard.plans.clicks.features import CLICK_KEY, with_hour_and_day
from modelyard.plans.clicks.ingest import CLICK_SCHEMA
from modelyard.streaming.files import StreamFolder, read_file_stream
from modelyard.streaming.sequences import stream_pairs


def maintain_hour_counts(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert running click counts per IP address, day and hour.

    No watermark is set, because clicks must be counted no matter how late they arrive. The state store holds one
    count per output row.
    """
    clicks = with_hour_and_day(
        read_file_stream(spark, arrivals, CLICK_SCHEMA, max_files)
    )
    keys = ["ip", "day", "hour"]
    counts = clicks.groupBy(*keys).agg(count("*").alias("ip_tcount"))
    return StreamFolder(spark, output_dir, interval).upsert(counts, keys)


def emit_next_gaps(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write the seconds from each click to the next with the same ``CLICK_KEY``, once that next click arrives."""

    def compute_time_deltas(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            col("previous.row_no").alias("row_no"),
            col("row_no").alias("next_row_no"),
            (col("second") - col("previous.second")).alias("next_click"),
        )

    clicks = read_file_stream(spark, arrivals, CLICK_SCHEMA, max_files)
    events = clicks.select(
        *CLICK_KEY, "row_no", epoch_seconds("click_time").alias("second")
    )
    return stream_pairs(
        events,
        CLICK_KEY,
        "row_no",
        compute_time_deltas,
        StreamFolder(spark, output_dir, interval),
        many_keys=True,
    )
