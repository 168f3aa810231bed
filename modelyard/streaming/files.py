"""Parquet file streaming sources and exactly-once sinks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from modelyard.runtime import shuffle_partition_count
from modelyard.sources.filesystem import read_bytes, write_bytes
from modelyard.sources.versions import find_latest_version, latest, new_version
from modelyard.streaming.batches import BatchLog

# A task makes one Python call per state group that a batch touches, so this many groups take seconds at most.
STATE_GROUPS_PER_TASK = 8_192


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, with at most ``max_files`` per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, no matter how late duplicates arrive.

    Spark's streaming deduplication has no partial aggregation. Deduplicating per input partition first limits skew:
    each task sends at most one row per key to the final shuffle.
    """
    salted_df = stream_df.withColumn(
        "_salt", spark_partition_id() % shuffle_partition_count(stream_df.sparkSession)
    )
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


@dataclass(frozen=True)
class StreamFolder:
    """The output and checkpoint directory of a stream. Rerunning with the same directory resumes from the checkpoint.

    By default, a run processes the available files and returns. With a trigger ``interval`` such as ``"1 minute"``, it
    runs until stopped.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.option("checkpointLocation", f"{self.root}/progress").trigger(
            **trigger
        ).start().awaitTermination()

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream to the sink and return the sink's contents. Its commit log hides uncommitted batches."""
        self.run(
            stream_df.writeStream.format("parquet").option("path", f"{self.root}/rows")
        )
        return self.spark.read.schema(stream_df.schema).parquet(f"{self.root}/rows")

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation's latest row per key into a table, and return that table."""
        batch_log = self.batch_log(
            StructType([*aggregated_df.schema]).add("batch_no", "long"),
            keys,
            "batch_no",
        )

        def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
            batch_log.publish(
                batch_id,
                changes_df.withColumn("batch_no", lit(batch_id).cast("bigint")),
            )

        self.run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return batch_log.state().drop("batch_no")

    def state_groups(self) -> int:
        """Return the number of groups that state keys hash into, fixed by the first run's shuffle partition count."""
        path = f"{self.root}/state_groups"
        if find_latest_version(self.spark, path) is None:
            num_groups = STATE_GROUPS_PER_TASK * shuffle_partition_count(self.spark)
            with new_version(self.spark, path) as version_dir:
                write_bytes(
                    self.spark, f"{version_dir}/count", str(num_groups).encode()
                )
        return int(read_bytes(self.spark, f"{latest(self.spark, path)}/count"))

    def batch_log(
        self, schema: StructType, keys: Sequence[str], order: str
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/batches", schema, keys, order)
