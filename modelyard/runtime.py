"""Utilities for shared scratch storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.filesystem import temporary_folder

MAX_CONCURRENT_JOBS = 10
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 400_000
# Stored as a Spark local property so that a job's child threads inherit it but other jobs' threads do not.
SCRATCH_PROPERTY = "modelyard.scratch"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch directory."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        SCRATCH_PROPERTY
    ) or get_checkpoint_dir(spark)
    return f"{scratch_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    DataFrames created in the context may depend on its scratch tables, so write out any results needed afterwards.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(SCRATCH_PROPERTY)
    with temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        sc.setLocalProperty(SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(SCRATCH_PROPERTY, previous_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back. Unlike ``materialize``, this allows column pruning."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def shuffle_partition_count(spark: SparkSession, rows: int | None = None) -> int:
    """Return the number of shuffle partitions to use for the row count ``rows``.

    Small inputs get one partition per core; large inputs get enough partitions to bound the rows per task.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = configured if rows is None else min(configured, rows // MIN_ROWS_PER_TASK)
    return max(
        target, (rows or 0) // MAX_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the default parallelism; otherwise avoid the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the independent Spark jobs of each ``action(item)`` concurrently and return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent job steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
