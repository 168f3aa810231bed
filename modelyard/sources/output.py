"""Output storage for a job's tables, files, reports and models."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.columns import ColumnLike
from modelyard.runtime import scratch_path
from modelyard.sources.delimited import write_csv
from modelyard.sources.filesystem import read_bytes, write_bytes
from modelyard.sources.manifests import write_manifest
from modelyard.sources.metric_log import MetricLog
from modelyard.sources.picture_files import Encoder, encode_png, write_images
from modelyard.sources.versions import latest, new_version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputStore:
    """Versioned store of named outputs. A rerun supersedes the previous version instead of appending to it."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> OutputStore:
        """Create a store at a new shared scratch path, for callers that only need a job's returned DataFrame."""
        return cls(spark, scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str:
        """Return the directory containing the latest version of an output."""
        return latest(self.spark, self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back to avoid recomputing it downstream."""
        with new_version(self.spark, self.path(name)) as version_dir:
            df.write.partitionBy(list(partition_by)).parquet(version_dir)
        stored_df = self.spark.read.schema(df.schema).parquet(version_dir)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(name))

    def csv(self, name: str, df: DataFrame, digits: int | None = None) -> None:
        with new_version(self.spark, self.path(name)) as version_dir:
            write_csv(df, version_dir, digits)

    def manifest(
        self, name: str, df: DataFrame, line: ColumnLike, order: Sequence[str] = ()
    ) -> None:
        with new_version(self.spark, self.path(name)) as version_dir:
            write_manifest(df, line, version_dir, order)

    def pictures(self, name: str, df: DataFrame, encoder: Encoder = encode_png) -> None:
        with new_version(self.spark, self.path(name)) as version_dir:
            write_images(df, version_dir, encoder)

    def report(self, name: str, **metrics: object) -> None:
        """Log summary metrics and write them as a JSON report."""
        report_json = json.dumps(metrics, default=float)
        logger.info("%s: %s", name, report_json)
        with new_version(self.spark, self.path(name)) as version_dir:
            write_bytes(self.spark, f"{version_dir}/report.json", report_json.encode())

    def read_report(self, name: str) -> dict:
        return json.loads(read_bytes(self.spark, f"{self.latest(name)}/report.json"))

    def metric_log(self) -> MetricLog:
        """Return a ``MetricLog`` for a new run in this store."""
        return MetricLog(self.spark, self.path("metrics"))
