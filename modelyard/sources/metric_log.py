"""An append-only log of training metrics that multiple runs can share."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from modelyard.sources.filesystem import make_dir, write_bytes

METRIC_SCHEMA = "run string, step int, split string, metric string, value double"


@dataclass(frozen=True)
class MetricLog:
    """Metric logger for one run, backed by a directory of JSON Lines files. Appending does not trigger a Spark job."""

    spark: SparkSession
    path: str
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def append(self, entries: Iterable[tuple[int, str, str, float | None]]) -> None:
        """Append ``(step, split, metric, value)`` entries."""
        records = [
            {
                "run": self.run,
                "step": step,
                "split": split,
                "metric": metric,
                "value": value,
            }
            for step, split, metric, value in entries
        ]
        lines = "".join(json.dumps(record, default=float) + "\n" for record in records)
        write_bytes(self.spark, f"{self.path}/{uuid.uuid4().hex}.json", lines.encode())

    def append_curve(
        self, split: str, metric: str, values: Iterable[float], first_step: int = 0
    ) -> None:
        """Append one metric's values for consecutive steps, starting at ``first_step``."""
        self.append(
            (step, split, metric, value)
            for step, value in enumerate(values, first_step)
        )

    def read(self) -> DataFrame:
        """Read the entries for all runs in the log directory."""
        return self.spark.read.json(make_dir(self.spark, self.path), METRIC_SCHEMA)


def best_steps(
    metrics: DataFrame, monitor: str, mode: Literal["min", "max"], split: str = "valid"
) -> DataFrame:
    """Return each run's best ``step`` and ``value`` for the monitored metric, breaking ties by earliest step."""
    monitored = metrics.filter(
        (col("metric") == monitor) & (col("split") == split) & col("value").isNotNull()
    )
    sort_key = struct(col("value") if mode == "min" else -col("value"), "step")
    return monitored.groupBy("run").agg(
        min_by("step", sort_key).alias("step"), min_by("value", sort_key).alias("value")
    )
