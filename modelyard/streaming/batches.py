"""A log of each micro-batch's published result rows and its changes to a keyed state table."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from modelyard.runtime import map_concurrently, small_table, shuffle_partition_count
from modelyard.sources.filesystem import list_dir, read_bytes, write_bytes
from modelyard.sources.versions import find_latest_version, latest, new_version

BUCKET_COLUMN = "state_bucket"
# Compact a bucket once this many batches have changed it, to bound the number of deltas that a read must merge.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class BatchLog:
    """Versioned batch results and state. The state holds the latest row of ``schema`` per ``keys``, by ``order``.

    Keys are hashed into buckets, one per shuffle partition of the stream's first run. A batch reads only the buckets
    for its keys and writes only the rows it changed, plus a layout manifest listing every bucket's directories.

    A batch commits its results and state atomically as one version. A batch replayed after a restart
    starts from the same state, and its new version supersedes the old one.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    order: str

    def publish(
        self, batch_id: int, changes_df: DataFrame, results_df: DataFrame | None = None
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key, into the state and commit it with any results."""
        layout = self._layout_before(batch_id)
        paths_to_compact = [
            path for paths in layout if len(paths) >= COMPACT_AFTER for path in paths
        ]
        if paths_to_compact:
            changes_df = self.last_rows(
                changes_df.unionByName(self._read_state(paths_to_compact))
            )
        bucketed_df = changes_df.withColumn(
            BUCKET_COLUMN, self._bucket(layout)
        ).repartitionById(len(layout), BUCKET_COLUMN)
        writers = {"state": bucketed_df.write.partitionBy(BUCKET_COLUMN)} | (
            {} if results_df is None else {"rows": results_df.write}
        )

        with new_version(self.spark, f"{self.root}/{batch_id}") as version_dir:
            map_concurrently(
                self.spark,
                lambda name: writers[name].parquet(f"{version_dir}/{name}"),
                writers,
            )
            layout = [paths if len(paths) < COMPACT_AFTER else [] for paths in layout]
            for name in list_dir(self.spark, f"{version_dir}/state"):
                if name.startswith(f"{BUCKET_COLUMN}="):
                    layout[int(name.partition("=")[2])].append(
                        f"{version_dir.removeprefix(self.root)}/state/{name}"
                    )
            write_bytes(
                self.spark, f"{version_dir}/layout.json", json.dumps(layout).encode()
            )

    def publish_results(self, batch_id: int, results_df: DataFrame) -> None:
        """Commit only the results, for streams that store their state elsewhere."""
        with new_version(self.spark, f"{self.root}/{batch_id}") as version_dir:
            results_df.write.parquet(f"{version_dir}/rows")

    def state_of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the state for the keys in ``rows`` as of the start of the given batch."""
        layout = self._layout_before(batch_id)
        buckets = rows.select(self._bucket(layout)).distinct().collect()
        state_df = self._read_state(
            [path for (bucket,) in buckets for path in layout[bucket]]
        )
        keys_df = (
            rows.select(*self.keys)
            .distinct()
            .toDF(*[f"_key_{i}" for i in range(len(self.keys))])
        )
        join_conditions = [
            col(key).eqNullSafe(col(alias))
            for key, alias in zip(self.keys, keys_df.columns)
        ]
        return self.last_rows(state_df.join(keys_df, join_conditions, "semi"))

    def last_rows(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, self.order).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return rows.groupBy(*self.keys).agg(*latest_values).select(*self.schema.names)

    def state(self) -> DataFrame:
        """Return the full state after the last published batch."""
        layout = self._layout_before(self._published())
        return self.last_rows(
            self._read_state([path for paths in layout for path in paths])
        )

    def results(self, schema: StructType) -> DataFrame:
        """Return the result rows of all published batches."""
        return self._read(
            [f"{self._folder(batch_id)}/rows" for batch_id in range(self._published())],
            schema,
        )

    def _bucket(self, layout: list[list[str]]) -> Column:
        return pmod(xxhash64(*self.keys), lit(len(layout))).cast("int")

    def _layout_before(self, batch_id: int) -> list[list[str]]:
        if batch_id == 0:
            return [[] for _ in range(shuffle_partition_count(self.spark))]
        return json.loads(
            read_bytes(self.spark, f"{self._folder(batch_id - 1)}/layout.json")
        )

    def _folder(self, batch_id: int) -> str:
        return latest(self.spark, f"{self.root}/{batch_id}")

    def _published(self) -> int:
        """Count the published batches. They commit in order, so a binary search avoids listing them all."""

        def is_missing(batch_id: int) -> bool:
            return find_latest_version(self.spark, f"{self.root}/{batch_id}") is None

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_state(self, relative_paths: Sequence[str]) -> DataFrame:
        return self._read([self.root + path for path in relative_paths], self.schema)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return small_table(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*paths)
