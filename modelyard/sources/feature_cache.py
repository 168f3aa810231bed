"""Cache expensive features, keyed by their input data and parameters."""

import hashlib
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, xxhash64

from modelyard.sources.versions import find_latest_version, new_version


def content_fingerprint(df: DataFrame) -> str:
    """Hash the schema and rows, independent of row order and file layout, in one scan without shuffling rows."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = xxhash64("*", *[df[name].isNull() for name in df.columns])
    checksums = [
        F.sum(part.cast("decimal(18,0)"))
        for part in (shiftright(row_hash, 32), row_hash % 2**32)
    ]
    return _digest([df.schema.simpleString(), *df.agg(count("*"), *checksums).first()])


def get_or_build_features(
    source: DataFrame,
    parameters: Mapping[str, object],
    build: Callable[[DataFrame], DataFrame],
    cache_dir: str,
) -> DataFrame:
    """Read ``build(source)`` from the cache, computing it first if no complete version exists.

    ``parameters`` must include everything other than ``source`` that affects the result.
    """
    spark = source.sparkSession
    entry_path = f"{cache_dir}/{_digest([content_fingerprint(source), parameters])}"
    version_dir = find_latest_version(spark, entry_path)
    if version_dir is None:
        with new_version(spark, entry_path) as version_dir:
            build(source).write.parquet(version_dir)
    return spark.read.parquet(version_dir)


def _digest(parts: list) -> str:
    return hashlib.sha256(
        json.dumps(parts, sort_keys=True, default=str).encode()
    ).hexdigest()[:32]
