"""Replace an output atomically by publishing a new version.

Versions are stored in numbered subdirectories of the output path, and readers use the highest one with a completion
marker. A rerun therefore replaces the output atomically, an interrupted run leaves the previous version current, and
nothing under the caller's path is ever deleted. Concurrent writers to the same path are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from modelyard.sources.filesystem import exists, list_dir, write_bytes

COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version's directory, and mark it complete if the block exits without an exception."""
    version_dir = _get_version_path(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    write_bytes(spark, f"{version_dir}/{COMPLETION_MARKER}", b"")


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version, or None if there is none."""
    version_dirs = (
        _get_version_path(path, version)
        for version in sorted(_list_version_numbers(spark, path), reverse=True)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/{COMPLETION_MARKER}")
        ),
        None,
    )


def latest(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version, or raise ``FileNotFoundError``."""
    version_dir = find_latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No complete version under {path}")
    return version_dir


def _get_version_path(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in list_dir(spark, path)
        if re.fullmatch(r"v[0-9]{6,}", name)
    ]
