"""Save and load Python pipeline stages, standalone or within an MLlib ``PipelineModel``.

A stage is serialized as its constructor arguments: plain values as JSON, arrays in NumPy format, DataFrames as Parquet,
functions by name, and models with their own writers. Nothing is pickled, and the saved directory is self-contained.
"""

import inspect
import io
import json
from importlib import import_module

import numpy as np
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import map_concurrently
from modelyard.sources.filesystem import read_bytes, write_bytes

PART_REF_KEY = "$part"


class Saveable(MLWritable, MLReadable):
    """Persistence mixin for stages that store each constructor argument in an attribute of the same name."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Saveable):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark, parts = self.sparkSession, []

        def register_part(part: object) -> dict:
            parts.append(part)
            return {PART_REF_KEY: len(parts) - 1}

        param_names = inspect.signature(type(self.stage)).parameters
        arguments_json = json.dumps(
            {name: getattr(self.stage, name) for name in param_names},
            default=register_part,
        )
        part_metadata = map_concurrently(
            spark,
            lambda i: _save_part(spark, f"{path}/parts/{i}", parts[i]),
            range(len(parts)),
        )
        write_bytes(spark, f"{path}/arguments.json", arguments_json.encode())
        write_bytes(spark, f"{path}/parts.json", json.dumps(part_metadata).encode())
        DefaultParamsWriter.saveMetadata(self.stage, path, spark)


class _StageReader(MLReader):
    def __init__(self, stage_class: type):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Saveable:
        spark = self.sparkSession
        part_metadata = json.loads(read_bytes(spark, f"{path}/parts.json"))
        parts = map_concurrently(
            spark,
            lambda i: _load_part(spark, f"{path}/parts/{i}", *part_metadata[i]),
            range(len(part_metadata)),
        )

        def resolve_part(value: dict) -> object:
            return parts[value[PART_REF_KEY]] if PART_REF_KEY in value else value

        return self.stage_class(
            **json.loads(
                read_bytes(spark, f"{path}/arguments.json"), object_hook=resolve_part
            )
        )


def _save_part(spark: SparkSession, path: str, part: object) -> list[str]:
    """Save a value that is not JSON-serializable, and return the metadata that ``_load_part`` needs."""
    if isinstance(part, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, part, allow_pickle=False)
        write_bytes(spark, path, buffer.getvalue())
        return ["array"]
    if isinstance(part, DataFrame):
        part.write.parquet(path)
        return ["table"]
    if isinstance(part, MLWritable):
        part.write().session(spark).save(path)
        return ["model", _get_importable_name(type(part))]
    return ["function", _get_importable_name(part)]


def _load_part(
    spark: SparkSession, path: str, kind: str, qualified_name: str = ""
) -> object:
    if kind == "array":
        return np.load(io.BytesIO(read_bytes(spark, path)))
    if kind == "table":
        return spark.read.parquet(path)
    module, _, member = qualified_name.rpartition(".")
    obj = getattr(import_module(module), member)
    return obj.load(path) if kind == "model" else obj


def _get_importable_name(obj: object) -> str:
    module = inspect.getmodule(obj)
    member = getattr(obj, "__qualname__", "")
    if getattr(module, member, None) is not obj:
        raise TypeError(
            f"{obj!r} cannot be saved: it is no array, table, model or top-level function of a module."
        )
    return f"{module.__name__}.{member}"
