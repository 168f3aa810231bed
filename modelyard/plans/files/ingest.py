"""Ingest CSV files with schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.joins import union_tagged
from modelyard.runtime import map_concurrently, stash
from modelyard.sources.delimited import read_csv_as_strings
from modelyard.sources.inference import profile_columns, infer_types, cast_columns
from modelyard.sources.output import OutputStore


def ingest_csv(spark: SparkSession, csv: str, output_dir: str) -> DataFrame:
    """Load a CSV dataset with headers, writing the typed rows to ``table`` and a column profile to ``columns``.

    The files are parsed only once. Types are inferred from all values in each column, without sampling.
    """
    raw_df = stash(read_csv_as_strings(spark, csv))
    output = OutputStore(spark, output_dir)
    types = infer_types(raw_df)
    return output.table(
        "columns",
        profile_columns(output.table("table", cast_columns(raw_df, types)), types),
    )


def ingest_csv_sets(
    spark: SparkSession, datasets: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``ingest_csv`` on several datasets concurrently, each into a subdirectory named after its ``table_name``."""
    profiles = map_concurrently(
        spark,
        lambda name: ingest_csv(spark, datasets[name], f"{output_dir}/{name}"),
        datasets,
    )
    return union_tagged(dict(zip(datasets, profiles)), "table_name").select(
        "table_name", *profiles[0].columns
    )
