"""Listing queries over the ``listings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import split_by_tag
from modelyard.operators.splits import random_split
from modelyard.runtime import scratch_path, ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table

DERIVED_STOP_WORDS = 20
