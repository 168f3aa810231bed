"""Click queries over the ``ad_clicks`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from modelyard.runtime import scratch_path
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table
