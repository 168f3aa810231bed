"""Learning curve queries over the ``listings`` and ``ad_clicks`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table
