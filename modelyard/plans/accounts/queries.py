"""Account queries over the ``account_values`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import pack_array
from modelyard.operators.encoding import add_target_bins
from modelyard.runtime import small_table, ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_values")
