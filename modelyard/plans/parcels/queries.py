"""Exploratory queries over the ``parcels`` and ``parcel_deals`` tables in a data directory.

``logerror`` is the log of the ratio of a property's estimated price to its sale price.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import is_finite
from modelyard.operators.joins import union_tagged
from modelyard.runtime import map_concurrently
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table

ERROR_GRID = [(i - 50) / 100 for i in range(101)]
ERROR_BANDWIDTH = 0.02
