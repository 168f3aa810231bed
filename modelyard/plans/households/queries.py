"""Household queries over the ``household_members`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.encoding import add_balanced_weights
from modelyard.operators.splits import stratified_split
from modelyard.plans.households import rules
from modelyard.runtime import ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table

CLEANED_COLUMNS = [
    "v2a1",
    "v18q1",
    "rez_esc",
    "meaneduc",
    "sqbmeaned",
    "dependency",
    "house_holder_edu",
]
# Derived columns listed first in the ratio table, by topic: composition, rent, housing, children, devices, education.
LEADING_RATIOS = [
    *"adult dependency_count dependency child_percent elder_percent adult_percent".split(),
    *"rent_per_adult rent_per_person overcrowding appliances".split(),
    *"boys_in_males girls_in_females boys_in_total girls_in_total young_in_total".split(),
    *"bedroom_per_room tablet_per_person phone_per_person age_12_19 escolari_age".split(),
]


def household_caller_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use custom rules to compute each member's schooling gap to the household head, and its household median."""
    return rules.apply_rules(
        _read_members(spark, data_dir), rules.SCHOOLING_GAP, rules.MEDIAN_GAP
    )


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "household_members")
