"""Apply user-defined rules to a household survey. Includes two rules for years of schooling."""

import pandas as pd
from pyspark.sql import DataFrame

from modelyard.operators.custom import (
    GROUP,
    Aggregate,
    GroupRule,
    RowRule,
    apply_row_rule,
    attach_group_rule,
)
from modelyard.plans.households.features import HOUSEHOLD
from modelyard.runtime import materialize


def apply_rules(
    members: DataFrame, row_rule: RowRule, group_rule: GroupRule
) -> DataFrame:
    """Return each member's ``id`` with the results of both rules. The group rule may read the row rule's output."""
    required_cols = dict.fromkeys(
        ["id", row_rule.name, *group_rule.keys, *group_rule.columns]
    )
    row_results = materialize(apply_row_rule(members, *row_rule).select(*required_cols))
    return attach_group_rule(row_results, group_rule).select(
        "id", row_rule.name, group_rule.name
    )


def _schooling_gap(people: pd.DataFrame) -> pd.Series:
    """Return each member's years of schooling minus those of the household head.

    The head's schooling comes from ``edjefe`` and ``edjefa``, each of which holds "yes", "no" or a number.
    """
    male_edu = people.edjefe.fillna("")
    female_edu = people.edjefa.fillna("")
    head_edu = female_edu.where(male_edu.isin(["yes", "no"]), male_edu)
    parsed_years = head_edu.where(head_edu.str.fullmatch("[0-9]{1,9}")).astype(
        "int64[pyarrow]"
    )
    years_from_flags = (
        (male_edu + "/" + female_edu)
        .map({"yes/no": 1, "no/yes": 1, "no/no": 0})
        .astype("int64[pyarrow]")
    )
    return people.escolari - years_from_flags.fillna(parsed_years)


def _count_gaps(people: pd.DataFrame) -> pd.DataFrame:
    """Count members per gap value. This histogram stays small for any household and still yields the exact median."""
    return _merge_gap_counts(people.dropna(subset="schooling_gap").assign(people=1))


def _merge_gap_counts(tallies: pd.DataFrame) -> pd.DataFrame:
    return (
        tallies.groupby([GROUP, "schooling_gap"])
        .people.sum()
        .reset_index("schooling_gap")
    )


def _median_gaps(tallies: pd.DataFrame) -> pd.DataFrame:
    """Compute each household's median gap by averaging the lower and upper medians of its sorted histogram."""
    counts = tallies.people.groupby(GROUP)
    midpoint_offset = 2 * counts.cumsum() - counts.transform("sum")
    lower, upper = (
        tallies.schooling_gap[mask].groupby(GROUP).first()
        for mask in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return ((lower + upper) / 2).to_frame("median_gap")


SCHOOLING_GAP = RowRule(
    "schooling_gap", _schooling_gap, ["escolari", "edjefe", "edjefa"], "bigint"
)
MEDIAN_GAP = GroupRule(
    "median_gap",
    HOUSEHOLD,
    ["schooling_gap"],
    Aggregate(
        _count_gaps,
        _merge_gap_counts,
        "schooling_gap bigint, people bigint",
        _median_gaps,
        "median_gap double",
    ),
)
