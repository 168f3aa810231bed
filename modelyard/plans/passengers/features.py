"""Passenger feature engineering: title, age, fare, family size, class, port, cabin and ticket."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, struct

from modelyard.functions.strings import (
    extract_code_prefix,
    extract_between,
    first_character,
    recode,
)
from modelyard.operators.cleaning import fill_from_lookup, range_flags
from modelyard.operators.encoding import MeanImputer, iter_dummy_pages, max_scale
from modelyard.runtime import small_table
from modelyard.sources.output import OutputStore

# Test files lack the survived column.
PASSENGER_SCHEMA = (
    "passengerid bigint, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
# The titles that make up each title group.
TITLE_GROUPS = {
    "Officer": ["Capt", "Col", "Major", "Dr", "Rev"],
    "Royalty": ["Jonkheer", "Don", "Sir", "the Countess", "Dona", "Lady"],
    "Mrs": ["Mme", "Ms", "Mrs"],
    "Miss": ["Mlle", "Miss"],
    "Mr": ["Mr"],
    "Master": ["Master"],
}
# Typical age by sex, class and title group, used to impute missing ages.
TYPICAL_AGES = {
    ("female", 1): {"Miss": 30, "Mrs": 45, "Officer": 49, "Royalty": 39},
    ("female", 2): {"Miss": 20, "Mrs": 30},
    ("female", 3): {"Miss": 18, "Mrs": 31},
    ("male", 1): {"Master": 6, "Mr": 41.5, "Officer": 52, "Royalty": 40},
    ("male", 2): {"Master": 2, "Mr": 30, "Officer": 41.5},
    ("male", 3): {"Master": 6, "Mr": 26},
}
DEFAULT_PORT = "S"
FAMILY_SIZES = {
    "singleton": (1, 1),
    "small_family": (2, 4),
    "large_family": (5, math.inf),
}
NUMERIC_COLUMNS = ["sex", "sibsp", "parch", "fare", "family_size", *FAMILY_SIZES]
CATEGORICAL_COLUMNS = ["pclass", "embarked", "cabin", "ticket"]


def with_title_and_age(passengers: DataFrame) -> DataFrame:
    """Add ``title`` and ``title_group``, and impute missing ages from ``TYPICAL_AGES``."""
    title_to_group = {
        title: group for group, titles in TITLE_GROUPS.items() for title in titles
    }
    with_titles = passengers.withColumn("title", extract_between("name")).withColumn(
        "title_group", recode("title", title_to_group)
    )
    age_rows = [
        (*key, group, float(age))
        for key, by_group in TYPICAL_AGES.items()
        for group, age in by_group.items()
    ]
    lookup = small_table(
        passengers.sparkSession,
        age_rows,
        "sex string, pclass int, title_group string, age double",
    )
    return fill_from_lookup(
        with_titles, "age", lookup, ["sex", "pclass", "title_group"]
    )


def encode(passengers: DataFrame) -> DataFrame:
    """Scale ``NUMERIC_COLUMNS`` by their maxima over all input rows, and map ``CATEGORICAL_COLUMNS`` to levels."""
    derived = passengers.withColumns(
        {
            "sex": recode("sex", {"male": 1, "female": 0}),
            "family_size": col("sibsp").cast("bigint") + col("parch") + 1,
            "embarked": coalesce("embarked", lit(DEFAULT_PORT)),
            "cabin": first_character("cabin"),
            "ticket": extract_code_prefix("ticket"),
        }
    )
    with_flags = range_flags(derived, "family_size", FAMILY_SIZES)
    return max_scale(
        MeanImputer(["fare"]).fit(with_flags).transform(with_flags), NUMERIC_COLUMNS
    )


def encode_features(passengers: DataFrame, output: OutputStore) -> DataFrame:
    """Return the encoded features in long format, with twelve (``feature``, ``value``) rows per passenger.

    Writes a wide, one-hot encoded ``features`` table. Levels beyond its column limit go to ``features_2`` and so on.
    """
    encoded = encode(passengers).select(
        "passengerid", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    for page_number, page in enumerate(
        iter_dummy_pages(encoded, CATEGORICAL_COLUMNS), 1
    ):
        output.table(
            "features" if page_number == 1 else f"features_{page_number}", page
        )
    numeric = [(lit(name), col(name)) for name in NUMERIC_COLUMNS]
    categorical = [
        (concat(lit(f"{name}_"), col(name).cast("string")), lit(1.0))
        for name in CATEGORICAL_COLUMNS
    ]
    entries = [
        struct(feature.alias("feature"), value.alias("value"))
        for feature, value in numeric + categorical
    ]
    return encoded.select("passengerid", inline(array(*entries)))
