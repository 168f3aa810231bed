"""Ingest raw listing CSV files."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.delimited import read_train_test
from modelyard.sources.output import OutputStore

# Test files lack deal_probability.
LISTING_SCHEMA = (
    "item_id string, row_no bigint, user_id string, region string, city string, parent_category_name string, "
    "category_name string, param_1 string, param_2 string, param_3 string, title string, description string, "
    "price double, activation_date date, user_type string, image string, image_top_1 double, deal_probability double"
)


def read_listings(spark: SparkSession, train_csv: str, test_csv: str) -> DataFrame:
    return read_train_test(spark, train_csv, test_csv, LISTING_SCHEMA, multi_line=True)


def ingest_listings(
    spark: SparkSession, train_csv: str, test_csv: str, output_dir: str
) -> DataFrame:
    """Load train and test files into the ``listings`` table, preserving quoted multiline text exactly."""
    return OutputStore(spark, output_dir).table(
        "listings", read_listings(spark, train_csv, test_csv), ["split"]
    )
