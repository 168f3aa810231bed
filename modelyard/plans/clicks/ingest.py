"""Ingest raw click CSV files."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.joins import union_tagged
from modelyard.runtime import stash
from modelyard.sources.delimited import read_validated_csv
from modelyard.sources.output import OutputStore

# Training files lack click_id and test files lack is_attributed.
CLICK_SCHEMA = (
    "row_no bigint, ip bigint, app int, device int, os int, channel int, click_time timestamp_ntz, "
    "is_attributed smallint, click_id bigint"
)
CODE_RANGES = dict.fromkeys(("app", "device", "os", "channel"), (0, 65_535))


def ingest_clicks(
    spark: SparkSession, train_csv: str, test_csv: str, output_dir: str
) -> DataFrame:
    """Load train and test click files into one table, quarantining invalid records.

    Writes valid rows to ``clicks`` and the raw text of invalid rows to ``quarantine``. Returns one row
    per input line with its ``accepted`` flag.
    """
    output = OutputStore(spark, output_dir)
    paths = {"train": train_csv, "test": test_csv}
    split_dfs = {
        split: read_validated_csv(spark, path, CLICK_SCHEMA, CODE_RANGES, ["row_no"])
        for split, path in paths.items()
    }
    records = stash(union_tagged(split_dfs))
    output.table(
        "clicks",
        records.filter("accepted").drop("accepted", "raw_line"),
        partition_by=["split"],
    )
    output.table(
        "quarantine",
        records.filter("NOT accepted").select("row_no", "split", "raw_line"),
    )
    leading_cols = ["row_no", "split", "accepted"]
    return records.select(
        *leading_cols, *records.drop(*leading_cols, "raw_line").columns
    )
