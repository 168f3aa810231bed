"""Read and write text manifests with one space-separated image path and label per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit

from modelyard.functions.columns import ColumnLike
from modelyard.functions.strings import ascii_token, format_decimals
from modelyard.sources.delimited import file_origin

ANGLE_DECIMALS = 10


def format_path_line(path: ColumnLike, label_path: ColumnLike) -> Column:
    """Format a path and its label path as a manifest line, omitting the label path if it is null."""
    return concat_ws(" ", path, label_path)


def format_number_line(path: ColumnLike, label: ColumnLike) -> Column:
    """Format a path and its numeric label, to ten decimal places, as a manifest line."""
    return concat_ws(" ", path, format_decimals(label, ANGLE_DECIMALS))


def read_manifest(
    spark: SparkSession,
    path: str,
    label_type: str = "string",
    prefix: str = "",
    origin: bool = False,
) -> DataFrame:
    """Read a manifest into ``path`` and ``label`` columns, prepending ``prefix`` to each path.

    Labels are null if missing or not castable to ``label_type``. Set ``origin`` to add the ``file_origin`` column.
    """
    lines = spark.read.text(path).filter(ascii_token("value", 0).isNotNull())
    return lines.select(
        concat(lit(prefix), ascii_token("value", 0)).alias("path"),
        ascii_token("value", 1).try_cast(label_type).alias("label"),
        *([file_origin()] if origin else []),
    )


def write_manifest(
    df: DataFrame, line: ColumnLike, path: str, order: Sequence[str] = ()
) -> None:
    """Write one line per row. With ``order``, lines are globally sorted across part files in filename order."""
    (df.orderBy(*order) if order else df).select(line).write.text(path)
