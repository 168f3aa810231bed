"""Read and write CSV files with a header row and an explicit schema."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from modelyard.functions.columns import quoted
from modelyard.functions.strings import format_decimals
from modelyard.operators.joins import union_tagged
from modelyard.operators.ordering import with_position
from modelyard.runtime import stash
from modelyard.sources.inference import infer_types
from modelyard.sources.records import read_records

# Fields are quoted as needed and embedded quotes are escaped by doubling. Backslash and NUL are literal characters.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

logger = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    multi_line: bool = False,
    lenient: bool = False,
    origin: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``, matching header names case-insensitively and in any order.

    Extra columns are dropped and missing columns are null. An unquoted empty field is null; a quoted one is an
    empty string. Malformed values and rows with too few fields raise an error, or produce nulls if ``lenient``.

    With ``multi_line``, quoted fields may span lines. Large files are still read in parallel unless their quoting is
    irregular. Set ``origin`` to add the ``file_origin`` column.
    """
    target_schema = StructType.fromDDL(schema)
    file_schema = _build_file_schema(
        read_header(spark, path, multi_line), target_schema
    )
    # Spark reads both quoted and unquoted empty fields as null unless nullValue is a sentinel absent from the data.
    options = CSV_OPTIONS | {
        "nullValue": uuid.uuid4().hex,
        "mode": "PERMISSIVE" if lenient else "FAILFAST",
    }
    if multi_line and (records := read_records(spark, path)) is not None:
        df = _parse_records(records, file_schema, options)
        origin_col = col("_origin").alias("origin")
    else:
        if multi_line:
            logger.warning(
                "%s has irregular quotes, so each of its files is read by one task.",
                path,
            )
        reader = spark.read.options(
            **options, header="true", multiLine=multi_line, enforceSchema="false"
        )
        df = reader.csv(path, file_schema)
        origin_col = file_origin()
    return df.select(
        *_declared_columns(file_schema, target_schema),
        *([origin_col] if origin else []),
    )


def read_csv_as_strings(
    spark: SparkSession, path: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Read every column in the header as a string."""
    schema = ", ".join(
        f"{quoted(name)} string" for name in read_header(spark, path, multi_line)
    )
    return read_csv(spark, path, schema, multi_line)


def file_origin() -> Column:
    """Return an ``origin`` struct that sorts a text file scan in file order. Materialize it before relying on it."""
    file_path = col("_metadata.file_path").alias("file")
    block_start = col("_metadata.file_block_start").alias("block")
    return struct(
        file_path, block_start, monotonically_increasing_id().alias("line")
    ).alias("origin")


def infer_schema(
    spark: SparkSession, path: str | list[str], multi_line: bool = False
) -> str:
    """Infer a DDL schema for ``read_csv`` from a full scan of the files."""
    types = infer_types(read_csv_as_strings(spark, path, multi_line))
    return ", ".join(
        f"{quoted(name)} {dtype or 'string'}" for name, dtype in types.items()
    )


def read_header(
    spark: SparkSession, path: str | list[str], multi_line: bool = False
) -> list[str]:
    """Return the column names. Spark disambiguates duplicate or empty names with the column index."""
    return (
        spark.read.options(**CSV_OPTIONS, header="true", multiLine=multi_line)
        .csv(path)
        .columns
    )


def read_train_test(
    spark: SparkSession,
    train_path: str,
    test_path: str | None,
    schema: str,
    multi_line: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read a training set and an optional test set into one DataFrame with a ``split`` column.

    If ``row_no`` is in the schema but not in the files, rows are numbered in file order, training rows first.
    The result is materialized so that later passes do not parse the CSV again.
    """
    needs_row_no = "row_no" in StructType.fromDDL(
        schema
    ).names and "row_no" not in read_header(spark, train_path)
    paths = {"train": train_path} | ({"test": test_path} if test_path else {})
    split_dfs = {
        split: read_csv(spark, path, schema, multi_line, lenient, needs_row_no)
        for split, path in paths.items()
    }
    df = union_tagged(split_dfs)
    if needs_row_no:
        staged = stash(df.withColumn("_is_test", col("split") == "test"))
        df = with_position(staged, ["_is_test", "origin"], name="row_no").drop(
            "_is_test", "origin"
        )
    return stash(df)


def read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    ranges: Mapping[str, tuple[int, int]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read single-line records without failing on invalid ones, adding ``accepted`` and ``raw_line`` columns.

    A record is rejected if a field is malformed or out of range. Rejected records retain their raw text and the
    ``keep`` columns; their other columns are set to null.
    """
    target_schema = StructType.fromDDL(schema)
    header = read_header(spark, path)
    file_schema = _build_file_schema(header, target_schema)
    parse_schema = StructType(
        [*file_schema, StructField("_fault", StringType())]
    ).toDDL()
    fields = from_csv(
        "value", parse_schema, CSV_OPTIONS | {"columnNameOfCorruptRecord": "_fault"}
    )
    lines = spark.read.text(path).filter(
        (col("value") != "") & ~_is_header(col("value"), header)
    )
    # The inline generator blocks predicate pushdown, which would otherwise run the parser once per field.
    parsed = lines.select(col("value").alias("raw_line"), inline(array(fields)))

    is_valid = col("_fault").isNull()
    for name, (low, high) in ranges.items():
        is_valid &= col(name).isNull() | col(name).between(low, high)
    validated = parsed.select(
        *_declared_columns(file_schema, target_schema),
        is_valid.alias("accepted"),
        "raw_line",
    )
    masked_cols = {
        name: when(col("accepted"), col(name))
        for name in target_schema.names
        if name not in keep
    }
    return validated.withColumns(
        masked_cols | {"raw_line": when(~col("accepted"), col("raw_line"))}
    )


def write_csv(df: DataFrame, path: str, digits: int | None = None) -> None:
    """Write CSV with a header. It round-trips through ``read_csv`` unless doubles are rounded to ``digits`` decimals."""
    if digits is not None:
        df = df.withColumns(
            {
                name: format_decimals(name, digits)
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )
    timestamp_cols = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_cols).write.options(**CSV_OPTIONS, header="true").csv(path)


def _parse_records(
    records: DataFrame, file_schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse records into fields plus ``_origin``, skipping each file's header. All headers must match."""
    if (
        records.filter("is_first")
        .select(lower(translate("record", '"', "")))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError("CSV files differ in their columns or in column order.")
    # The inline generator prevents the parser from running once per field.
    fields = inline(array(from_csv("record", file_schema.toDDL(), dict(options))))
    return records.filter("NOT is_first").select(col("origin").alias("_origin"), fields)


def _build_file_schema(header: Sequence[str], target_schema: StructType) -> StructType:
    """Build a schema in header order with names and types from ``target_schema``. Other columns are strings."""
    fields_by_name = {field.name.lower(): field for field in target_schema}
    return StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in header
        ]
    )


def _declared_columns(
    file_schema: StructType, target_schema: StructType
) -> list[Column | str]:
    file_cols = set(file_schema.names)
    return [
        (
            quoted(f.name)
            if f.name in file_cols
            else lit(None).cast(f.dataType).alias(f.name)
        )
        for f in target_schema
    ]


def _is_header(line: Column, header: Sequence[str]) -> Column:
    """Check whether a line is the header. A reordered header raises an error because fields would be misaligned."""
    names = F.split(translate(line, '"', ""), ",")
    return (
        when(~line.contains(header[0]), False)
        .when(names == lit(list(header)), True)
        .when(
            sort_array(names) == lit(sorted(header)),
            raise_error("CSV files differ in column order."),
        )
        .otherwise(False)
    )
