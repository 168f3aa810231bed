"""Infer types for string columns from a full scan, and profile the typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    posexplode,
    when,
)

from modelyard.functions.arrays import pack_array
from modelyard.functions.columns import quoted
from modelyard.runtime import small_table

# Regex for each type, narrowest first. Values are not trimmed, and tokens such as "NA" are not treated as null.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}
TYPES = [*TYPE_PATTERNS, "string"]

type ColumnTypes = Mapping[str, str | None]


def infer_types(raw_df: DataFrame) -> ColumnTypes:
    """Infer each column's type as the first of bigint, double, boolean and string that matches all non-empty values.

    A single mismatch rules out a type. Columns with no non-empty values map to ``None``.
    """
    fields = raw_df.select(
        posexplode(pack_array(raw_df.columns, "string")).alias("position", "field")
    ).filter("field != ''")
    matches = fields.groupBy("position").agg(
        *[bool_and(_matches_type(dtype)).alias(dtype) for dtype in TYPE_PATTERNS]
    )
    inferred = {
        row.position: next((dtype for dtype in TYPE_PATTERNS if row[dtype]), "string")
        for row in matches.collect()
    }
    return {
        name: inferred.get(position) for position, name in enumerate(raw_df.columns)
    }


def cast_columns(raw_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast string columns to ``types``. Empty strings become null, and untyped columns remain strings."""
    return raw_df.selectExpr(
        *[
            f"CAST(nullif({quoted(name)}, '') AS {dtype or 'string'}) AS {quoted(name)}"
            for name, dtype in types.items()
        ]
    )


def profile_columns(typed_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Return each column's name, position, type, exact null and distinct counts, and min and max if numeric.

    All columns are profiled in one scan, and partial aggregation shuffles each distinct value once per task.
    """

    def build_struct_expr(name: str, dtype: str | None) -> str:
        fields = [
            f"CAST({quoted(name) if dtype == field_type else 'NULL'} AS {field_type}) AS {field_type}"
            for field_type in TYPES
        ]
        return f"struct({', '.join(fields)})"

    unpivoted = typed_df.selectExpr(
        f"posexplode(array({', '.join(build_struct_expr(*column) for column in types.items())}))"
    )
    value_counts = unpivoted.groupBy(
        col("pos").alias("position"), *[f"col.{field_type}" for field_type in TYPES]
    ).count()
    is_missing = expr(" AND ".join(f"{field_type} IS NULL" for field_type in TYPES))
    stats = value_counts.groupBy("position").agg(
        F.sum(when(is_missing, col("count"))).alias("missing_count"),
        count_if(~is_missing).alias("distinct_count"),
        F.min(coalesce("double", "bigint")).alias("minimum"),
        F.max(coalesce("double", "bigint")).alias("maximum"),
    )
    schema_rows = [
        (name, position, dtype) for position, (name, dtype) in enumerate(types.items())
    ]
    schema_df = small_table(
        typed_df.sparkSession,
        schema_rows,
        "column_name string, position int, data_type string",
    )
    profile = schema_df.join(stats, "position", "left").fillna(
        0, ["missing_count", "distinct_count"]
    )
    return profile.select(*schema_df.columns, *stats.columns[1:])


def _matches_type(dtype: str) -> Column:
    """Check whether ``field`` is a valid ``dtype`` value. The cast rejects integers that overflow 64 bits."""
    return (
        col("field").rlike(rf"\A{TYPE_PATTERNS[dtype]}\z")
        & col("field").try_cast(dtype).isNotNull()
    )
