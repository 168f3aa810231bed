"""Sparse feature blocks, such as terms or category levels, and their assembly with dense columns into vectors.

Feature names are kept in a DataFrame, so a block can scale to the size of its vocabulary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from modelyard.functions.columns import typed_literal
from modelyard.learning.features import (
    FEATURES_COLUMN,
    MISSING_SENTINEL,
    to_imputed_array,
)
from modelyard.operators.joins import attach_columns, join_lookup, join_vocabulary
from modelyard.operators.splits import number_rows
from modelyard.runtime import materialize, small_table

# Training is faster on sparse vectors when the fraction of non-zero values is at most this threshold.
SPARSE_THRESHOLD = 0.6


class SparseBlock(NamedTuple):
    """A block of sparse features in coordinate (COO) format.

    ``cells`` has an id, a ``feature`` index below ``width`` and a ``value``; ``names`` has each feature's ``name``.
    If the values are category codes, ``levels`` gives each feature's cardinality.
    """

    cells: DataFrame
    names: DataFrame
    width: int
    levels: Mapping[int, int] | None = None

    @classmethod
    def one_hot(
        cls, df: DataFrame, id_column: str, columns: Sequence[str]
    ) -> SparseBlock:
        """One-hot encode the columns as ``<column>_<level>`` features, ordered by name. Nulls are skipped."""
        levels = array(
            *[concat(lit(f"{name}_"), col(name).cast("string")) for name in columns]
        )
        cells = df.select(
            id_column,
            explode(array_compact(levels)).alias("name"),
            lit(1.0).alias("value"),
        )
        return cls._numbered(cells, cells.groupBy("name").count(), "name")

    def beside(self, other: SparseBlock) -> SparseBlock:
        """Concatenate two blocks horizontally, with the features of ``other`` last."""
        cells, names = (
            _offset_feature_indices(df, self.width) for df in (other.cells, other.names)
        )
        return SparseBlock(
            self.cells.union(cells), self.names.union(names), self.width + other.width
        )

    def splittable(self, min_leaf_rows: int) -> SparseBlock:
        """Drop features present in fewer than ``min_leaf_rows`` rows, since no tree could split on them."""
        frequent_features = (
            self.cells.groupBy("feature").count().filter(col("count") >= min_leaf_rows)
        )
        frequent_names = self.names.join(
            frequent_features.hint("merge"), "feature"
        ).withColumnRenamed("feature", "before")
        return self._numbered(
            self.cells.withColumnRenamed("feature", "before"), frequent_names, "before"
        )

    @classmethod
    def _numbered(cls, cells: DataFrame, names: DataFrame, key: str) -> SparseBlock:
        indexed_names = number_rows(materialize(names), [key])
        features = materialize(
            indexed_names.rows.withColumnRenamed("position", "feature")
        )
        indexed_cells = join_vocabulary(
            cells, features.select(key, "feature", "count"), key, "count"
        ).dropna(subset="feature")
        id_column = cells.columns[0]
        return cls(
            indexed_cells.select(id_column, "feature", "value"),
            features.select("feature", "name"),
            indexed_names.count,
        )


class FeatureMatrix(NamedTuple):
    """``rows`` has a sparse ``features`` vector column; ``names`` maps each ``feature`` index to its ``name``."""

    rows: DataFrame
    names: DataFrame

    def entries(self, *columns: str) -> DataFrame:
        """Return one row per stored entry with ``columns``, ``feature``, ``name`` and ``value`` (null if missing)."""
        vector_struct = unwrap_udt(FEATURES_COLUMN)
        pairs = arrays_zip(
            vector_struct["indices"].cast("array<bigint>"), vector_struct["values"]
        )
        cells = self.rows.select(*columns, inline(pairs).alias("feature", "value"))
        named_cells = join_lookup(cells, self.names, ["feature"])
        return named_cells.select(
            *columns,
            "feature",
            "name",
            nullif("value", lit(MISSING_SENTINEL)).alias("value"),
        )


def assemble_matrix(
    df: DataFrame, id_column: str, columns: Sequence[str], block: SparseBlock
) -> FeatureMatrix:
    """Assemble dense ``columns`` followed by a sparse block. Non-finite dense values become ``MISSING_SENTINEL``."""
    dense_entries = transform(
        to_imputed_array(columns),
        lambda value, i: struct(i.alias("feature"), value.alias("value")),
    )
    sparse_entries = sort_array(
        collect_list(struct(col("feature").cast("int").alias("feature"), "value"))
    )
    sparse_df = (
        _offset_feature_indices(block.cells, len(columns))
        .groupBy(id_column)
        .agg(sparse_entries.alias("_entries"))
    )
    entries = concat(dense_entries, coalesce("_entries", array()))
    joined_df = attach_columns(df.drop(FEATURES_COLUMN), sparse_df, id_column)
    joined_df = joined_df.withColumn(
        "_entries", F.filter(entries, lambda entry: entry["value"] != 0)
    )

    width = len(columns) + block.width
    vector = sparse_vector(col("_entries.feature"), col("_entries.value"), width)
    nominal = [
        {"idx": len(columns) + feature, "num_vals": count}
        for feature, count in (block.levels or {}).items()
    ]
    ml_attr = {"num_attrs": width} | (
        {"attrs": {"nominal": nominal}} if nominal else {}
    )
    rows = joined_df.select(
        "*", vector.alias(FEATURES_COLUMN, metadata={"ml_attr": ml_attr})
    ).drop("_entries")
    dense_names = small_table(
        df.sparkSession, enumerate(columns), "feature bigint, name string"
    )
    return FeatureMatrix(
        materialize(rows),
        dense_names.union(_offset_feature_indices(block.names, len(columns))),
    )


def single_entry_vector(index: Column, value: float, width: int) -> Column:
    """Build a sparse vector with ``value`` at ``index`` and zeros elsewhere."""
    return sparse_vector(array(index), lit([value]), width)


def sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """Build an MLlib sparse vector. A JSON round trip is the only way to do so without a Python worker."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def sparsify_vectors(
    df: DataFrame, column: str, width: int, value_type: str = "double"
) -> DataFrame:
    """Convert a column's mostly zero vectors to sparse format. For integer values, ``value_type="int"`` is faster."""
    vector_struct = unwrap_udt(column)
    indices = F.filter(
        typed_literal(list(range(width)), "array<int>"),
        lambda i: vector_struct["values"][i] != 0,
    )
    values = array_remove(vector_struct["values"].cast(f"array<{value_type}>"), 0)
    should_sparsify = vector_struct["indices"].isNull() & (
        F.size(values) <= SPARSE_THRESHOLD * width
    )
    vector = when(should_sparsify, sparse_vector(indices, values, width)).otherwise(
        col(column)
    )
    return df.withColumn(column, vector).withMetadata(
        column, df.schema[column].metadata
    )


def _offset_feature_indices(df: DataFrame, offset: int) -> DataFrame:
    return df.withColumn("feature", col("feature").cast("bigint") + offset)
