"""Assemble feature vectors with name metadata and materialize training tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from modelyard.functions.columns import quoted
from modelyard.runtime import map_concurrently, materialize, small_table

FEATURES_COLUMN = "features"
# Sentinel for missing feature values. It is below any real value, so a single tree split can isolate those rows.
MISSING_SENTINEL = -1e18
MIN_VALUES_PER_TASK = 25_000
MAX_VALUES_PER_TASK = 4_000_000
# Each task sends statistics for every active tree node, regardless of its row count. When many trees are trained at
# once, that overhead exceeds the cost of the rows, so these tasks may hold up to 128 MB of vectors.
MAX_VALUES_FOR_MANY_TREES = 16_000_000
TASKS_FOR_SMALL_TABLES = 8


def assemble_features(
    df: DataFrame,
    columns: Sequence[str] = (),
    blocks: Mapping[str, Sequence[str]] | None = None,
    cardinalities: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a ``features`` vector for tree models. Null or non-finite values in ``columns`` become ``MISSING_SENTINEL``.

    ``blocks`` maps array columns of finite numbers to their element names. ``cardinalities`` gives the number of
    categories for any ``columns`` that hold zero-based category codes, which trees split by set instead of threshold.
    """
    blocks, cardinalities = blocks or {}, cardinalities or {}
    names = [*columns, *[name for block in blocks.values() for name in block]]
    attributes = {"numeric": [], "nominal": []}
    for index, name in enumerate(names):
        if cardinalities.get(name, 0) > 2:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": cardinalities[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    ml_attr = {
        "attrs": {attr_type: attrs for attr_type, attrs in attributes.items() if attrs},
        "num_attrs": len(names),
    }
    values = concat(to_imputed_array(columns), *blocks)
    return df.drop(FEATURES_COLUMN).select(
        "*",
        array_to_vector(values).alias(FEATURES_COLUMN, metadata={"ml_attr": ml_attr}),
    )


def to_imputed_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing null and non-finite values with ``MISSING_SENTINEL``."""
    cast_exprs = (f"CAST({quoted(name)} AS double)" for name in columns)
    imputed_sql = ", ".join(
        f"if(abs({expr}) < double('inf'), {expr}, {MISSING_SENTINEL}D)"
        for expr in cast_exprs
    )
    return F.expr(f"array({imputed_sql})").cast("array<double>")


def category_cardinalities(df: DataFrame) -> dict[int, int]:
    """Map the index of each categorical feature in ``features`` to its cardinality."""
    attributes = df.schema[FEATURES_COLUMN].metadata.get("ml_attr", {}).get("attrs", {})
    return {attr["idx"]: attr["num_vals"] for attr in attributes.get("nominal", [])}


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature names in vector order."""
    attr_groups = df.schema[FEATURES_COLUMN].metadata["ml_attr"]["attrs"].values()
    return [
        name
        for _, name in sorted(
            (attr["idx"], attr["name"]) for group in attr_groups for attr in group
        )
    ]


def feature_name_table(df: DataFrame) -> DataFrame:
    """Return ``feature_names`` as a DataFrame of ``feature`` index and ``name``."""
    return small_table(
        df.sparkSession, enumerate(feature_names(df)), "feature bigint, name string"
    )


def select_features_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Slice ``features`` to the named elements."""
    index_by_name = {name: index for index, name in enumerate(feature_names(df))}
    return select_features_by_index(df, [index_by_name[name] for name in names])


def select_features_by_index(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Slice ``features`` to the elements at the given indices."""
    sliced_df = VectorSlicer(
        inputCol=FEATURES_COLUMN, outputCol="_kept", indices=list(indices)
    ).transform(df)
    return sliced_df.drop(FEATURES_COLUMN).withColumnRenamed("_kept", FEATURES_COLUMN)


def materialize_training_table(
    df: DataFrame,
    id_column: str,
    row_count: int | None = None,
    parallelism: int = 1,
    many_trees: bool = False,
) -> DataFrame:
    """Materialize assembled rows, partitioned for iterative estimators that scan them hundreds of times.

    Rows are partitioned and sorted by id, so bagging samples the same rows on a rerun or after executor loss.
    Without ``row_count``, the input is materialized first so that counting it does not compute it twice.
    ``parallelism`` is the number of estimators that will be fitted concurrently, and ``many_trees`` indicates that
    each one trains several trees per pass.
    """
    if row_count is None:
        df = materialize(df)
        row_count = df.count()
    num_values = row_count * df.schema[FEATURES_COLUMN].metadata["ml_attr"]["num_attrs"]
    num_partitions = choose_partition_count(
        num_values, parallelism, many_trees=many_trees
    )
    return materialize(
        df.repartition(num_partitions, id_column).sortWithinPartitions(id_column)
    )


def choose_partition_count(
    num_values: int,
    parallelism: int = 1,
    min_values: int = MIN_VALUES_PER_TASK,
    many_trees: bool = False,
) -> int:
    """Choose a small partition count, adjusted to avoid undersized or oversized partitions.

    Bagging depends on partitioning, so the count ignores cluster size and every cluster fits the same model.
    """
    target_partitions = math.ceil(TASKS_FOR_SMALL_TABLES / parallelism)
    max_values = MAX_VALUES_FOR_MANY_TREES if many_trees else MAX_VALUES_PER_TASK
    return max(
        1,
        min(math.ceil(num_values / min_values), target_partitions),
        math.ceil(num_values / max_values),
    )


class ParallelStages(Estimator):
    """Fit independent pipeline stages concurrently on the same input. Each stage adds its own columns."""

    def __init__(self, stages: Sequence[Estimator | Transformer]):
        super().__init__()
        self.stages = stages

    def _fit(self, df: DataFrame) -> PipelineModel:
        def fit_stage(stage: Estimator | Transformer) -> Transformer:
            return stage.fit(df) if isinstance(stage, Estimator) else stage

        return PipelineModel(map_concurrently(df.sparkSession, fit_stage, self.stages))
