"""Imputation, encoding and scaling.

Stages that require fitting are MLlib estimators, so ``pyspark.ml.Pipeline`` can chain, save and load them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    least,
    lit,
    lower,
    regexp_replace,
    to_json,
    try_divide,
    when,
)

from modelyard.functions.numbers import finite_or_null, integer_divide
from modelyard.operators.joins import join_lookup, estimate_row_bytes
from modelyard.operators.ordering import with_position
from modelyard.operators.splits import number_rows
from modelyard.runtime import materialize, stash
from modelyard.sources.stages import Saveable

DUMMIES_PER_PAGE = 2_000


class FunctionTransformer(Transformer, Saveable):
    """A stateless stage that applies ``function(df, **options)``. Saving the stage requires a named function."""

    def __init__(
        self,
        function: Callable[..., DataFrame],
        options: Mapping[str, object] | None = None,
    ):
        super().__init__()
        self.function = function
        self.options = dict(options or {})

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.function(df, **self.options)


class ImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null, NaN and infinite values with each column's fitted fill value."""

    values = Param(Params._dummy(), "values", "the fill value of each column")

    def __init__(self, values: Mapping[str, object] | None = None):
        super().__init__()
        self._set(values=dict(values or {}))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.getOrDefault(self.values)
        return df.withColumns(
            {
                name: coalesce(_valid_or_null(df, name), lit(fill))
                for name, fill in fills.items()
            }
        )


class MeanImputer(Estimator):
    """Fits an imputer using the mean of each column's finite values."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(
            df.agg(
                *[avg(_valid_or_null(df, name)).alias(name) for name in self.columns]
            )
            .first()
            .asDict()
        )


class ModeImputer(Estimator):
    """Fits an imputer using the mode of each column, breaking ties by smallest value."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, df: DataFrame) -> ImputerModel:
        modes = {}
        for name in self.columns:
            counts_df = (
                df.select(_valid_or_null(df, name).alias("value"))
                .dropna()
                .groupBy("value")
                .count()
            )
            mode_row = counts_df.orderBy(desc("count"), "value").first()
            modes[name] = mode_row.value if mode_row else None
        return ImputerModel(modes)


class LabelEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<column>_code`` for each encoded column. Values unseen during fitting are encoded as null.

    The mapping is kept in a DataFrame, so a column's cardinality can be as high as the row count.
    """

    sizes = Param(Params._dummy(), "sizes", "the size in bytes of each column's codes")
    null_text = Param(
        Params._dummy(),
        "null_text",
        "the text that stands for null, if null is no level of its own",
    )

    def __init__(
        self,
        codes: DataFrame | None = None,
        sizes: dict | None = None,
        null_text: str | None = None,
    ):
        super().__init__()
        self.codes = codes
        self._set(sizes=sizes, null_text=null_text)

    def _transform(self, df: DataFrame) -> DataFrame:
        for name, size_bytes in self.getOrDefault(self.sizes).items():
            codes_df = self.codes.filter(col("column") == name).select(
                "_level", col("code").alias(f"{name}_code")
            )
            keyed_df = df.withColumn(
                "_level", _level(name, self.getOrDefault(self.null_text))
            )
            df = join_lookup(keyed_df, codes_df, ["_level"], size_bytes).drop("_level")
        return df

    def write(self) -> DefaultParamsWriter:
        return _LabelEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LabelEncoderModelReader(cls)


class _LabelEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _LabelEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> LabelEncoderModel:
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(f"{path}/codes")
        return model


class LabelEncoder(Estimator):
    """Indexes each column's distinct values from 0, sorted as strings by code point, so ``10`` precedes ``2``.

    Nulls are replaced with ``null_text``. If that is None, null is a separate level that sorts first.
    """

    def __init__(self, columns: Sequence[str], null_text: str | None = "nan"):
        super().__init__()
        self.columns, self.null_text = columns, null_text

    def _fit(self, df: DataFrame) -> LabelEncoderModel:
        strings_df = df.select(
            *[_level(name, self.null_text).alias(name) for name in self.columns]
        )
        levels_df = materialize(
            strings_df.unpivot([], None, "column", "_level").distinct()
        )
        codes_df = materialize(
            with_position(levels_df, ["_level"], ["column"], name="code")
        )
        sizes = dict(
            codes_df.groupBy("column")
            .agg(F.sum(estimate_row_bytes(codes_df)))
            .collect()
        )
        return LabelEncoderModel(
            codes_df,
            {name: sizes.get(name, 0) for name in self.columns},
            self.null_text,
        )


def encode_categories(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Index columns for categorical tree splits. Return the encoded DataFrame and each column's cardinality.

    Training levels, including null, are indexed from 0 by descending frequency. Unseen levels share the index of the
    least frequent level. Trees need one bin per level, so this is unsuitable for ID columns.
    """
    json_exprs = {name: to_json(array(name)) for name in columns}
    code_columns = [f"_{name}_code" for name in columns]
    indexer = StringIndexer(
        inputCols=list(columns), outputCols=code_columns, handleInvalid="keep"
    )
    model = indexer.fit(train_df.withColumns(json_exprs))
    cardinalities = {
        name: max(len(labels), 1) for name, labels in zip(columns, model.labelsArray)
    }
    code_exprs = {
        name: least(code, lit(cardinalities[name] - 1))
        for name, code in zip(columns, code_columns)
    }
    return (
        model.transform(df.withColumns(json_exprs))
        .withColumns(code_exprs)
        .drop(*code_columns),
        cardinalities,
    )


def iter_dummy_pages(
    df: DataFrame, columns: Sequence[str], page_size: int = DUMMIES_PER_PAGE
) -> Iterator[DataFrame]:
    """One-hot encode each column, replacing it with 0/1 ``<column>_<level>`` columns. Null encodes as all zeros.

    Schemas are held in driver memory, so the levels stay in a DataFrame and are collected one page at a time. Each page
    has all other columns and up to ``page_size`` dummy columns. For training, use ``SparseBlock.one_hot`` instead.

    Spark column names are case-insensitive, so levels that differ only in case or punctuation get a numeric suffix.
    """
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    levels_df = strings_df.unpivot([], None, "column", "level").dropna().distinct()
    base_name = regexp_replace(
        concat_ws("_", "column", "level"), r"[^\p{L}\p{N}]+", "_"
    )
    normalized_df = materialize(
        levels_df.withColumns({"stem": base_name, "folded": lower(base_name)})
    )
    ranked_df = with_position(normalized_df, ["column", "level"], ["folded"], "earlier")
    names_df = ranked_df.selectExpr(
        "column", "level", "stem || if(earlier > 0, '__' || (earlier + 1), '') AS name"
    )
    numbered = number_rows(materialize(names_df), ["column", "level"])
    stored_df = stash(numbered.rows)
    for offset in range(0, max(numbered.count, 1), page_size):
        page = sorted(
            stored_df.filter(
                col("position").between(offset, offset + page_size - 1)
            ).collect()
        )
        dummies = {
            row.name: col(row.column).cast("string").eqNullSafe(row.level).cast("int")
            for row in page
        }
        yield df.withColumns(dummies).drop(*columns)


def max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each column by its signed maximum. The result is null if the maximum is 0."""
    maxima = df.agg(*[F.max(name).cast("double") for name in columns]).first()
    return df.withColumns(
        {
            name: try_divide(name, lit(maximum).cast("double"))
            for name, maximum in zip(columns, maxima)
        }
    )


def add_target_bins(
    df: DataFrame, target: str, class_counts: Sequence[int]
) -> DataFrame:
    """Add the dense rank ``target_rank`` and, for each k, a ``class_<k>`` that splits the ranks evenly into k bins.

    Duplicate targets do not affect bin boundaries. With fewer than k distinct targets, all rows fall in the last bin.
    """
    target_ranks = number_rows(materialize(df.select(target).distinct()), [target])
    ranked_df = join_lookup(
        df,
        materialize(target_ranks.rows.withColumnRenamed("position", "target_rank")),
        [target],
    )

    def assign_bin(k: int) -> Column:
        bin_width = target_ranks.count // k
        last_bin = lit(k - 1)
        return (
            least(integer_divide("target_rank", bin_width), last_bin).cast("int")
            if bin_width
            else last_bin
        )

    return ranked_df.withColumns({f"class_{k}": assign_bin(k) for k in class_counts})


def add_balanced_weights(
    df: DataFrame, label: str, condition: Column | None = None
) -> DataFrame:
    """Add a balanced class ``weight``, computed from the rows matching ``condition`` (all rows by default).

    Over those rows, every class has the same total weight and the weights sum to the row count. Any number of classes
    is supported, including null. A class with no matching rows gets a null weight; if no rows match, every weight is 1.
    """
    counts_df = materialize(
        (df if condition is None else df.filter(condition))
        .groupBy(label)
        .agg(count("*").alias("_size"))
    )
    class_count, row_count, size_bytes = counts_df.agg(
        count("*"), F.sum("_size"), F.sum(estimate_row_bytes(counts_df))
    ).first()
    if not class_count:
        return df.withColumn("weight", lit(1.0))
    joined_df = join_lookup(df, counts_df, [label], size_bytes)
    return joined_df.withColumn(
        "weight", row_count / (float(class_count) * col("_size"))
    ).drop("_size")


def add_positive_weights(
    df: DataFrame, label: str, positive_weight: float
) -> DataFrame:
    """Add a ``weight`` column set to ``positive_weight`` for rows with label 1, and to 1 otherwise."""
    return df.withColumn(
        "weight", when(col(label) == 1, float(positive_weight)).otherwise(1.0)
    )


def _valid_or_null(df: DataFrame, name: str) -> Column:
    return (
        finite_or_null(name)
        if df.schema[name].dataType.typeName() in ("float", "double")
        else col(name)
    )


def _level(name: str, null_text: str | None) -> Column:
    return coalesce(col(name).cast("string"), lit(null_text))
