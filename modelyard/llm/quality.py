"""Score document quality with ordinal regression on hashed text features, and filter by the predicted probability."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from modelyard.llm.batches import (
    map_column,
    cache_per_worker,
    sanitise_text,
    with_struct_fields,
)
from modelyard.llm.ordinal import OrdinalModel
from modelyard.llm.text_features import (
    FEATURES_TYPE,
    NUM_STYLE_FEATURES,
    NUM_FEATURES,
    CsrMatrix,
    extract_text_features,
)

CLEAN, LIKELY = 2, 0.75
# Smoothing pseudo-count per word, spread evenly over the grades. Also used as the minimum document frequency.
PRIOR_TEXTS = 3
MIN_RELEVANCE = 0.02
ASSESSMENT_TYPE = "struct<expected_grade:double,tail_probability:double,kept:boolean>"


def grades_from_flags(labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Derive ``grade`` from 0/1 flags: one point for ``quality`` and one for not ``toxic``, so 2 is ``CLEAN``."""
    return labels.select(id_column, (col("quality") + 1 - col("toxic")).alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    penalty: float = 0.03,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model to the ``grade`` labels in ``ratings``, which may use any ordered numeric scale.

    Training uses the full texts of at most ``max_examples`` rated ids, sampled by hash. This bounds both the broadcast
    size and the feature rows held in memory. Ratings without a grade or a text are dropped. Duplicate ids resolve to
    the lowest rating and the first text in sort order.
    """
    rated = (
        ratings.select(id_column, col("grade").cast("double"))
        .toDF("id", "grade")
        .dropna()
    )
    min_grades = rated.groupBy("id").agg(F.min("grade").alias("grade"))
    sampled_ratings = min_grades.orderBy(xxhash64(lit(seed), "id"), "id").limit(
        max_examples
    )
    texts = (
        documents.select(id_column, text)
        .toDF("id", "text")
        .dropna()
        .join(broadcast(sampled_ratings), "id")
    )
    examples = texts.groupBy("id", "grade").agg(F.min("text").alias("text"))
    featurised = examples.select(
        "id",
        "grade",
        map_column(_extract_features, FEATURES_TYPE, sanitise_text("text")).alias(
            "features"
        ),
    )
    sample = featurised.toArrow().sort_by("id")
    features = CsrMatrix.from_arrow(sample["features"].combine_chunks())
    grades = sample["grade"].to_numpy()
    return OrdinalModel.fit(
        features, grades, _feature_relevance(features, grades) / penalty**0.5
    )


def grade_documents(
    df: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = LIKELY,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of at least ``min_grade``, and the resulting ``kept`` flag.

    Texts are scored in full, without a shuffle. Null or blank texts get the lowest grade and are not kept. A model
    fitted on no ratings returns null scores and keeps all non-blank texts. All rows are preserved, including
    duplicates, and empty input gives an empty result. Existing columns with these three names are replaced.
    """
    return with_struct_fields(
        df, _score_quality(df.sparkSession, model, min_grade, min_probability, text)
    )


def select_documents(
    df: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = LIKELY,
    text: str = "text",
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` flags as ``kept``, leaving the columns unchanged."""
    return df.where(
        _score_quality(df.sparkSession, model, min_grade, min_probability, text)["kept"]
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    return extract_text_features(texts).to_arrow()


def _feature_relevance(features: CsrMatrix, grades: np.ndarray) -> np.ndarray:
    """Compute each weight's prior scale. Words use the log ratio of their document frequency above and below a grade.

    This scaling, following Wang and Manning (2012), lets a few discriminative words outweigh thousands of noisy ones.
    """
    presence = replace(features, values=np.ones_like(features.values))
    relevance = np.zeros(NUM_FEATURES)
    for grade in np.unique(grades)[1:]:
        pos_rate = np.mean(grades >= grade)
        pos_counts, neg_counts = (
            presence.column_sums(mask, NUM_FEATURES)
            for mask in (grades >= grade, grades < grade)
        )
        log_ratio = np.log(
            (pos_counts / pos_rate + PRIOR_TEXTS)
            / (neg_counts / (1 - pos_rate) + PRIOR_TEXTS)
        )
        relevance = np.maximum(
            relevance,
            4
            * pos_rate
            * (1 - pos_rate)
            * log_ratio**2
            * (pos_counts + neg_counts >= PRIOR_TEXTS),
        )
    relevance[:NUM_STYLE_FEATURES] = 1
    return np.where(relevance >= MIN_RELEVANCE, relevance, 0)


def _score_quality(
    spark: SparkSession,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float,
    text: str,
) -> Column:
    get_model = cache_per_worker(spark, lambda: model)
    grades = model.grades

    def score_batch(texts: pa.Array) -> pa.Array:
        is_blank = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() == 0
        expected_grade = tail_prob = np.full(len(texts), np.nan)
        if len(grades):
            probabilities = get_model().chances(extract_text_features(texts))
            expected_grade = np.where(
                is_blank, grades[0], probabilities @ np.diff(grades, prepend=0)
            )
            tail_prob = np.where(
                is_blank,
                0.0,
                probabilities[:, grades >= min_grade].max(axis=1, initial=0),
            )
        keep_mask = ~is_blank & ~(tail_prob < min_probability)
        columns = [
            pa.array(values, from_pandas=True)
            for values in (expected_grade, tail_prob, keep_mask)
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability", "kept"]
        )

    return map_column(score_batch, ASSESSMENT_TYPE, sanitise_text(text))
