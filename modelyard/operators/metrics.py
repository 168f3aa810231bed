"""Evaluation metrics. Pass grouping columns as ``by`` to evaluate per split, fold, model or image."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    log,
    log1p,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from modelyard.functions.arrays import argmax, array_mean, array_sum, log_sum_exp
from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.numbers import softplus
from modelyard.operators.ordering import OrderedGroups
from modelyard.runtime import materialize


def regression_metrics(
    df: DataFrame, label: str, prediction: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``rmsle`` (the RMSE after ``ln(1 + x)``) and ``mae``."""
    error = as_column(prediction) - col(label)
    log_error = log1p(prediction) - log1p(label)
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        sqrt(avg(error * error)).alias("rmse"),
        sqrt(avg(log_error * log_error)).alias("rmsle"),
        avg(F.abs(error)).alias("mae"),
    )


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``examples``, ``correct`` and ``accuracy`` over rows with a non-null label."""
    is_correct = (col(label) == col(prediction)).cast("int")
    grouped = df.filter(col(label).isNotNull()).groupBy(*by)
    return grouped.agg(
        count("*").alias("examples"),
        F.sum(is_correct).alias("correct"),
        avg(is_correct).alias("accuracy"),
    )


def classification_metrics(
    df: DataFrame, label: str, logits: str, k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``top_k_accuracy`` and mean softmax ``cross_entropy`` from logits.

    Labels are zero-based. A label is in the top ``k`` if fewer than ``k`` classes score strictly above it.
    """
    label_logit = get(logits, label)
    label_rank = size(F.filter(logits, lambda logit: logit > label_logit))
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg((argmax(logits) == col(label)).cast("int")).alias("accuracy"),
        avg((label_rank < k).cast("int")).alias("top_k_accuracy"),
        avg(log_sum_exp(logits) - label_logit).alias("cross_entropy"),
    )


def macro_f1(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``macro_f1``, the unweighted mean F1 over all classes present in the labels or predictions."""
    confusion_df = df.groupBy(*by, label, prediction).count()
    exploded_df = confusion_df.withColumn("_class", explode(array(label, prediction)))
    # A correct prediction counts twice for its class and an error once for each class, giving 2TP / (2TP + FP + FN).
    f1 = F.sum(when(col(label) == col(prediction), col("count")).otherwise(0)) / F.sum(
        "count"
    )
    # Decimal sums are order-independent, so identical predictions get exactly the same score.
    mean_f1 = avg(col("f1").cast("decimal(22, 20)")).cast("double").alias("macro_f1")
    return (
        exploded_df.groupBy(*by, "_class").agg(f1.alias("f1")).groupBy(*by).agg(mean_f1)
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` for 0/1 labels.

    Pairs with tied scores count as 0.5. The AUC is null if only one class is present.
    """
    counts_df = df.groupBy(*by, score).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    ranked_df = (
        OrderedGroups.of(materialize(counts_df), [score], by)
        .sum_before("below", "negatives")
        .rows()
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return ranked_df.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def add_confusion_counts(
    df: DataFrame, ground_truth: str, prediction: str
) -> DataFrame:
    """Add ``tp``, ``fp`` and ``fn`` pixel counts from two boolean masks, with true as the positive class."""

    def count_true(mask: ColumnLike) -> Column:
        return size(array_remove(mask, False))

    tp_df = df.withColumn(
        "tp",
        count_true(
            zip_with(ground_truth, prediction, lambda y_true, y_pred: y_true & y_pred)
        ),
    )
    return tp_df.withColumns(
        {
            "fp": count_true(prediction) - col("tp"),
            "fn": count_true(ground_truth) - col("tp"),
        }
    )


def add_mask_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` from ``tp``, ``fp`` and ``fn``. Division by zero gives null."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts_df.withColumns(
        {
            "precision": try_divide(tp, tp + fp),
            "recall": try_divide(tp, tp + fn),
            "f1": try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def micro_average_mask_metrics(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute micro-averaged metrics by applying ``add_mask_metrics`` to pixel counts summed across images."""
    return add_mask_metrics(
        counts_df.groupBy(*by).agg(
            *[F.sum(name).alias(name) for name in ("tp", "fp", "fn")]
        )
    )


def autoencoder_loss(
    df: DataFrame, x: str, decoded: str, mu: str, sigma: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean losses of a variational autoencoder whose outputs lie strictly between 0 and 1.

    ``reconstruction`` is the summed binary cross-entropy and ``half_mse`` is half the mean squared error.
    ``divergence`` is the summed KL divergence of the latent distribution from a standard normal, and ``total`` is
    ``reconstruction + divergence``.
    """
    bce = zip_with(
        x,
        decoded,
        lambda y_true, y_pred: -y_true * log(y_pred) - (1 - y_true) * log(1 - y_pred),
    )
    squared_errors = zip_with(
        x, decoded, lambda y_true, y_pred: (y_true - y_pred) * (y_true - y_pred)
    )
    kl_divergence = zip_with(
        mu, sigma, lambda m, s: (m * m + s * s - log(s * s) - 1) / 2
    )
    losses_df = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg(array_sum(bce)).alias("reconstruction"),
        avg(array_mean(squared_errors) / 2).alias("half_mse"),
        avg(array_sum(kl_divergence)).alias("divergence"),
    )
    return losses_df.withColumn("total", col("reconstruction") + col("divergence"))


def adversarial_loss(
    df: DataFrame, real_logit: str, fake_logit: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``discriminator_loss`` and ``generator_loss`` from the logits for real and generated examples."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg(softplus(-col(real_logit)) + softplus(fake_logit)).alias(
            "discriminator_loss"
        ),
        avg(softplus(-col(fake_logit))).alias("generator_loss"),
    )
