"""Digit and object classification. Models are fitted only on labels from the training split."""

from collections.abc import Sequence

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, lit

from modelyard.functions.arrays import argmax, pack_array
from modelyard.learning.blocks import Blocks
from modelyard.learning.classifiers import (
    edge_histograms,
    fit_dense_network,
    fit_softmax,
    nearest_centroid_scores,
    softmax_gradient_descent,
)
from modelyard.learning.features import FEATURES_COLUMN
from modelyard.learning.trees import with_class_label
from modelyard.operators.joins import attach_columns
from modelyard.operators.metrics import accuracy, macro_f1, classification_metrics
from modelyard.operators.ordering import with_position
from modelyard.operators.pictures import unit_scale
from modelyard.plans.pictures.datasets import (
    CLASSES,
    DIGITS,
    OBJECTS,
    mean_centre_objects,
)
from modelyard.runtime import materialize, small_table
from modelyard.sources.delimited import read_train_test
from modelyard.sources.metric_log import best_steps
from modelyard.sources.model_store import load_model, save_weights
from modelyard.sources.output import OutputStore

PIXEL_COLUMNS = [f"pixel{i}" for i in range(DIGITS.shape.size)]
LEARNING_CURVE_SCHEMA = (
    "step int, split string, loss double, accuracy double, is_best boolean"
)


def recognise_digits(images: DataFrame, output: OutputStore) -> DataFrame:
    """Return class ``probabilities`` and a ``prediction`` for every validation and test digit.

    Writes invalid images to ``rejected``, and the test ``predictions`` keyed by row number within the split.
    """
    DIGITS.report_wrong_lengths(images, output)
    digits = DIGITS.usable(images)
    scored = _fit_and_predict(
        digits, edge_histograms(unit_scale("pixels"), DIGITS.shape), output
    )
    held_out = scored.filter("split IN ('valid', 'test')").select(
        "image_id", "split", "probabilities", "prediction"
    )
    numbered = with_position(held_out, ["image_id"], ["split"]).withColumn(
        "image_no", col("position") + 1
    )
    scores = output.table(
        "scores",
        numbered.select("image_id", "split", "image_no", "probabilities", "prediction"),
    )
    output.csv(
        "predictions",
        scores.filter("split = 'test'").select(
            "image_no", col("prediction").alias("label")
        ),
    )
    return scores


def classify_objects(images: DataFrame, output: OutputStore) -> DataFrame:
    """Predict the class of every object image in the test split and write the test ``accuracy``."""
    scored = _fit_and_predict(
        mean_centre_objects(images), edge_histograms("centred", OBJECTS.shape), output
    )
    scores = output.table(
        "scores",
        scored.filter("split = 'test'").select("image_id", "label", "prediction"),
    )
    output.report(
        "accuracy", **accuracy(scores, "label", "prediction").first().asDict()
    )
    return scores


def train_dense_network(
    images: DataFrame,
    output: OutputStore,
    hidden: Sequence[int] = (128, 32),
    steps: int = 50,
    checkpoint_every: int = 25,
) -> DataFrame:
    """Train a fully connected network on the digits, reload its last checkpoint and score every digit with it.

    Writes ``checkpoints``, the per-step loss in ``metrics`` and the ``accuracy`` per split.
    """
    digits = (
        DIGITS.usable(images)
        .withColumn(FEATURES_COLUMN, array_to_vector(unit_scale("pixels")))
        .drop("pixels")
    )
    features_df = materialize(digits)
    checkpoint_dir = output.path("checkpoints")
    layers = [DIGITS.shape.size, *hidden, CLASSES]
    fit_dense_network(
        features_df.filter(_is_training()),
        layers,
        steps,
        checkpoint_every,
        output.metric_log(),
        checkpoint_dir,
    )

    model = load_model(
        output.spark, checkpoint_dir, MultilayerPerceptronClassificationModel
    )
    predictions = model.transform(features_df).select(
        "image_id", "split", "label", col("prediction").cast("int")
    )
    scores = output.table(
        "scores", predictions.withColumn("correct", col("label") == col("prediction"))
    )
    output.table("accuracy", accuracy(scores, "label", "prediction", ["split"]))
    return scores


def train_softmax_by_descent(
    images: DataFrame, output: OutputStore, steps: int = 20, rate: float = 0.5
) -> DataFrame:
    """Train a softmax digit classifier with gradient descent and return the loss and accuracy after each step.

    Logs both to ``metrics``, and saves the weights of the step with the lowest validation loss as ``best``.
    """
    digits = _labelled_digits(images).withColumn("is_training", col("split") == "train")
    examples = Blocks(digits, ["is_training", "pixels", "label"], "image_id")
    metric_log = output.metric_log()
    history, weights_by_step = [], []
    for step, (weights, split_metrics) in enumerate(
        softmax_gradient_descent(examples, DIGITS.shape.size, CLASSES, steps, rate, 255)
    ):
        history += [(step, split, *metrics) for split, metrics in split_metrics.items()]
        metric_log.append(
            (step, split, name, value)
            for split in split_metrics
            for name, value in zip(("loss", "accuracy"), split_metrics[split])
        )
        weights_by_step.append(weights)
    best_row = best_steps(
        metric_log.read().filter(col("run") == metric_log.run), "loss", "min"
    ).first()
    best_step = best_row.step if best_row else None
    if best_row:
        save_weights(output.spark, output.path("best"), weights_by_step[best_step])
    return small_table(
        output.spark,
        [(*entry, entry[0] == best_step) for entry in history],
        LEARNING_CURVE_SCHEMA,
    )


def evaluate_nearest_centroid(images: DataFrame) -> DataFrame:
    """Compute per-split metrics for a nearest-centroid digit classifier fitted on the training split."""
    digits = _labelled_digits(images).withColumn("inputs", unit_scale("pixels"))
    scores = nearest_centroid_scores(
        digits.filter("split = 'train'"), "inputs", "label", CLASSES, DIGITS.shape.size
    )
    scored = materialize(digits.select("split", "label", scores.alias("scores")))
    metrics = classification_metrics(scored, "label", "scores", k=3, by=["split"])
    f1 = macro_f1(
        scored.withColumn("prediction", argmax("scores")),
        "label",
        "prediction",
        ["split"],
    )
    return attach_columns(metrics, f1, "split").select(
        "split",
        col("row_count").alias("image_count"),
        "accuracy",
        col("top_k_accuracy").alias("top3_accuracy"),
        "macro_f1",
        "cross_entropy",
    )


def run_digit_recognition(
    spark: SparkSession, train_csv: str, test_csv: str, output_dir: str
) -> DataFrame:
    """Classify digits from CSV files with columns pixel0 to pixel783. The training file also has a label column."""
    schema = ", ".join(
        ["row_no bigint", "label int", *[f"{name} smallint" for name in PIXEL_COLUMNS]]
    )
    images = read_train_test(spark, train_csv, test_csv, schema, lenient=True).select(
        col("row_no").alias("image_id"),
        lit(DIGITS.name).alias("image_set"),
        "split",
        "label",
        array_compact(pack_array(PIXEL_COLUMNS, "smallint")).alias("pixels"),
    )
    return recognise_digits(materialize(images), OutputStore(spark, output_dir))


def run_dense_network(
    spark: SparkSession,
    images_table: str,
    log_dir: str,
    hidden1: int = 128,
    hidden2: int = 32,
    steps: int = 50,
) -> DataFrame:
    """Train and evaluate a dense network on the digit images in a Parquet table."""
    return train_dense_network(
        spark.read.parquet(images_table),
        OutputStore(spark, log_dir),
        (hidden1, hidden2),
        steps,
    )


def run_softmax_descent(
    spark: SparkSession,
    images_table: str,
    log_dir: str,
    steps: int = 20,
    rate: float = 0.5,
) -> DataFrame:
    """Train a softmax classifier with gradient descent on the digit images in a Parquet table."""
    return train_softmax_by_descent(
        spark.read.parquet(images_table), OutputStore(spark, log_dir), steps, rate
    )


def run_object_classifier(
    spark: SparkSession, images_table: str, output_dir: str
) -> DataFrame:
    """Train a ten-class object classifier on a Parquet table and evaluate its test accuracy."""
    return classify_objects(
        spark.read.parquet(images_table), OutputStore(spark, output_dir)
    )


def _is_training() -> Column:
    return (col("split") == "train") & col("label").between(0, CLASSES - 1)


def _labelled_digits(images: DataFrame) -> DataFrame:
    return DIGITS.usable(images).filter(
        col("split").isin("train", "valid") & col("label").between(0, CLASSES - 1)
    )


def _fit_and_predict(
    images: DataFrame, features: Column, output: OutputStore
) -> DataFrame:
    """Fit a softmax model on the training ``features``, and add ``probabilities`` and ``prediction`` to all rows."""
    features_df = materialize(
        images.select(
            "image_id",
            "split",
            "label",
            array_to_vector(features).alias(FEATURES_COLUMN),
        )
    )
    model = fit_softmax(
        with_class_label(features_df.filter(_is_training()), "label", CLASSES),
        output.metric_log(),
    )
    scored = model.transform(features_df).withColumn(
        "probabilities", vector_to_array("probability")
    )
    return scored.withColumn("prediction", argmax("probabilities"))
