"""Semantic segmentation with a per-pixel decision tree over colour, neighbourhood and position features."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from modelyard.functions.arrays import array_mean
from modelyard.functions.pixels import ImageShape
from modelyard.learning.features import FEATURES_COLUMN, choose_partition_count
from modelyard.learning.trees import with_class_label
from modelyard.operators.joins import attach_columns
from modelyard.runtime import materialize
from modelyard.sources.metric_log import MetricLog
from modelyard.sources.model_store import load_model, save_model

DEPTH, MIN_LEAF_PIXELS = 12, 5
# A leaf assigns zero probability to unseen classes, so this floor keeps the loss finite.
MIN_PROBABILITY = 1e-6


def train_segmenter(
    images: DataFrame,
    shape: ImageShape,
    num_classes: int,
    log: MetricLog,
    checkpoint_dir: str,
    depth: int = DEPTH,
) -> None:
    """Train and save a tree from images with ``path``, ``is_training``, ``pixels`` and ground-truth ``classes``.

    Logs the mean per-pixel cross-entropy for the training and validation splits.
    """
    examples = images.select("path", "is_training", "pixels", "classes")
    partitioned_df = examples.repartition(
        choose_partition_count(examples.count() * shape.size), "path"
    ).sortWithinPartitions("path")
    pixels_df = _explode_pixels(partitioned_df, shape).select(
        "is_training", FEATURES_COLUMN, get("classes", "place").alias("class")
    )
    labelled_df = with_class_label(pixels_df, "class", num_classes)
    estimator = DecisionTreeClassifier(
        maxDepth=depth, minInstancesPerNode=MIN_LEAF_PIXELS, impurity="entropy", seed=0
    )
    tree = estimator.fit(labelled_df.filter("is_training"))
    save_model(log.spark, checkpoint_dir, tree)

    true_class_prob = greatest(
        get(vector_to_array("probability"), "class"), lit(MIN_PROBABILITY)
    )
    losses = (
        tree.transform(labelled_df)
        .groupBy("is_training")
        .agg(avg(-F.log(true_class_prob)))
        .collect()
    )
    log.append(
        (1, "train" if is_training else "valid", "loss", loss)
        for is_training, loss in losses
    )


def segment(images: DataFrame, shape: ImageShape, checkpoint_dir: str) -> DataFrame:
    """Add predicted per-pixel ``classes`` to images with ``path`` and ``pixels``, using the latest saved tree."""
    tree = load_model(
        images.sparkSession, checkpoint_dir, DecisionTreeClassificationModel
    )
    predictions_df = tree.transform(
        _explode_pixels(images.select("path", "pixels"), shape)
    )
    sorted_predictions = sort_array(
        collect_list(struct("place", col("prediction").cast("int").alias("class")))
    )
    masks_df = predictions_df.groupBy("path").agg(
        sorted_predictions["class"].alias("classes")
    )
    return attach_columns(images.drop("classes"), masks_df, "path")


def _explode_pixels(images: DataFrame, shape: ImageShape) -> DataFrame:
    """Explode images into one feature row per pixel, indexed by ``place``.

    The images are materialized first; the much larger exploded result is computed on the fly.
    """
    lighting_df = materialize(
        images.withColumn("lighting", 3 * array_mean("pixels") + 1)
    )
    pixel_index = col("place")
    last_index = shape.height * shape.width - 1

    def get_rgb(index: Column) -> list[Column]:
        return [
            get("pixels", 3 * index + channel).cast("double") for channel in range(3)
        ]

    rgb = get_rgb(pixel_index)
    x = pixel_index % shape.width
    neighbours = [
        least(greatest(pixel_index + offset, lit(0)), lit(last_index))
        for offset in (-shape.width, shape.width, 1)
    ]
    features = [
        *rgb,
        *[(channel + 1) / (sum(rgb) + 3) for channel in rgb],
        sum(rgb) / col("lighting"),
        *[sum(rgb) - sum(get_rgb(neighbour)) for neighbour in neighbours],
        (pixel_index - x) / shape.width,
        F.abs(x - (shape.width - 1) / 2),
    ]
    pixels_df = lighting_df.withColumn(
        "place", explode(sequence(lit(0), lit(last_index)))
    )
    return pixels_df.withColumn(FEATURES_COLUMN, array_to_vector(array(*features)))
