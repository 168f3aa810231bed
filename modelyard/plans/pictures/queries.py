"""Image queries over the ``labelled_images`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode
from modelyard.operators.pictures import build_contact_sheets, minmax_scale, pixel_rows
from modelyard.operators.splits import epoch_batches
from modelyard.plans.pictures import classification, datasets, generation
from modelyard.plans.pictures.datasets import DIGITS
from modelyard.runtime import ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def image_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training images to full batches of 32 for three epochs, reshuffling after the first epoch."""
    train_images = (
        _read_images(spark, data_dir)
        .filter("split = 'train'")
        .select("image_id", "label")
    )
    batches = epoch_batches(train_images, "image_id", size=32, epochs=3, seed=0)
    return batches.select("epoch", "batch", "slot", "image_id", "label")


def image_contact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixel rows of 8x8 contact sheets of all digits, min-max scaled over the whole dataset."""
    scaled = minmax_scale(DIGITS.usable(_read_images(spark, data_dir)), "pixels")
    sheets = build_contact_sheets(
        scaled, ["image_id"], DIGITS.shape, pad=1, columns_first=True
    )
    return sheets.select("sheet_no", posexplode(pixel_rows()).alias("y", "pixels"))


def object_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centred object images with one-hot labels."""
    return datasets.prepare_objects(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def number_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels-first house number images with one-hot labels."""
    return datasets.prepare_numbers(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def digit_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, top-3 accuracy, macro F1 and cross-entropy for a nearest-centroid digit classifier."""
    return classification.evaluate_nearest_centroid(_read_images(spark, data_dir))


def digit_softmax_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve of a softmax digit classifier over 20 gradient descent steps."""
    return classification.train_softmax_by_descent(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def digit_dense_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a dense network and classify every digit."""
    return classification.train_dense_network(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def digit_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the validation and test digits."""
    return classification.recognise_digits(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def object_image_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of each object image in the test split."""
    return classification.classify_objects(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def digit_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2D latent vector and reconstruction of each held-out digit."""
    return generation.encode_digits(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def image_generator_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reconstruction and a generated sample for each colour test image."""
    return generation.generate_images(
        _read_images(spark, data_dir), OutputStore.scratch(spark)
    )


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_images")
