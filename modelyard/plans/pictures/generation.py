"""Train autoencoders that encode images as latent vectors and generate images from them."""

from functools import reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, transform

from modelyard.functions.columns import ColumnLike
from modelyard.functions.pixels import ImageShape
from modelyard.learning import generative
from modelyard.operators.metrics import adversarial_loss, autoencoder_loss
from modelyard.operators.pictures import channels_last, build_contact_sheets, unit_scale
from modelyard.plans.pictures.datasets import (
    DIGITS,
    HOUSE_NUMBERS,
    OBJECTS,
    ImageDataset,
)
from modelyard.runtime import map_concurrently, materialize, small_table
from modelyard.sources.model_store import save_weights
from modelyard.sources.output import OutputStore

DIGIT_CODE, COLOUR_CODE = 2, 32
TRAINING_ROUNDS = 3
MANIFOLD_GRID_SIZE = 15


def encode_digits(images: DataFrame, output: OutputStore) -> DataFrame:
    """Train an autoencoder with a 2D latent space, then encode and reconstruct the validation and test digits.

    Writes ``checkpoints``, the ``losses`` per split and a ``manifold`` image of the decoded latent space.
    """
    usable = DIGITS.usable(images).filter("split IN ('train', 'valid', 'test')")
    digits = usable.select("image_id", "split", unit_scale("pixels").alias("inputs"))
    autoencoder = generative.fit_autoencoder(
        digits.filter("split = 'train'"), "image_id", "inputs", DIGIT_CODE
    )
    save_weights(output.spark, output.path("checkpoints"), autoencoder)
    encoded = digits.withColumn(
        "code", generative.reconstruct("inputs", autoencoder)
    ).select(*digits.columns, "code.*")
    output.table(
        "losses",
        autoencoder_loss(
            encoded, "inputs", "decoded", "code_mean", "code_sigma", ["split"]
        ),
    )
    output.pictures("manifold", _render_manifold(output.spark, autoencoder))
    return encoded.filter("split != 'train'").drop("inputs")


def generate_images(
    images: DataFrame, output: OutputStore, rounds: int = TRAINING_ROUNDS
) -> DataFrame:
    """Fit an autoencoder to each colour image dataset and tune its sampler against a discriminator.

    Returns a ``reconstruction`` and a ``sample`` generated from noise for each test image, as RGB values from
    0 to 255, with the discriminator logits for both. Writes ``checkpoints``, ``losses`` and contact sheets of
    ``reconstructions`` and ``samples`` to one directory per dataset.
    """

    def generate(dataset: ImageDataset) -> DataFrame:
        return _generate_for_dataset(
            images,
            dataset,
            OutputStore(output.spark, output.path(dataset.name)),
            rounds,
        )

    return reduce(
        DataFrame.union,
        map_concurrently(output.spark, generate, [OBJECTS, HOUSE_NUMBERS]),
    )


def run_digit_autoencoder(
    spark: SparkSession, images_table: str, output_dir: str
) -> DataFrame:
    """Train the digit autoencoder on a Parquet table and write the 2D latent vectors to ``codes``."""
    output = OutputStore(spark, output_dir)
    return output.table(
        "codes", encode_digits(spark.read.parquet(images_table), output)
    )


def run_picture_generator(
    spark: SparkSession,
    images_table: str,
    output_dir: str,
    rounds: int = TRAINING_ROUNDS,
) -> DataFrame:
    """Train image generators on the colour images in a Parquet table."""
    return generate_images(
        spark.read.parquet(images_table), OutputStore(spark, output_dir), rounds
    )


def _generate_for_dataset(
    images: DataFrame, dataset: ImageDataset, output: OutputStore, rounds: int
) -> DataFrame:
    usable = dataset.usable(images).filter("split IN ('train', 'test')")
    shape = dataset.shape
    if dataset.planar:
        usable = usable.withColumn("pixels", channels_last("pixels", shape))
    scaled = materialize(
        usable.select(
            "image_id", "image_set", "split", unit_scale("pixels").alias("picture")
        )
    )
    train_images = scaled.filter("split = 'train'")
    metric_log = output.metric_log()
    autoencoder = generative.fit_autoencoder(
        train_images, "image_id", "picture", COLOUR_CODE
    )
    sampler, discriminator = generative.tune_sampler(
        train_images, "image_id", autoencoder, shape, rounds, metric_log
    )
    save_weights(output.spark, output.path("checkpoints"), [*autoencoder, *sampler])

    decoded_cols = {
        "reconstruction": generative.reconstruct("picture", autoencoder)["decoded"],
        "sample": generative.decode(
            generative.sample_latent_code("image_id", sampler), autoencoder
        ),
    }
    generated = materialize(
        scaled.filter("split = 'test'").withColumns(decoded_cols)
    ).select(
        "image_id",
        "image_set",
        *[_to_byte_range(col_name).alias(col_name) for col_name in decoded_cols],
        generative.discriminator_logit("reconstruction", shape, discriminator).alias(
            "real_logit"
        ),
        generative.discriminator_logit("sample", shape, discriminator).alias(
            "sample_logit"
        ),
    )
    generated = materialize(generated)
    output.table("losses", adversarial_loss(generated, "real_logit", "sample_logit"))
    for col_name in decoded_cols:
        output.pictures(
            f"{col_name}s",
            _build_sheets(
                generated.withColumnRenamed(col_name, "pixels"), "image_id", shape, 8
            ),
        )
    return generated


def _render_manifold(
    spark: SparkSession, autoencoder: generative.Autoencoder
) -> DataFrame:
    """Render a contact sheet of digits decoded from a grid of evenly spaced standard normal quantiles."""
    quantiles = [
        NormalDist().inv_cdf(p) for p in np.linspace(0.05, 0.95, MANIFOLD_GRID_SIZE)
    ]
    latent_grid = small_table(
        spark,
        enumerate([x, y] for y in quantiles for x in quantiles),
        "tile int, code array<double>",
    )
    decoded = latent_grid.withColumn(
        "pixels", _to_byte_range(generative.decode("code", autoencoder))
    )
    return _build_sheets(decoded, "tile", DIGITS.shape, MANIFOLD_GRID_SIZE)


def _build_sheets(
    images: DataFrame, order: str, shape: ImageShape, grid_size: int
) -> DataFrame:
    sheets = build_contact_sheets(images, [order], shape, (grid_size, grid_size), pad=1)
    return sheets.withColumn("path", format_string("sheet_%d.png", "sheet_no"))


def _to_byte_range(pixels: ColumnLike) -> Column:
    return transform(pixels, lambda value: (value * 255 + 0.5).cast("int"))
