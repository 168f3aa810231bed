"""A linear autoencoder with a Gaussian latent space, and a latent sampler that is tuned against a discriminator.

The autoencoder is probabilistic PCA (Tipping and Bishop, 1999). It minimises reconstruction error plus KL divergence
among linear variational autoencoders, and is computed from the leading principal components. Pixel values range from
0 to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from modelyard.functions.columns import ColumnLike
from modelyard.functions.pixels import ImageShape
from modelyard.functions.tensors import map_tensors, rowwise_product
from modelyard.learning.components import PrincipalComponents
from modelyard.learning.features import FEATURES_COLUMN
from modelyard.runtime import materialize
from modelyard.sources.metric_log import MetricLog

MIN_NOISE_VARIANCE = 1e-6
# Minor components with nearly equal variance reconstruct an image equally well, so they need not be separated.
AXIS_TOLERANCE = 1e-4
# Clip decoded values this far from 0 and 1 to keep their logarithms finite.
CLIP_MARGIN = 1e-3
DISCRIMINATOR_STEPS = 15
DISCRIMINATOR_PENALTY = 0.05


class Autoencoder(NamedTuple):
    """Models an image as ``mean + code @ loadings`` plus Gaussian noise with variance ``noise``."""

    mean: np.ndarray
    loadings: np.ndarray
    noise: np.ndarray


class LatentSampler(NamedTuple):
    """The mean and standard deviation of the Gaussian that latent codes are sampled from."""

    centre: np.ndarray
    spread: np.ndarray


def fit_autoencoder(
    images: DataFrame, id_column: str, column: str, latent_dim: int
) -> Autoencoder:
    pca = PrincipalComponents(
        id_column, column, latent_dim, "scores", AXIS_TOLERANCE
    ).fit(images)
    noise = max(
        (pca.total_variance - pca.variances.sum()) / (len(pca.mean) - latent_dim),
        MIN_NOISE_VARIANCE,
    )
    scales = np.sqrt(np.maximum(pca.variances - noise, 0))
    return Autoencoder(pca.mean, (pca.axes * scales).T, np.array(noise))


def reconstruct(image: ColumnLike, autoencoder: Autoencoder) -> Column:
    """Return a struct of the posterior ``code_mean`` and ``code_sigma``, and the image ``decoded`` from that mean."""
    mean, loadings, noise = autoencoder
    variances = (loadings * loadings).sum(axis=1) + noise

    def reconstruct_batch(values: np.ndarray) -> tuple[np.ndarray, ...]:
        codes = rowwise_product(values - mean, loadings.T) / variances
        return (
            codes,
            np.broadcast_to(np.sqrt(noise / variances), codes.shape),
            _decode(codes, autoencoder),
        )

    return_type = "struct<code_mean: array<double>, code_sigma: array<double>, decoded: array<double>>"
    return map_tensors(reconstruct_batch, return_type, image)


def decode(code: ColumnLike, autoencoder: Autoencoder) -> Column:
    return map_tensors(lambda codes: _decode(codes, autoencoder), "array<double>", code)


def sample_latent_code(seed: ColumnLike, sampler: LatentSampler) -> Column:
    """Sample a latent code deterministically from each row's seed."""

    def sample_batch(seeds: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.random.default_rng(row).normal(*sampler)
                for row in seeds.astype(np.uint64)
            ]
        )

    return map_tensors(sample_batch, "array<double>", array(seed))


def tune_sampler(
    images: DataFrame,
    id_column: str,
    autoencoder: Autoencoder,
    shape: ImageShape,
    rounds: int,
    log: MetricLog,
) -> tuple[LatentSampler, LogisticRegressionModel]:
    """Tune the latent sampler adversarially and return it with the final discriminator.

    Alternates between training a discriminator to separate reconstructions of ``picture`` from generated samples,
    and refitting the sampler to the sampled codes, weighted by their predicted probability of being real.
    """
    real_features = _discriminator_features(
        reconstruct("picture", autoencoder)["decoded"], shape
    )
    real_df = materialize(
        images.select(real_features.alias(FEATURES_COLUMN), lit(1.0).alias("label"))
    )
    sampler = LatentSampler(
        np.zeros(len(autoencoder.loadings)), np.ones(len(autoencoder.loadings))
    )
    estimator = LogisticRegression(
        maxIter=DISCRIMINATOR_STEPS, regParam=DISCRIMINATOR_PENALTY
    )
    for round_number in range(1, rounds + 1):
        codes = images.select(
            sample_latent_code(xxhash64(id_column, lit(round_number)), sampler).alias(
                "code"
            )
        )
        fake_df = materialize(
            codes.withColumn(
                FEATURES_COLUMN,
                _discriminator_features(decode("code", autoencoder), shape),
            )
        )
        discriminator = estimator.fit(
            real_df.union(fake_df.select(FEATURES_COLUMN, lit(0.0)))
        )
        log.append(
            [
                (
                    round_number,
                    "train",
                    "discriminator_loss",
                    discriminator.summary.objectiveHistory[-1],
                )
            ]
        )
        if round_number < rounds:
            real_probability = vector_to_array("probability")[1]
            moments = Summarizer.metrics("mean", "std").summary(
                array_to_vector("code"), real_probability
            )
            sampler = LatentSampler(
                *[
                    vector.toArray()
                    for vector in discriminator.transform(fake_df)
                    .agg(moments)
                    .first()[0]
                ]
            )
    return sampler, discriminator


def discriminator_logit(
    image: ColumnLike, shape: ImageShape, discriminator: LogisticRegressionModel
) -> Column:
    """Return the discriminator's logit that a decoded image is a reconstruction of a real one."""
    weights = discriminator.coefficients.toArray()
    bias = discriminator.intercept
    return map_tensors(
        lambda values: (_channel_statistics(values, shape) * weights).sum(axis=1)
        + bias,
        "double",
        image,
    )


def _decode(codes: np.ndarray, autoencoder: Autoencoder) -> np.ndarray:
    return (autoencoder.mean + rowwise_product(codes, autoencoder.loadings)).clip(
        CLIP_MARGIN, 1 - CLIP_MARGIN
    )


def _discriminator_features(image: ColumnLike, shape: ImageShape) -> Column:
    return array_to_vector(
        map_tensors(
            lambda values: _channel_statistics(values, shape), "array<double>", image
        )
    )


def _channel_statistics(values: np.ndarray, shape: ImageShape) -> np.ndarray:
    """Return the per-channel mean, std and max of the pixels and their absolute vertical and horizontal gradients."""
    images = values.reshape(-1, *shape)
    planes = (images, np.abs(np.diff(images, axis=1)), np.abs(np.diff(images, axis=2)))
    return np.hstack(
        [
            statistic(plane, axis=(1, 2))
            for plane in planes
            for statistic in (np.mean, np.std, np.max)
        ]
    )
