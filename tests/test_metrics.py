"""Test image metrics, losses and categorical splits against hand-computed or brute-force results."""

from itertools import product
from math import log

import numpy as np
import pytest

from modelyard.operators import metrics
from modelyard.operators.masks import error_map
from tests.comparison import assert_same_rows

MASK_SCHEMA = "id int, truth array<boolean>, predicted array<boolean>"


def test_mask_metrics_per_image_and_micro_averaged(table):
    rows = [
        (1, [True, True, True, False], [True, False, False, True]),
        (2, [False], [False]),
        (3, [False], [True]),
    ]
    counts_df = metrics.add_confusion_counts(
        table(rows, MASK_SCHEMA), "truth", "predicted"
    ).drop("truth", "predicted")
    expected = [
        (1, 1, 1, 2, 1 / 2, 1 / 3, 2 / 5),
        (2, 0, 0, 0, None, None, None),
        (3, 0, 1, 0, 0.0, None, 0.0),
    ]
    assert_same_rows(metrics.add_mask_metrics(counts_df), expected)
    assert_same_rows(
        metrics.micro_average_mask_metrics(counts_df), [(1, 2, 2, 1 / 3, 1 / 3, 1 / 3)]
    )


def test_error_map_saturates_one_channel_per_outcome(table):
    row = (1, [True, False, True, False], [True, True, False, False], list(range(12)))
    error_map_df = table([row], f"{MASK_SCHEMA}, pixels array<int>").select(
        error_map("pixels", "truth", "predicted")
    )
    assert error_map_df.first()[0] == [0, 255, 2, 255, 4, 5, 6, 7, 255, 9, 10, 11]


def test_autoencoder_loss(table):
    rows = [
        ([1.0, 0.0], [0.5, 0.25], [2.0], [1.0]),
        ([1.0, 1.0], [0.5, 0.5], [0.0], [2.0]),
    ]
    outputs = table(
        rows,
        "x array<double>, decoded array<double>, mu array<double>, sigma array<double>",
    )
    reconstruction_loss = (log(2) + log(4 / 3) + 2 * log(2)) / 2
    kl_divergence = (2 + 1.5 - log(2)) / 2
    expected = (
        2,
        reconstruction_loss,
        (5 / 64 + 1 / 8) / 2,
        kl_divergence,
        reconstruction_loss + kl_divergence,
    )
    assert_same_rows(
        metrics.autoencoder_loss(outputs, "x", "decoded", "mu", "sigma"), [expected]
    )


def test_adversarial_loss_is_stable_for_extreme_logits(table):
    logits = table([(log(3), 0.0), (-1_000.0, -2_000.0)], "real double, fake double")
    expected = (2, (log(4 / 3) + log(2) + 1_000) / 2, (log(2) + 2_000) / 2)
    assert_same_rows(metrics.adversarial_loss(logits, "real", "fake"), [expected])
