"""Segmentation masks: conversion between colours and class IDs, thresholding and error maps. All images are RGB."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, lit, sequence, size, transform

from modelyard.functions.arrays import argmax
from modelyard.functions.columns import ColumnLike, as_column, typed_literal
from modelyard.functions.tensors import map_tensors

Colour = tuple[int, int, int]
UNKNOWN = -1


def mask_to_classes(
    pixels: ColumnLike, palette: Mapping[Colour, int], default: int = UNKNOWN
) -> Column:
    """Map each pixel to a class ID. Colours with no exact match in the palette map to ``default``."""
    colours = sorted(palette)
    channel_multipliers = np.array([1 << 16, 1 << 8, 1])
    codes = np.array(colours) @ channel_multipliers
    class_ids = np.array([palette[colour] for colour in colours])

    def look_up_classes(batch: np.ndarray) -> np.ndarray:
        packed = batch.reshape(len(batch), -1, 3) @ channel_multipliers
        indices = np.searchsorted(codes, packed).clip(max=len(codes) - 1)
        return np.where(codes[indices] == packed, class_ids[indices], default)

    return map_tensors(look_up_classes, "array<int>", pixels)


def argmax_classes(scores: ColumnLike, class_count: int) -> Column:
    """Return each pixel's top class, given ``class_count`` scores per pixel. Ties resolve to the lowest class ID."""
    starts = sequence(lit(1), size(scores), lit(class_count))
    return transform(starts, lambda start: argmax(F.slice(scores, start, class_count)))


def classes_to_colours(class_ids: ColumnLike, colours: Sequence[Colour]) -> Column:
    """Render an image in which each pixel has the colour of its class."""
    palette = typed_literal(list(colours), "array<array<int>>")
    return flatten(transform(class_ids, lambda class_id: palette[class_id]))


def threshold_mask(pixels: ColumnLike, thresholds: Colour) -> Column:
    """Return a boolean mask of the pixels whose RGB channels are all at or above their thresholds."""
    pixels = as_column(pixels)

    def meets_thresholds(offset: Column) -> Column:
        condition = lit(True)
        for channel, threshold in enumerate(thresholds):
            if threshold > 0:
                condition &= pixels[offset + channel] >= threshold
        return condition

    return transform(sequence(lit(0), size(pixels) - 3, lit(3)), meets_thresholds)


def error_map(
    pixels: ColumnLike, ground_truth: ColumnLike, prediction: ColumnLike
) -> Column:
    """Saturate the image's green channel on true positives, red on false positives and blue on false negatives."""

    def draw_overlay(
        batch: np.ndarray, y_true: np.ndarray, y_pred: np.ndarray
    ) -> np.ndarray:
        channel_mask = np.stack(
            [y_pred & ~y_true, y_pred & y_true, ~y_pred & y_true], axis=-1
        )
        return np.where(channel_mask.reshape(batch.shape), 255, batch)

    return map_tensors(draw_overlay, "array<int>", pixels, ground_truth, prediction)
