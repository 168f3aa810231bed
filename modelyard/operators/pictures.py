"""Operators for image tables: model preprocessing, overlays, contact sheets and pooling."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from modelyard.functions.columns import ColumnLike, as_column, typed_literal
from modelyard.functions.numbers import integer_divide
from modelyard.functions.pixels import ImageShape, resize
from modelyard.functions.tensors import map_tensors
from modelyard.operators.ordering import with_position


def is_valid_image() -> Column:
    """Check that an image row has positive dimensions and a pixel array of matching length. Never null."""
    has_positive_dims = least("height", "width", "channels") > 0
    has_expected_size = array_size("pixels") == col("height").cast("double") * col(
        "width"
    ) * col("channels")
    return coalesce(has_positive_dims & has_expected_size, lit(False))


def filter_by_shape(
    images: DataFrame, shape: ImageShape
) -> tuple[DataFrame, DataFrame]:
    """Return the images matching ``shape``, and the rejected rows with ``value_count`` in place of ``pixels``."""
    rejected = (
        images.filter(~shape.matches())
        .withColumn("value_count", array_size("pixels"))
        .drop("pixels")
    )
    return images.filter(shape.matches()), rejected


def channels_first(pixels: ColumnLike, shape: ImageShape) -> Column:
    """Convert pixels from interleaved (HWC) to planar (CHW) layout."""
    pixels, plane_size = as_column(pixels), shape.height * shape.width
    indices = [
        pos * shape.channels + channel
        for channel in range(shape.channels)
        for pos in range(plane_size)
    ]
    return transform(typed_literal(indices, "array<int>"), lambda index: pixels[index])


def channels_last(planes: ColumnLike, shape: ImageShape) -> Column:
    """Convert pixels from planar (CHW) to interleaved (HWC) layout."""
    planes, plane_size = as_column(planes), shape.height * shape.width
    indices = [
        channel * plane_size + pos
        for pos in range(plane_size)
        for channel in range(shape.channels)
    ]
    return transform(typed_literal(indices, "array<int>"), lambda index: planes[index])


def unit_scale(pixels: ColumnLike) -> Column:
    """Scale pixel values from [0, 255] to [0, 1]."""
    return transform(pixels, lambda value: value / 255)


def preprocess_pixels(
    pixels: ColumnLike,
    shape: ImageShape,
    rows: slice = slice(None),
    columns: slice = slice(None),
    size: tuple[int, int] | None = None,
    channel_order: Sequence[int] | None = None,
    offsets: Sequence[float] | float = 0.0,
    divisor: float = 1.0,
) -> Column:
    """Prepare model input: crop, resize, reorder channels, subtract per-channel offsets and divide, in that order."""

    def preprocess(values: np.ndarray) -> np.ndarray:
        images = values.reshape(-1, *shape)[:, rows, columns]
        if size:
            images = resize(images, *size)
        if channel_order:
            images = images[..., list(channel_order)]
        return (images - np.array(offsets)) / divisor

    return map_tensors(preprocess, "array<double>", pixels)


def elementwise_mean(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the element-wise ``mean`` of equal-length arrays for each group."""
    elements = df.select(*by, posexplode(column).alias("place", "value"))
    means = elements.groupBy(*by, "place").agg(avg("value").alias("mean"))
    return means.groupBy(*by).agg(
        sort_array(collect_list(struct("place", "mean")))["mean"].alias("mean")
    )


def centre_by_train_mean(df: DataFrame, column: str, is_train: Column) -> DataFrame:
    """Subtract the element-wise training mean from all rows. Return ``df`` unchanged if there are no training rows."""
    means = elementwise_mean(df.filter(is_train), column).first().mean
    if not means:
        return df
    return df.withColumn(
        column,
        zip_with(
            column,
            typed_literal(means, "array<double>"),
            lambda value, mean: value - mean,
        ),
    )


def minmax_scale(df: DataFrame, column: str) -> DataFrame:
    """Scale all arrays to [0, 1] using the global minimum and maximum; 0 if the two are equal."""
    low, high = df.agg(
        F.min(array_min(column)).cast("double"), F.max(array_max(column)).cast("double")
    ).first()
    value_range = high - low if high != low else 1.0
    return df.withColumn(
        column, transform(column, lambda value: (value - (low or 0.0)) / value_range)
    )


def blend(
    base: ColumnLike,
    layer: ColumnLike,
    base_weight: int = 1,
    layer_weight: int = 1,
    divisor: int = 1,
) -> Column:
    """Blend two images with an integer weighted sum, rounded down and clipped at 255."""

    def blend_values(base_value: Column, layer_value: Column) -> Column:
        return least(
            integer_divide(
                base_value * base_weight + layer_value * layer_weight, divisor
            ),
            lit(255),
        ).cast("int")

    return zip_with(base, layer, blend_values)


def concat_horizontal(left: ColumnLike, right: ColumnLike, shape: ImageShape) -> Column:
    """Concatenate two images of the same shape side by side; null if either is null."""
    stride = shape.width * shape.channels
    row_starts = sequence(lit(1), lit(shape.size), lit(stride))
    return flatten(
        transform(
            row_starts,
            lambda start: concat(
                F.slice(left, start, stride), F.slice(right, start, stride)
            ),
        )
    )


def pixel_rows() -> Column:
    """Split an image's flat ``pixels`` array into pixel rows, top to bottom."""
    stride = col("width") * col("channels")
    return transform(
        sequence(lit(1), F.size("pixels"), stride),
        lambda start: F.slice("pixels", start, stride),
    )


def build_contact_sheets(
    images: DataFrame,
    order: Sequence[str],
    shape: ImageShape,
    grid: tuple[int, int] = (8, 8),
    pad: int = 0,
    columns_first: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Tile the ``pixels`` of same-shaped images onto numbered contact sheets, returning one image row per sheet.

    ``grid`` is the number of tile rows and columns per sheet. Each image is zero-padded by ``pad`` pixels on the top
    and left, and unused tiles are zero-filled. No aggregation group is larger than one sheet.
    """
    grid_rows, grid_cols = grid
    tile_shape = ImageShape(shape.height + pad, shape.width + pad, shape.channels)

    def arrange_tiles(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        tiles = np.zeros((len(slots), grid_rows * grid_cols, *tile_shape), values.dtype)
        tiles[np.arange(len(slots))[:, None], slots, pad:, pad:] = values.reshape(
            *slots.shape, *shape
        )
        if columns_first:
            return tiles.reshape(-1, grid_cols, grid_rows, *tile_shape).transpose(
                0, 2, 3, 1, 4, 5
            )
        return tiles.reshape(-1, grid_rows, grid_cols, *tile_shape).transpose(
            0, 1, 3, 2, 4, 5
        )

    slot = (col("position") % (grid_rows * grid_cols)).alias("slot")
    sheets = (
        with_position(images.select(*by, *order, "pixels"), order, by)
        .groupBy(
            *by, integer_divide("position", grid_rows * grid_cols).alias("sheet_no")
        )
        .agg(collect_list(struct(slot, "pixels")).alias("tiles"))
    )
    pixels = map_tensors(
        arrange_tiles,
        dict(images.dtypes)["pixels"],
        "tiles.slot",
        flatten("tiles.pixels"),
    )
    sheet_shape = ImageShape(
        grid_rows * tile_shape.height, grid_cols * tile_shape.width, shape.channels
    )
    return sheets.select(
        *by, "sheet_no", *sheet_shape.columns(), pixels.alias("pixels")
    )


def max_pool(images: DataFrame, size: int = 2) -> DataFrame:
    """Max-pool each channel, adding the block maxima as ``pooled`` and their argmax indices as ``offsets``.

    Partial blocks at the bottom and right edges are included. Ties resolve to the smallest offset.
    """

    def pool(
        values: np.ndarray, height: int, width: int, channels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Edge padding fills partial blocks without introducing new candidates for the maximum.
        padding = ((0, -height % size), (0, -width % size), (0, 0))
        indices = np.pad(
            np.arange(values.shape[1]).reshape(height, width, channels),
            padding,
            mode="edge",
        )
        blocks = np.stack(
            [
                indices[dy::size, dx::size].ravel()
                for dy in range(size)
                for dx in range(size)
            ],
            axis=1,
        )
        offsets = blocks[np.arange(len(blocks)), values[:, blocks].argmax(axis=2)]
        return np.take_along_axis(values, offsets, axis=1), offsets

    result = map_tensors(
        pool,
        "struct<pooled: array<int>, offsets: array<int>>",
        "pixels",
        *ImageShape._fields
    )
    return images.withColumn("_result", result).select(*images.columns, "_result.*")


def unpool(pooled: ColumnLike, offsets: ColumnLike, length: ColumnLike) -> Column:
    """Scatter pooled values back to their offsets in a zero-filled array of size ``length``."""

    def scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
        unpooled = np.zeros((len(values), size), values.dtype)
        np.put_along_axis(unpooled, indices, values, axis=1)
        return unpooled

    return map_tensors(scatter, "array<int>", pooled, offsets, length)
