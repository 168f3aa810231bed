"""Image shapes and NumPy image filters shared by several operators.

Pixel arrays are row-major with channels last: offset ``(y * width + x) * channels + c``. The filters take
batches of images, with the batch dimension first.
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, lit, struct, when

# RGB weights for greyscale conversion, in thousandths.
GREY_WEIGHTS = (299, 587, 114)


class ImageShape(NamedTuple):
    height: int
    width: int
    channels: int = 3

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a shape such as ``480x640``, height first."""
        return cls(*map(int, text.split("x")))

    @property
    def size(self) -> int:
        return self.height * self.width * self.channels

    def matches(self) -> Column:
        """Check that an image row has this shape and a pixel array of matching length. Never returns null."""
        actual_shape = struct("height", "width", "channels", array_size("pixels"))
        return actual_shape == struct(*map(lit, [*self, self.size]))

    def pixels(self) -> Column:
        """Return an image row's ``pixels`` if it has this shape, otherwise null."""
        return when(self.matches(), col("pixels"))

    def columns(self) -> list[Column]:
        """Return this shape as literal ``height``, ``width`` and ``channels`` columns."""
        return [lit(size).alias(name) for name, size in self._asdict().items()]


def to_greyscale(images: np.ndarray) -> np.ndarray:
    """Convert RGB images to integer greyscale values, rounding half up."""
    return (images.astype(np.int32) @ np.array(GREY_WEIGHTS, np.int32) + 500) // 1000


def correlate(
    planes: np.ndarray, kernel_y: tuple[int, ...], kernel_x: tuple[int, ...]
) -> np.ndarray:
    """Cross-correlate each plane with a separable kernel, using edge padding."""
    _, height, width = planes.shape
    padded = np.pad(
        planes,
        ((0, 0), (len(kernel_y) // 2,) * 2, (len(kernel_x) // 2,) * 2),
        mode="edge",
    )
    filtered_y = sum(
        weight * padded[:, shift : shift + height]
        for shift, weight in enumerate(kernel_y)
    )
    return sum(
        weight * filtered_y[:, :, shift : shift + width]
        for shift, weight in enumerate(kernel_x)
    )


def box_sum(planes: np.ndarray, size: int) -> np.ndarray:
    """Sum over a square window around each pixel, clipped to the image bounds."""
    for axis in (1, 2):
        indices = np.arange(planes.shape[axis])
        prefix_sums = np.cumulative_sum(
            planes, axis=axis, dtype=float, include_initial=True
        )
        starts = (indices - size // 2).clip(min=0)
        ends = (indices + size // 2 + 1).clip(max=len(indices))
        planes = prefix_sums.take(ends, axis) - prefix_sums.take(starts, axis)
    return planes


def resize(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize images by bilinear interpolation between pixel centres, without anti-aliasing or rounding."""
    for axis, size in ((1, height), (2, width)):
        last = images.shape[axis] - 1
        coords = np.clip((np.arange(size) + 0.5) * (last + 1) / size - 0.5, 0, last)
        lower = coords.astype(int)
        weight = (coords - lower).reshape(-1, *[1] * (images.ndim - axis - 1))
        images = (
            images.take(lower, axis) * (1 - weight)
            + images.take(np.minimum(lower + 1, last), axis) * weight
        )
    return images
