"""Image augmentation with random rotation, shear, zoom and shift."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, shiftrightunsigned, xxhash64

from smeltery.shipping import ship_library
from smeltery.signs import pixels
from smeltery.signs.images import SEED

# Sampling range of each parameter: angles in degrees, zooms as factors, shifts in pixels.
AUGMENTATION_RANGES = {
    "rotation": (-10.0, 10.0),
    "shear": (-0.1, 0.1),
    "zoom_row": (0.9, 1.1),
    "zoom_col": (0.9, 1.1),
    "shift_row": (-2.8, 2.8),
    "shift_col": (-2.8, 2.8),
}

_DOUBLE_BITS = 53


def with_augmentation_params(images: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a pseudo-random column for each parameter in ``AUGMENTATION_RANGES``.

    Values come from a hash of the image ID, so they are deterministic across task retries.
    """

    def sample_uniform(name: str, low: float, high: float) -> Column:
        id_hash = xxhash64(lit(f"{seed} {name}"), "image_id")
        bits = shiftrightunsigned(id_hash, 64 - _DOUBLE_BITS)
        return low + (high - low) * (bits / 2**_DOUBLE_BITS)

    return images.withColumns(
        {
            name: sample_uniform(name, *bounds)
            for name, bounds in AUGMENTATION_RANGES.items()
        }
    )


def augment(images: DataFrame, seed: int = SEED) -> DataFrame:
    """Augment valid images, scale their pixels to [0, 1] and add the parameters used."""
    ship_library(images.sparkSession)

    @arrow_udf("array<double>")
    def warp_batch(pixel_lists: pa.Array, *draws: pa.Array) -> pa.Array:
        image_batch = pixels.arrow_to_images(pixel_lists)
        return pixels.to_arrow_lists(
            pixels.apply_in_chunks(warp, image_batch, np.column_stack(draws))
        )

    return with_augmentation_params(images, seed).withColumn(
        "pixels", warp_batch("pixels", *AUGMENTATION_RANGES)
    )


def warp(pictures: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Apply an affine transform to each image and scale its pixels to [0, 1].

    ``draws`` holds one row of parameters per image, in ``AUGMENTATION_RANGES`` order.
    """
    rotation, shear, zoom_row, zoom_col, shift_row, shift_col = draws.T[
        :, :, None, None
    ]
    rotation = np.radians(rotation)
    shear = np.radians(shear)
    zoomed_columns = zoom_col * pixels.COLUMN_OFFSETS
    rows = zoom_row * pixels.ROW_OFFSETS - np.sin(shear) * zoomed_columns + shift_row
    columns = np.cos(shear) * zoomed_columns + shift_col
    cos, sin = np.cos(rotation), np.sin(rotation)
    return pixels.resample(
        pictures / pixels.MAX_PIXEL_VALUE,
        rows * cos - columns * sin,
        rows * sin + columns * cos,
    )
