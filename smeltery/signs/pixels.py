"""NumPy operations on image batches, for use inside Spark tasks."""

from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
MAX_PIXEL_VALUE = 255
CENTRE = (IMAGE_SIZE - 1) / 2

# Row and column offsets of each pixel from the image centre.
ROW_OFFSETS, COLUMN_OFFSETS = np.mgrid[:IMAGE_SIZE, :IMAGE_SIZE] - CENTRE

# Small enough for the intermediate arrays to fit in the CPU cache.
_IMAGES_PER_CHUNK = 32

# BT.601 greyscale weights, in the BGR channel order that Spark decodes to.
_GREY_WEIGHTS = (0.114, 0.587, 0.299)


def arrow_to_images(pixel_lists: pa.Array) -> np.ndarray:
    """Convert an Arrow column of complete pixel lists to an (images, rows, columns) array."""
    return (
        pixel_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, IMAGE_SIZE, IMAGE_SIZE)
    )


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert an array to an Arrow column with one flat list per entry along its first axis."""
    list_size = int(np.prod(values.shape[1:]))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * list_size
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply ``func`` to small chunks of images, which also bounds its memory usage."""
    starts = range(0, len(arrays[0]), _IMAGES_PER_CHUNK)
    return np.concatenate(
        [func(*(a[i : i + _IMAGES_PER_CHUNK] for a in arrays)) for i in starts]
    )


def resample(pictures: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Bilinearly sample each image at its own offsets from the centre, clamping to the edges."""
    rows, columns = (
        np.clip(offsets + CENTRE, 0, IMAGE_SIZE - 1) for offsets in (rows, columns)
    )
    top, left = (
        np.minimum(coords.astype(np.intp), IMAGE_SIZE - 2) for coords in (rows, columns)
    )
    dy, dx = rows - top, columns - left
    top_left = (
        np.arange(len(pictures))[:, None, None] * NUM_PIXELS + top * IMAGE_SIZE + left
    )
    upper, lower = (
        pictures.take(start) * (1 - dx) + pictures.take(start + 1) * dx
        for start in (top_left, top_left + IMAGE_SIZE)
    )
    return upper * (1 - dy) + lower * dy


def resize_to_greyscale(
    data: np.ndarray,
    heights: np.ndarray,
    widths: np.ndarray,
    channel_counts: np.ndarray,
    mirrored: bool = False,
) -> np.ndarray:
    """Bilinearly resize images of any size, given as concatenated bytes, to greyscale model inputs."""

    def get_weighted_neighbours(
        lengths: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        max_index = lengths[:, None] - 1
        coords = np.clip(
            (np.arange(IMAGE_SIZE) + 0.5) * lengths[:, None] / IMAGE_SIZE - 0.5,
            0,
            max_index,
        )
        lower = coords.astype(np.intp)
        return [(lower, 1 - coords % 1), (np.minimum(lower + 1, max_index), coords % 1)]

    sizes = heights.astype(np.intp) * widths * channel_counts
    start, width, num_channels = (
        v[:, None, None] for v in (np.cumsum(sizes) - sizes, widths, channel_counts)
    )
    grey = np.zeros((len(sizes), IMAGE_SIZE, IMAGE_SIZE))
    for (rows, wy), (columns, wx) in product(
        get_weighted_neighbours(heights), get_weighted_neighbours(widths)
    ):
        source_columns = widths[:, None] - 1 - columns if mirrored else columns
        offsets = (
            start
            + (rows[:, :, None] * width + source_columns[:, None, :]) * num_channels
        )
        pixel_weights = wy[:, :, None] * wx[:, None, :]
        for channel, channel_weight in enumerate(_GREY_WEIGHTS):
            grey += (
                pixel_weights
                * channel_weight
                * data[offsets + np.minimum(channel, num_channels - 1)]
            )
    return grey


def normalise(pictures: np.ndarray) -> np.ndarray:
    """Centre the hand, downsample to half size and standardise brightness and contrast."""
    reduce_kwargs = {"axis": (1, 2), "keepdims": True}
    scaled = pictures / MAX_PIXEL_VALUE
    # The background fills most of the image, so treat deviation from the median as the hand.
    hand_weights = (scaled - np.median(scaled, **reduce_kwargs)) ** 2 + 1e-12
    hand_weights /= hand_weights.sum(**reduce_kwargs)
    rows, columns = (
        offsets + (hand_weights * offsets).sum(**reduce_kwargs)
        for offsets in (ROW_OFFSETS, COLUMN_OFFSETS)
    )
    half_size = IMAGE_SIZE // 2
    pooled = (
        resample(scaled, rows, columns)
        .reshape(-1, half_size, 2, half_size, 2)
        .mean(axis=(2, 4))
    )
    return (pooled - pooled.mean(**reduce_kwargs)) / (
        pooled.std(**reduce_kwargs) + 1e-6
    )
