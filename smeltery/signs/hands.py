"""Detect and crop the hand in colour camera frames using skin-colour segmentation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull
from pyspark.sql.pandas.types import from_arrow_type

from smeltery.shipping import prepare_python_tasks
from smeltery.signs import pixels

# HSV skin thresholds: hue in degrees, saturation and value from 0 to 255.
MOST_HUE = 40
LEAST_SATURATION = 20
LEAST_VALUE = 70
# Minimum hand area and bounding box padding, in pixels.
LEAST_AREA, MARGIN = 3000, 40

# Morphology kernels, given as the half-width of each row.
_DISC, _SQUARE = (0, 2, 2, 2, 0), (2, 2, 2, 2, 2)

_BBOX_FIELDS = ("x_min", "y_min", "x_max", "y_max")
_HAND_TYPE = pa.struct(
    [*((name, pa.int32()) for name in _BBOX_FIELDS), ("pixels", pa.list_(pa.float64()))]
)


def detect_hands(frames: DataFrame) -> DataFrame:
    """Replace each decoded ``image`` with ``hand_found``, the hand's bounding box and ``pixels``.

    The frame is mirrored to match the user's view, and the hand is the skin region with the largest
    contour area. The pixels are a greyscale crop, resized to the model input and scaled to [0, 1].
    Null frames and frames without a hand are kept with a null box. No shuffle is needed.
    """
    prepare_python_tasks(frames.sparkSession)

    @arrow_udf(from_arrow_type(_HAND_TYPE))
    def crop_hands(images: pa.Array) -> pa.Array:
        return pa.array(
            [_crop_hand(image) if image.is_valid else None for image in images],
            _HAND_TYPE,
        )

    return frames.withColumn("hand", crop_hands("image")).select(
        *frames.drop("image").columns, isnotnull("hand").alias("hand_found"), "hand.*"
    )


def _crop_hand(image: pa.StructScalar) -> tuple | None:
    height = image["height"].as_py()
    width = image["width"].as_py()
    frame = np.frombuffer(image["data"].as_buffer(), np.uint8).reshape(
        height, width, -1
    )
    if frame.shape[2] < 3:
        return None
    closed_mask = ~_dilate(~_dilate(_is_skin(frame)[:, ::-1], _DISC), _DISC)
    bbox = _find_largest_component_bbox(
        _dilate(_dilate(~_dilate(~closed_mask, _DISC), _DISC), _SQUARE)
    )
    if bbox is None:
        return None
    padded_bbox = np.add(bbox, (-MARGIN, -MARGIN, MARGIN, MARGIN))
    left, top, right, bottom = np.clip(padded_bbox, 0, (width, height) * 2)
    crop = frame[top:bottom, width - right : width - left]
    grey = pixels.resize_to_greyscale(
        crop.ravel(), *np.array([crop.shape]).T, mirrored=True
    )
    return left, top, right, bottom, grey.ravel() / pixels.MAX_PIXEL_VALUE


def _is_skin(frame: np.ndarray) -> np.ndarray:
    blue, green, red = (frame[..., channel].astype(np.uint16) for channel in range(3))
    # For hues from 0 to 60 degrees, red is the maximum channel and blue the minimum.
    chroma = red - blue
    in_hue_range = (
        (red >= blue) & (green >= blue) & (60 * (green - blue) <= MOST_HUE * chroma)
    )
    return (
        in_hue_range
        & (pixels.MAX_PIXEL_VALUE * chroma >= LEAST_SATURATION * red)
        & (red >= LEAST_VALUE)
    )


def _dilate(mask: np.ndarray, kernel: tuple[int, ...]) -> np.ndarray:
    """Dilate a mask horizontally for each kernel half-width, then OR the row-shifted results."""
    (height, width), radius = mask.shape, len(kernel) // 2
    stride = width + 2 * radius
    row_dilations = [_pad_mask(mask, radius).ravel()]
    for _ in range(max(kernel)):
        next_dilation = row_dilations[-1].copy()
        next_dilation[1:] |= row_dilations[-1][:-1]
        next_dilation[:-1] |= row_dilations[-1][1:]
        row_dilations.append(next_dilation)
    dilated = np.zeros(height * stride, bool)
    for row, half_width in enumerate(kernel):
        dilated |= row_dilations[half_width][row * stride : (row + height) * stride]
    return dilated.reshape(height, stride)[:, radius : radius + width]


def _pad_mask(mask: np.ndarray, margin: int) -> np.ndarray:
    padded_mask = np.zeros([size + 2 * margin for size in mask.shape], bool)
    padded_mask[margin:-margin, margin:-margin] = mask
    return padded_mask


class _PixelRuns(NamedTuple):
    """Horizontal pixel runs, stored as offsets into a flattened mask with row stride ``line``."""

    starts: np.ndarray
    ends: np.ndarray
    line: int

    def touching(self, diagonal: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper and lower indices of each pair of runs that touch across adjacent rows."""
        first_neighbour = np.searchsorted(
            self.ends, self.starts + self.line - diagonal, "right"
        )
        counts = (
            np.searchsorted(self.starts, self.ends + self.line + diagonal)
            - first_neighbour
        )
        upper = np.repeat(np.arange(len(counts)), counts)
        return (
            upper,
            np.arange(len(upper))
            + (first_neighbour + counts - np.cumsum(counts))[upper],
        )

    def regions(self, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Label each run with the lowest index in its connected component, given adjacent pairs."""
        parents = np.arange(len(self.starts))
        while (
            (upper_roots := parents[upper]) != (lower_roots := parents[lower])
        ).any():
            np.minimum.at(
                parents,
                np.maximum(upper_roots, lower_roots),
                np.minimum(upper_roots, lower_roots),
            )
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        return parents


def _find_largest_component_bbox(mask: np.ndarray) -> tuple[int, int, int, int] | None:
    if not mask.any():
        return None
    starts, ends, stride = runs = _filled_runs(_pad_mask(mask, 1))
    upper, lower = runs.touching(diagonal=True)
    component_ids = runs.regions(upper, lower)
    # The contour follows pixel centres: a 2x2 block has area 1 with four pixels set, 1/2 with three.
    lefts = (starts[upper], starts[lower] - stride)
    rights = (ends[upper], ends[lower] - stride)
    overlap = np.minimum(*rights) - np.maximum(*lefts)
    doubled_areas = 2 * (overlap - 1) + np.not_equal(*lefts) + np.not_equal(*rights)
    areas = np.bincount(component_ids[upper], doubled_areas, minlength=1) / 2
    if areas.max() < LEAST_AREA:
        return None
    in_largest = component_ids == areas.argmax()
    rows, columns = np.divmod(starts[in_largest], stride)
    return (
        columns.min() - 1,
        rows.min() - 1,
        (ends[in_largest] % stride).max() - 1,
        rows.max(),
    )


def _filled_runs(padded_mask: np.ndarray) -> _PixelRuns:
    """Return the foreground runs of a zero-padded mask after filling its holes."""
    stride = padded_mask.shape[1]
    flat = padded_mask.ravel()
    transitions = np.flatnonzero(flat[1:] != flat[:-1]) + 1
    row_starts = np.arange(0, len(flat), stride)
    starts = np.append(row_starts, transitions[1::2])
    ends = np.append(row_starts + stride, transitions[::2])
    background = _PixelRuns(np.sort(starts), np.sort(ends), stride)
    is_exterior = background.regions(*background.touching(diagonal=False)) == 0
    starts = background.ends[is_exterior][:-1]
    ends = background.starts[is_exterior][1:]
    return _PixelRuns(starts[starts < ends], ends[starts < ends], stride)
