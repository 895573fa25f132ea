"""Helpers for processing Arrow batches of strings and lists as flat NumPy arrays."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class EncodedParts(NamedTuple):
    """Dictionary-encoded words or other substrings from a batch of texts.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array, treating null as empty."""
    binary_array = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets (the inverse of ``to_flat_bytes``)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix (the inverse of ``matrix_to_lists``)."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), width)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def split_at_offsets(
    data: np.ndarray, starts: np.ndarray, text_offsets: np.ndarray
) -> EncodedParts:
    """Split ``data`` at ``starts`` into dictionary-encoded parts, grouped by ``text_offsets``."""
    encoded = from_flat_bytes(data, np.append(starts, len(data))).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return EncodedParts(distinct, encoded.indices.to_numpy(), text_offsets)


def split_words(texts: pa.Array, separators: bytes) -> EncodedParts:
    """Split each text into words on the given ASCII separators."""
    data, offsets = to_flat_bytes(texts)
    is_word_byte = np.isin(np.arange(256), list(separators), invert=True)[data]
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return split_at_offsets(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]), text_offsets
    )


def merge_parts(batches: Iterable[EncodedParts]) -> EncodedParts:
    """Concatenate batches, remapping their codes to a shared dictionary."""
    code_by_part: dict[bytes, int] = {}
    codes, sizes = [], []
    for batch in batches:
        shared_codes = [
            code_by_part.setdefault(part, len(code_by_part)) for part in batch.distinct
        ]
        codes.append(np.array(shared_codes, np.int32)[batch.codes])
        sizes.append(np.diff(batch.bounds))
    return EncodedParts(
        list(code_by_part),
        np.concatenate(codes),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, a bijection that spreads them evenly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
