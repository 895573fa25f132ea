"""Batch tokenization with a chunk cache, so that only unseen chunks are encoded."""

import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import EncodedParts, split_at_offsets, to_flat_bytes

# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Matches a run of Latin or Cyrillic letters, a single pre-token for every byte-level tokenizer.
SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žА-я]+")

_CACHED_CHUNKS = 500_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class ChunkEncoder:
    """Encodes texts chunk by chunk, using a bounded cache of encoded chunks.

    A chunk ends where a space or line feed follows a visible character, after a single line feed,
    and where a non-alphanumeric ASCII character follows an ASCII letter or digit. Byte-level
    pre-tokenizers always split at these positions, so a text's token ids are the concatenation of
    its chunks' ids. ``encode`` maps one UTF-8 chunk to its token ids.
    """

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        chunks = _split_into_chunks(texts)
        packed = [
            self._known.get(chunk) or self._learn(chunk) for chunk in chunks.distinct
        ]
        if len(self._known) > _CACHED_CHUNKS:
            self._known = dict(zip(chunks.distinct, packed))
        data, offsets = to_flat_bytes(
            pa.array(packed, pa.large_binary()).take(chunks.codes)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[chunks.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, chunk: bytes) -> bytes:
        token_ids = self._encode(chunk)
        packed = self._known[chunk] = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return packed


def _split_into_chunks(texts: pa.Array) -> EncodedParts:
    data, offsets = to_flat_bytes(texts)
    is_ascii = data < 128
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_alphanumeric = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # Mark the last byte of each visible character. Outside ASCII, only two-byte characters count.
    ends_visible_char = is_visible.copy()
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)

    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = ends_visible_char[:-1] & (is_space | is_line_feed)[1:]
    is_chunk_start[2:-1] |= is_chunk_start[1:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_chunk_start[1:-1] |= is_alphanumeric[:-1] & (is_ascii & ~is_alphanumeric)[1:]
    is_chunk_start[offsets] = True
    chunk_starts = np.flatnonzero(is_chunk_start[:-1])
    return split_at_offsets(data, chunk_starts, np.searchsorted(chunk_starts, offsets))
