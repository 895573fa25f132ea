"""Byte-level BPE encoding and decoding using a token ranks file.

Both operations are row-wise column expressions. They require no shuffle and are unaffected by ties,
duplicate rows, empty tables or other columns.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from smeltery.llm.arrays import (
    from_flat_bytes,
    sizes_to_offsets,
    to_flat_bytes,
    to_list_array,
)
from smeltery.llm.chunks import SINGLE_WORD_PATTERN, ChunkEncoder
from smeltery.shipping import prepare_python_tasks

# Pre-tokenizer pattern. Splits text into pieces that are merged independently: English contractions,
# runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 2**31


class BytePairCodec:
    """BPE encode and decode column expressions backed by a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        """Load a ranks file with one base64 token and its rank (the token ID) per line."""
        entries = (
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{ranks_file} does not have a token for every byte")
        prepare_python_tasks(spark)
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token IDs. Null or empty text produces an empty array.

        Special tokens are not supported and are encoded as ordinary text.
        """
        ranks = self._ranks

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _build_chunk_encoder(ranks.value)
            for texts in batches:
                token_ids, offsets = encoder(texts)
                yield to_list_array(token_ids.astype(np.int32), offsets)

        return bpe_encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. Null arrays, null IDs and unknown IDs produce no bytes."""
        ranks = self._ranks

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_by_id = {rank: token for token, rank in ranks.value.items()}
            unknown_id = max(token_by_id) + 1
            tokens = pa.array(
                [token_by_id.get(rank, b"") for rank in range(unknown_id + 1)]
            )
            for batch in batches:
                flat_ids = batch.flatten().fill_null(unknown_id).to_numpy()
                lookup_ids = np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
                data, token_offsets = to_flat_bytes(tokens.take(lookup_ids))
                text_offsets = sizes_to_offsets(
                    batch.value_lengths().fill_null(0).to_numpy()
                )
                yield from_flat_bytes(data, token_offsets[text_offsets]).cast(
                    pa.binary()
                )

        return bpe_decode(token_ids)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token IDs by repeatedly merging its leftmost lowest-rank pair.

    Uses a segment tree with one leaf per byte position. The leaf at each token's start stores
    ``rank * width + position`` for the pair it forms with the next token, so the root holds the
    leftmost lowest-rank pair. Each merge updates three leaves, giving O(n log n) time for n bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    width = 1 << (size - 1).bit_length()
    no_pair = _NO_RANK * width
    tree = [no_pair] * (2 * width)
    for pos in range(size - 1):
        tree[width + pos] = get_rank(piece[pos : pos + 2], _NO_RANK) * width + pos
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    # Track the current tokens in a doubly linked list indexed by start position.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] % width
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _set_leaf(tree, width + right_start, no_pair)
        if start:
            prev_start = prev_pos[start]
            _set_leaf(
                tree,
                width + prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * width + prev_start,
            )
        rank = (
            get_rank(piece[start : next_pos[end]], _NO_RANK) if end < size else _NO_RANK
        )
        _set_leaf(tree, width + start, rank * width + start)

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf and propagate the minimum upwards, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _build_chunk_encoder(ranks: Mapping[bytes, int]) -> ChunkEncoder:
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode_chunk(chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        pieces = (
            [text]
            if SINGLE_WORD_PATTERN.fullmatch(text)
            else [piece for piece, _ in pre_tokenize(text)]
        )
        return [
            token_id
            for piece in pieces
            for token_id in merge_pairs(piece.encode(), ranks)
        ]

    return ChunkEncoder(encode_chunk)
