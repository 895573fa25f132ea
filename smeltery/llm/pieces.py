"""Tokenize documents and split them into pieces that fit a training sequence."""

import codecs
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.functions.text import null_to_empty
from smeltery.llm.arrays import from_flat_bytes, sizes_to_offsets
from smeltery.llm.chunks import TOKEN_ID_DTYPE, SINGLE_WORD_PATTERN, ChunkEncoder
from smeltery.llm.memory import frugal
from smeltery.shipping import prepare_python_tasks


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the document id, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full with the given ``tokenizers`` file and ``eos_token_id`` is
    appended. Special token strings are treated as plain text. Only documents longer than
    ``max_tokens`` are split, and only the first piece may be shorter than that limit. ``start`` is
    the piece's token offset in the document; ``ids`` holds its token ids as little-endian uint32.

    Null or empty text yields one piece containing only ``eos_token_id``. Rows are processed
    independently, even with null or duplicate ids, and empty input yields empty output. Other
    columns are not read.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    spark = documents.sparkSession
    prepare_python_tasks(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    @frugal
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(definition.value)
        for batch in batches:
            ids, offsets = encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield _split_token_ids(
                batch["id"], ids_with_eos, np.diff(offsets) + 1, max_tokens
            )

    texts = documents.select(id_column, null_to_empty(text_column)).toDF("id", "text")
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_tokens)
    doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    end = sizes[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    length = np.minimum(end, max_tokens)
    packed = from_flat_bytes(
        token_ids.view(np.uint8), sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": packed.cast(pa.binary()),
        }
    )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, bool]:
    """Return the tokenizer, cached per worker, and whether it is a plain byte-level tokenizer.

    A discarded tokenizer leaks its word cache (about 5 MB), so creating one per task would make
    worker memory grow without bound.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _is_byte_level(json.loads(definition))


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat token id array and per-text offsets."""
    tokenizer, is_byte_level = _load_tokenizer(definition)
    model = tokenizer.model
    alphabet = _byte_alphabet()

    def encode_chunk(chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        # Pre-tokenization dominates encoding time and can be skipped for a single word.
        if SINGLE_WORD_PATTERN.fullmatch(text):
            byte_level_text, _ = codecs.charmap_decode(chunk, "strict", alphabet)
            return [token.id for token in model.tokenize(byte_level_text)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), TOKEN_ID_DTYPE
        )
        return ids, sizes_to_offsets([len(encoding) for encoding in encoded])

    return ChunkEncoder(encode_chunk) if is_byte_level else encode_full_texts


def _byte_alphabet() -> str:
    """Map each byte to its byte-level character: itself, or the next code point above 255."""
    characters = sorted(ByteLevel.alphabet())
    substitutes = (character for character in characters if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    )


def _is_byte_level(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which allows chunked encoding."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
