"""Test byte-level BPE against tiktoken and a brute-force merge implementation."""

import base64
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import chunks
from smeltery.llm.bpe import SPLIT_PATTERN, BytePairCodec, merge_pairs
from smeltery.llm.chunks import ChunkEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples

EDGE_CASE_TEXTS = st.text("as'tl1.!é中 \n\t\xa0\x85\u2003\x1c\x7f", max_size=12)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5)),
)
def test_merges_leftmost_lowest_rank_pair_first(text, merges):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = (
        [text.encode()] if text.encode() in ranks else [char.encode() for char in text]
    )
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_pairs(text.encode(), ranks) == [ranks[part] for part in parts]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_chunking_preserves_pretokenization(texts):
    def get_piece_lengths(text: bytes) -> list[int]:
        return [len(piece) for piece in regex.findall(SPLIT_PATTERN, text.decode())]

    lengths, offsets = ChunkEncoder(get_piece_lengths)(pa.array(texts, pa.string()))
    actual = [lengths[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [get_piece_lengths(text.encode()) for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 2)
    encoder = ChunkEncoder(list)
    for text in ("a b c d", "e f a b", "a b c d"):
        assert bytes(encoder(pa.array([text]))[0].tolist()).decode() == text


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, small_data, name):
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [(row["doc_id"], row["text"]) for row in table(small_data, "documents")]
    rows += [(-1, "a" * 20_000 + " " * 999 + "I'll've  x\n\n\ty"), *EDGE_CASE_ROWS]

    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    encoded_df = documents(spark, rows).select(
        "text", codec.encode("text").alias("ids")
    )
    actual = collect_dicts(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_handles_unknown_token_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    ids_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([64, None, -1, 10**6, 65],)]
    )
    assert collect_sorted_tuples(ids_df.select(codec.decode("ids"))) == [
        (b"",),
        (b"ab",),
    ]
    assert (
        collect_sorted_tuples(
            documents(spark, []).select(codec.decode(codec.encode("text")))
        )
        == []
    )
