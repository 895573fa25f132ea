"""Tests for splitting and packing: each token is placed exactly once, within capacity limits."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.chunks import resolve_tokenizer_path
from smeltery.llm.packing import Capacity, assemble_sequences, best_fit, pack
from smeltery.llm.pieces import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples


def validate_and_group_sequences(packed_pieces: list[dict]) -> dict[int, list[dict]]:
    """Group pieces by sequence ID in offset order and assert that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(
        packed_pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        sequences[piece["sequence_id"]].append(piece)
    for pieces in sequences.values():
        end_offsets = accumulate(piece["length"] or 0 for piece in pieces[:-1])
        assert [piece["offset"] for piece in pieces] == [0, *end_offsets]
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_reference_token_ids_and_only_first_is_partial(
    spark, small_data, name
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    rows = [(row["doc_id"], row["text"]) for row in table(small_data, "documents")]
    rows += [(-size, " a" * size) for size in (98, 99, 100, 199)] + [
        (-1, "Привет, Łódź ×÷")
    ]
    expected = Counter()
    for doc_id, text in rows + EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        end_offsets = range(len(token_ids) % 100 or 100, len(token_ids) + 1, 100)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    pieces_df = tokenize_into_pieces(
        documents(spark, rows + EDGE_CASE_ROWS), resolve_tokenizer_path(name), 100, 7
    )
    assert Counter(collect_sorted_tuples(pieces_df)) == expected


def test_best_fit_selects_fullest_sequence_within_capacity_limits():
    def assign_sequences(lengths: list[int], capacity: Capacity) -> list[int]:
        return best_fit(np.array(lengths), capacity)[0].tolist()

    assert assign_sequences([6, 7, 3], Capacity(10)) == [0, 1, 1]
    assert assign_sequences([7, 7, 3], Capacity(10)) == [0, 1, 0]
    assert assign_sequences([6, 7, 3], Capacity(10, attention=0.5)) == [0, 1, 0]
    assert assign_sequences([6, 7, 1, 1], Capacity(10, documents=2)) == [0, 1, 1, 0]
    # Sequence [4, 4] has less token capacity left than [7], but more attention capacity.
    assert assign_sequences([7, 4, 4, 1], Capacity(10)) == [0, 1, 1, 1]
    assert assign_sequences([7, 4, 4, 1], Capacity(10, weights=(0, 0, 1))) == [
        0,
        1,
        1,
        0,
    ]


def test_pooled_packing_respects_capacity_limits_and_preserves_extra_columns(spark):
    lengths = [*np.random.default_rng(1).integers(1, 70, 600).tolist(), *[1] * 300]
    lengths += [None, 0, 90, 100, 150]
    rows = [
        (length, bytes([i % 256]) * (length or 0), 1, 2, 3)
        for i, length in enumerate(lengths)
    ]
    pieces_df = create_dataframe(
        spark, "length long, ids binary, serial int, pool int, offset int", rows
    )
    packed_df = pack(
        pieces_df, Capacity(100, documents=5, attention=0.5), pool_pieces=200
    )
    assert collect_sorted_tuples(
        packed_df, *pieces_df.columns[:4]
    ) == collect_sorted_tuples(pieces_df, *pieces_df.columns[:4])

    sequences = validate_and_group_sequences(collect_dicts(packed_df))
    for piece_lengths in (
        [piece["length"] or 0 for piece in pieces] for pieces in sequences.values()
    ):
        if len(piece_lengths) > 1:
            assert (
                sum(piece_lengths) <= 100
                and len(piece_lengths) <= 5
                and np.dot(piece_lengths, piece_lengths) <= 5000
            )
    assert dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    ) == {
        sequence_id: b"".join(piece["ids"] for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_packed_sequence_count_is_near_lower_bound(spark, medium_data):
    sequences = validate_and_group_sequences(
        collect_dicts(queries.packed_pieces(spark, medium_data))
    )
    token_counts = [
        sum(piece["length"] for piece in pieces) for pieces in sequences.values()
    ]
    assert max(token_counts) == 2048
    assert len(token_counts) <= 1.005 * math.ceil(sum(token_counts) / 2048)


def test_packing_report_handles_empty_input(spark):
    assert collect_sorted_tuples(queries.packing_report(documents(spark, []))) == []
