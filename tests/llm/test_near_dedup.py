"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import runtime
from smeltery.llm.components import connected_components
from smeltery.llm.minhash import MinHash
from smeltery.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    table,
    generate_words,
)
from tests.support import create_dataframe, collect_sorted_tuples


def build_shingles(text: str | None, size: int) -> set[tuple]:
    words = lowercase_ascii(text).encode().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(edges: list[tuple]) -> dict[int, int]:
    components: dict[int, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_near_dedup(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = [
        (doc_id, build_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = find_connected_components(edges)
    return Counter(
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    )


def generate_near_duplicates(num_copies: int, seed: int) -> list[str]:
    """Generate chains of edited copies, so many match only transitively and some not at all."""
    rng = random.Random(seed)
    variants = [generate_words(120, seed)]
    for copy_index in range(num_copies):
        variant = list(rng.choice(variants))
        for edit_index in range(rng.choice([1, 2, 3, 4, 5])):
            variant[rng.randrange(len(variant))] = f"edit{copy_index}x{edit_index}"
        variants.append(variant)
    rng.shuffle(variants)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("broadcast_ids", [0, 10_000])
def test_groups_match_brute_force_with_small_block_size(
    spark, small_data, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(runtime, "_BROADCAST_IDS", broadcast_ids)
    words = generate_words(103, 2)
    texts = [
        row["text"] for row in table(small_data, "documents")
    ] + generate_near_duplicates(150, 1)
    # Sharing 80 of 100 shingles just meets the Jaccard threshold; 79 of 99 does not.
    texts += [
        " ".join(words),
        " ".join(words[:83]),
        " ".join(words[:0:-1]),
        " ".join(words[:20:-1]),
    ]
    texts += ["a b", "A\tB ", "b a", "a b a b a b", "a b a b a", "É", "é", "x\xa0y"] + [
        "hot"
    ] * 200
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(4), block_shingles=40_000
    )
    assert Counter(collect_sorted_tuples(result_df)) == compute_expected_near_dedup(
        rows, 4
    )


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(find_near_duplicates(documents(spark, []))) == []


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    words = list(map(str, range(90_000)))
    starts = [offset + shift for offset in range(0, 90_000, 100) for shift in (0, 10)]
    texts = [" ".join(words[start : start + 90]) for start in starts]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(agreement.mean() / minhash.hashes - 0.8) < 0.005
    assert agreement.min() >= minhash.least_agreement
    band_keys = minhash.band_keys(signatures)
    assert np.any(band_keys[::2] == band_keys[1::2], axis=1).all()


def test_finds_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 600)),
        (1000, 1000),
    ]
    result_df = connected_components(
        create_dataframe(spark, "a long, b long", [*edges, *edges, (None, 1001)])
    )
    roots = find_connected_components(edges)
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
