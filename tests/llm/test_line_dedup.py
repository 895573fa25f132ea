"""Test line deduplication against a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from smeltery.llm.line_dedup import build_line_index, drop_repeated_lines
from smeltery.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_ascii, generate_text
from tests.support import collect_sorted_tuples


def compute_expected_line_dedup(rows: list[tuple], min_documents: int) -> Counter:
    def normalize(line: str) -> str:
        return lowercase_ascii(line).strip(" \t\n\v\f\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    ids_by_line = defaultdict(list)
    for doc_id, lines in doc_lines:
        for line_key in set(map(normalize, lines)):
            ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for line_key, ids in ids_by_line.items()
        if len(line_key) >= 10 and len(ids) >= min_documents
    }
    result = Counter()
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return result


@pytest.mark.parametrize(
    ("min_documents", "options"),
    [(2, {}), (3, {}), (2, {"broadcast_keys": 0, "lane_probes": 50})],
)
def test_broadcast_and_sharded_lookups_match_reference(spark, min_documents, options):
    rng = random.Random(1)
    line_pool = [generate_text(4, seed) for seed in range(400)]
    texts = [
        "\n".join(["The hot line", *rng.choices(line_pool, k=3)]) for _ in range(200)
    ]
    texts += ["123456789\néééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n"] * 2
    texts += [" THE HOT LINE\r\n\x0bthe hot line"] * 2
    texts += ["twice in one text\ntwice in one text", "the hot line\xa0"]
    rows = [*enumerate(texts), (None, "the hot line"), *EDGE_CASE_ROWS]
    input_df = documents(spark, rows)
    index = build_line_index(input_df, shard_keys=20)
    deduplicated_df = drop_repeated_lines(input_df, index, min_documents, **options)
    assert index.shard_count > 5
    assert Counter(
        collect_sorted_tuples(deduplicated_df)
    ) == compute_expected_line_dedup(rows, min_documents)


def test_handles_unique_lines_and_empty_input(spark):
    index = build_line_index(documents(spark, []))
    assert collect_sorted_tuples(drop_repeated_lines(documents(spark, []), index)) == []
    single_doc_df = documents(spark, [(1, "a line of its own")])
    assert collect_sorted_tuples(drop_repeated_lines(single_doc_df, index)) == [
        (1, 1, 0, "a line of its own")
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high = np.arange(size, dtype=np.uint64) // 3
    low = np.arange(size, dtype=np.uint64) % 3
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 4 * size + 256
    assert np.all(perfect_hash.slots(high, low + 3) < size)


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros(2, np.uint64), np.ones(2, np.uint64))
