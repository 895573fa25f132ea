"""Test the license scan against a brute-force comparison of every template with every block."""

import random
import re

from smeltery.llm.license_texts import PHRASES, TEMPLATES
from smeltery.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    table,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def compute_expected_license_match(
    row: tuple, templates: list[tuple], min_containment_pct: int
) -> dict:
    doc_id, text = row
    words = tokenize_words(text)
    phrase_matches = [
        (start, label)
        for label, phrase in ((label, tokenize_words(name)) for label, name in PHRASES)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    blocks = [
        set(tokenize_words(block))
        for block in re.split(r"[.!?\n][ \t\r]*\n", text or "")
    ]
    scored_matches = [(1.0, label) for _, label in phrase_matches] + [
        (len(block & tokens) / len(tokens), label)
        for label, tokens in (
            (label, set(tokenize_words(body))) for label, body in templates
        )
        for block in blocks
        if 100 * len(block & tokens) >= min_containment_pct * len(tokens)
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(phrase_matches),
        "first_word": min(phrase_matches, default=[None])[0],
        "last_word": max(phrase_matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in phrase_matches})),
        "labels": ",".join(sorted({label for _, label in scored_matches})),
        "score": max(scored_matches, default=[0.0])[0],
    }


def test_matches_phrases_and_default_templates_with_edge_case_rows(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"]) for row in table(medium_data, "documents")
    ] + EDGE_CASE_ROWS
    rows += [
        (-1, "MIT.\n\nlicense mit_LICENSE, permit license; émit license. Apache"),
        (-2, "mit"),
    ]
    rows += [(None, LONG_TEXT + " general public\nlicense"), (9005, "apache-license")]
    expected = [compute_expected_license_match(row, TEMPLATES, 90) for row in rows]
    assert_same_rows(scan_licenses(documents(spark, rows)), expected)


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(1)
    vocabulary = "abcdefghijklmnop"

    def sample_text(min_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 17), k=rng.randint(min_words, 14))
        )

    templates = [(f"t{i}", sample_text(4)) for i in range(25)]
    rows = [(doc_id, f"{sample_text(0)}.\n{sample_text(0)}") for doc_id in range(500)]
    expected = [compute_expected_license_match(row, templates, 70) for row in rows]
    assert_same_rows(
        scan_licenses(documents(spark, rows), templates, containment=0.7), expected
    )


def test_detects_wrapped_and_edited_notice_without_license_name(spark):
    notice = (
        "# Redistribution and use in source and binary form, with or without\n"
        "# modification, are permitted provided that the following conditions are met:"
    )
    rows = [(1, notice), (2, "All seats are reserved.\nKnow your rights.")]
    assert collect_sorted_tuples(scan_licenses(documents(spark, rows)), "labels") == [
        ("",),
        ("bsd",),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
