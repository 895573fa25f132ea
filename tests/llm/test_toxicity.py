"""Tests for the toxicity classifier, including its accuracy on held-out text."""

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import queries
from smeltery.llm.subwords import SubwordClassifier, Subwords
from smeltery.llm.toxicity import drop_toxic, score_toxicity, train_classifier
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples

# Nonsense words that stand in for toxic terms.
INSULTS = "blorgwump snazzfink"
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def classifier() -> SubwordClassifier:
    texts = [f"{generate_text(40, seed)} {INSULTS * (seed % 2)}" for seed in range(400)]
    return SubwordClassifier.fit(
        pa.array(texts), np.arange(400) % 2, Subwords(table_rows=2**16)
    )


@pytest.fixture
def samples(monkeypatch) -> list[list[tuple]]:
    """Stub out `SubwordClassifier.fit` and record the (text, label) pairs of each call."""
    fit_calls = []
    monkeypatch.setattr(
        SubwordClassifier,
        "fit",
        lambda texts, labels: fit_calls.append([*zip(texts.tolist(), labels)]),
    )
    return fit_calls


def test_held_out_recall_meets_per_class_thresholds(spark, medium_data):
    true_labels = {row["doc_id"]: row["toxic"] for row in table(medium_data, "labels")}
    scored_rows = collect_dicts(queries.toxicity_scores(spark, medium_data))
    assert len(scored_rows) == len(table(medium_data, "documents"))
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )


def test_ngrams_detect_unseen_misspellings(classifier):
    suffixes = ("bloorgwumps SNAZZFINKK blorgwumb", "harmless, friendly words")
    misspelled_score, clean_score = classifier.scores(
        pa.array([f"{generate_text(30, 999)} {suffix}" for suffix in suffixes])
    )
    assert misspelled_score > 0.5 > clean_score


def test_scores_match_softmax_of_mean_embedding_logits(classifier):
    text = pa.array(["Ab, ab blorgwump"])
    ((subword_ids, word_offsets),) = classifier.subwords.bags(text).blocks
    # "<ab>" yields the word, two 3-grams and a 4-gram; the other word has 1 + 9 + 8 + 7 subwords.
    assert word_offsets.tolist() == [0, 4, 29]
    mean_embedding = classifier.vectors[[*subword_ids[:4], *subword_ids]].sum(
        axis=0
    ) / (33 + 500)
    exp_logits = np.exp(mean_embedding @ classifier.weights + classifier.biases)
    assert classifier.scores(text)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_drops_only_toxic_rows_even_when_insults_are_at_end_of_text(spark, classifier):
    input_df = documents(
        spark, [(1, LONG_TEXT + f" {INSULTS}" * 3000), (2, INSULTS), *EDGE_CASE_ROWS]
    )
    filtered_df = drop_toxic(input_df, classifier)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS), "doc_id"
    )
    assert drop_toxic(documents(spark, []), classifier).count() == 0


def test_training_excludes_held_out_labels(spark, medium_data, samples):
    queries.toxicity_classifier(spark, medium_data)
    labelled_df = spark.read.parquet(f"{medium_data}/labels.parquet").join(
        spark.read.parquet(f"{medium_data}/documents.parquet"), "doc_id"
    )
    train_df = labelled_df.filter("crc32(string(doc_id)) % 5 != 0")
    assert sorted(samples[0]) == collect_sorted_tuples(train_df, "text", "toxic")


def test_sampling_respects_size_limits_and_handles_invalid_or_conflicting_labels(
    spark, samples
):
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9003, 7),
        (None, 1),
        (9004, 0),
        (9004, 1),
        (9005, 0),
        (1, 1),
    ]
    train_classifier(
        documents(spark, EDGE_CASE_ROWS),
        create_dataframe(spark, LABEL_SCHEMA, edge_case_labels),
    )
    assert sorted(samples[0]) == [
        ("", 0),
        (EDGE_CASE_ROWS[6][1], 1),
        (EDGE_CASE_ROWS[8][1], 0),
    ]

    docs_df = documents(spark, [(doc_id, "0123456789") for doc_id in range(1000)])
    labels_df = create_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 100)) for doc_id in range(1000)]
    )
    train_classifier(docs_df, labels_df, sample_rows=60)
    train_classifier(docs_df, labels_df, sample_bytes=205)
    assert sorted(label for _, label in samples[1]) == [0] * 30 + [1] * 30
    assert len(samples[2]) == 20


def test_classifier_without_labels_scores_text_as_non_toxic(spark):
    untrained_classifier = train_classifier(
        documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [])
    )
    scores_df = documents(spark, [(1, INSULTS), (2, None)]).select(
        score_toxicity(spark, untrained_classifier, "text")
    )
    assert collect_sorted_tuples(scores_df) == [(pytest.approx(1 / 3),)] * 2
