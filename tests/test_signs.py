"""Tests for hand-sign image preprocessing, scoring and classification."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from smeltery.signs import augment, classifier, images, queries, smoothing, templates
from tests import brute_signs
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_dicts,
    collect_sorted_tuples,
)

GREY_PIXELS = [128] * 784
# Synthetic edge cases: identical templates, labels with no letter and invalid pixel arrays.
EDGE_CASE_IMAGES = [
    {"origin": "train", "label": 99, "pixels": GREY_PIXELS},
    {"origin": "train", "label": -1, "pixels": GREY_PIXELS},
    {"origin": "train", "label": 25, "pixels": GREY_PIXELS[1:]},
    {"origin": "train", "label": None, "pixels": GREY_PIXELS},
    {"origin": "test", "label": 77, "pixels": GREY_PIXELS},
    {"origin": "test", "label": None, "pixels": GREY_PIXELS},
    {"origin": "test", "label": 1, "pixels": [None, *GREY_PIXELS[1:]]},
    {"origin": "camera", "pixels": None},
]


@pytest.fixture(scope="module")
def folder(medium_data, tmp_path_factory) -> str:
    base_table = pq.read_table(Path(medium_data) / "sign_images.parquet")
    edge_cases = [
        {"image_id": -i, **row} for i, row in enumerate(EDGE_CASE_IMAGES, start=1)
    ]
    folder = tmp_path_factory.mktemp("signs")
    combined = pa.concat_tables(
        [base_table, pa.Table.from_pylist(edge_cases, base_table.schema)]
    )
    pq.write_table(combined, folder / "sign_images.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def pictures(folder) -> list[dict]:
    return pq.read_table(Path(folder) / "sign_images.parquet").to_pylist()


def label_to_letter(label: int) -> str | None:
    return chr(65 + label) if 0 <= label <= 25 else None


def compute_warped_pixel(
    source: list[int], params: dict, row: int, column: int
) -> float:
    rotation = math.radians(params["rotation"])
    shear = math.radians(params["shear"])
    r = row - 13.5
    c = params["zoom_col"] * (column - 13.5)
    u = params["zoom_row"] * r - math.sin(shear) * c + params["shift_row"]
    v = math.cos(shear) * c + params["shift_col"]
    y = min(max(13.5 + u * math.cos(rotation) - v * math.sin(rotation), 0), 27)
    x = min(max(13.5 + u * math.sin(rotation) + v * math.cos(rotation), 0), 27)
    return sum(
        source[i * 28 + j] * (1 - abs(y - i)) * (1 - abs(x - j)) / 255
        for i in {math.floor(y), math.ceil(y)}
        for j in {math.floor(x), math.ceil(x)}
    )


def test_label_distribution(spark, folder, pictures):
    counts = Counter(
        p["label"]
        for p in pictures
        if p["origin"] == "train" and p["label"] is not None
    )
    assert_same_rows(
        queries.label_distribution(spark, folder),
        [
            {
                "label": label,
                "letter": label_to_letter(label),
                "image_count": count,
                "share_pct": 100 * count / counts.total(),
            }
            for label, count in counts.items()
        ],
    )


def test_split_holds_out_20_percent_per_label_and_one_hot_encodes(
    spark, folder, pictures
):
    examples = {
        image["image_id"]: image for image in brute_signs.get_training_images(pictures)
    }
    label_counts = Counter(image["label"] for image in examples.values())
    rows = collect_dicts(queries.stratified_split(spark, folder))
    assert sorted(row["image_id"] for row in rows) == sorted(examples)
    validation_counts = Counter(
        row["label"] for row in rows if row["subset"] == "validation"
    )
    assert validation_counts == Counter(
        {label: round(n / 5) for label, n in label_counts.items()}
    )
    for row in rows:
        assert row["class_index"] == sorted(label_counts).index(row["label"])
        assert row["one_hot"] == [
            int(label == row["label"]) for label in sorted(label_counts)
        ]
        assert row["scaled_pixels"] == [
            pixel / 255 for pixel in examples[row["image_id"]]["pixels"]
        ]


def test_split_depends_on_seed_but_not_partitioning(spark):
    labelled_df = spark.range(1000).selectExpr("id AS image_id", "int(id % 3) AS label")

    def get_holdout_ids(df, **options) -> list[int]:
        validation_df = images.stratified_split(df, **options).where(
            "subset = 'validation'"
        )
        return [
            image_id for (image_id,) in collect_sorted_tuples(validation_df, "image_id")
        ]

    ids = get_holdout_ids(labelled_df)
    assert (
        ids
        == get_holdout_ids(labelled_df.repartition(7))
        != get_holdout_ids(labelled_df, seed=1)
    )
    assert 400 < sum(ids) / len(ids) < 600


def test_augmented_images_match_sampled_params(spark, folder, pictures):
    originals = {
        image["image_id"]: image["pixels"]
        for image in brute_signs.get_training_images(pictures)
    }
    augmented_rows = collect_dicts(queries.image_augment(spark, folder))
    assert sorted(row["image_id"] for row in augmented_rows) == sorted(originals)
    for row in augmented_rows:
        source = originals[row["image_id"]]
        expected = [
            compute_warped_pixel(source, row, *divmod(index, 28))
            for index in range(784)
        ]
        assert (
            max(abs(a - b) for a, b in zip(row["pixels"], expected, strict=True)) < 1e-9
        )


def test_augmentation_params_are_uniform_and_independent(spark):
    params = (
        augment.with_augmentation_params(spark.range(20_000).toDF("image_id"))
        .drop("image_id")
        .toPandas()
    )
    for name, (low, high) in augment.AUGMENTATION_RANGES.items():
        scaled = (params[name] - low) / (high - low)
        assert scaled.between(0, 1).all()
        assert list(scaled.quantile([0.1, 0.5, 0.9])) == pytest.approx(
            [0.1, 0.5, 0.9], abs=0.02
        )
    assert (params.corr().abs() > 0.03).to_numpy().sum() == len(
        augment.AUGMENTATION_RANGES
    )


def test_template_scores_are_independent_of_block_size(spark, folder, pictures):
    expected = [
        {
            "image_id": image_id,
            "score_rank": rank,
            "predicted_label": label,
            "letter": label_to_letter(label),
            "confidence": confidence,
        }
        for image_id, ranking in brute_signs.rank_labels(pictures).items()
        for rank, (label, confidence) in enumerate(ranking[:5], start=1)
    ]
    assert_same_rows(queries.top5_scoring(spark, folder), expected)

    raw_df = images.read_images(spark, folder)
    templates_df = templates.fit(images.filter_training_images(raw_df))
    input_df = images.filter_valid_images(raw_df, "test", "camera").select(
        "image_id", "pixels"
    )
    assert_same_rows(
        templates.TemplateScorer(templates_df, block_size=4).rank(input_df), expected
    )
    assert templates.TemplateScorer(templates_df.limit(0)).rank(input_df).isEmpty()


def test_template_evaluation(spark, folder, pictures):
    rankings = brute_signs.rank_labels(pictures)
    counts = Counter(
        (image["label"], rankings[image["image_id"]][0][0])
        for image in pictures
        if image["origin"] == "test"
        and image["label"] is not None
        and brute_signs.has_valid_pixels(image)
    )
    classes = sorted({label for pair in counts for label in pair})
    assert collect_sorted_tuples(queries.confusion_matrix(spark, folder)) == [
        (actual, predicted, counts[actual, predicted])
        for actual in classes
        for predicted in classes
    ]
    recalls = dict(
        collect_sorted_tuples(
            queries.classification_report(spark, folder), "row_name", "recall"
        )
    )
    assert len(recalls) == len(classes) + 3
    assert recalls["accuracy"] == pytest.approx(
        sum(counts[n, n] for n in classes) / counts.total()
    )


@pytest.mark.parametrize("block_frames", [10, 37])
def test_smoothing_carries_buffers_across_blocks(spark, configure, block_frames):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    frames = [
        {
            "image_id": image_id,
            "session_id": rng.choice([1, 1, rng.randrange(30)]),
            "frame_no": rng.choice([7, rng.randrange(-50, 10**6)]),
            "raw_label": rng.randrange(3),
            "confidence": rng.random(),
        }
        for image_id in range(400)
    ]
    schema = "image_id bigint, session_id bigint, frame_no int, raw_label int, confidence double"
    smoothed_df = smoothing.smooth_predictions(
        create_dataframe(spark, schema, frames), block_frames
    )
    assert_same_rows(smoothed_df, brute_signs.smoothed(frames))


def test_classifier_is_accurate_on_test_set(spark, folder, pictures, tmp_path):
    predictions_df = queries.classifier_train(spark, folder, str(tmp_path))
    rows = {row["image_id"]: row for row in collect_dicts(predictions_df)}
    test_images = [
        p for p in pictures if p["origin"] == "test" and brute_signs.has_valid_pixels(p)
    ]
    assert rows.keys() == {image["image_id"] for image in test_images}
    assert all(0 < row["confidence"] <= 1 for row in rows.values())
    is_correct = [
        row["label"] == row["predicted_label"]
        for row in rows.values()
        if row["label"] is not None
    ]
    assert sum(is_correct) / len(is_correct) >= 0.85

    accuracy_by_subset = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "sign_accuracy")), "subset", "accuracy"
        )
    )
    assert accuracy_by_subset.keys() == {"train", "validation", "test"}
    assert accuracy_by_subset["test"] == pytest.approx(
        sum(is_correct) / len(is_correct)
    )

    (model_path,) = (tmp_path / "sign_classifier").iterdir()
    test_df = images.filter_valid_images(images.read_images(spark, folder), "test")
    rescored_df = classifier.predict(
        test_df.withColumn("label", lit(3)).repartition(5), str(model_path)
    )
    columns = ("image_id", "predicted_label", "confidence")
    assert collect_sorted_tuples(rescored_df, *columns) == collect_sorted_tuples(
        predictions_df, *columns
    )


def test_classifier_handles_single_class_and_rejects_empty_training_set(
    spark, tmp_path
):
    df = create_dataframe(
        spark, images.SCHEMA, [(1, "train", 7, None, None, GREY_PIXELS)]
    )
    path = str(tmp_path / "model")
    classifier.train(df, path)
    assert collect_sorted_tuples(
        classifier.predict(df, path), "predicted_label", "confidence"
    ) == [(7, 1.0)]
    with pytest.raises(ValueError, match="no usable"):
        classifier.train(df.limit(0), path)
