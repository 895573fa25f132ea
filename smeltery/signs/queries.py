"""Hand-sign image jobs, each of which reads a folder of raw tables.

Training jobs save their model under ``target``, or in scratch space if no target is given.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators import metrics
from smeltery.signs import augment, classifier, images, templates
from smeltery.signs.images import (
    read_images,
    filter_training_images,
    filter_valid_images,
)
from smeltery.sources.files import join_path
from smeltery.sources.scratch import allocate_scratch_path
from smeltery.sources.tables import materialize_table

_log = logging.getLogger(__name__)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of training images per sign."""
    return images.label_distribution(read_images(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training images 80/20 within each sign, scale pixels and one-hot encode labels."""
    split_df = images.stratified_split(
        filter_training_images(read_images(spark, folder))
    )
    return images.encode(split_df).select(
        "image_id", "label", "subset", "class_index", "one_hot", "scaled_pixels"
    )


def image_augment(spark: SparkSession, folder: str) -> DataFrame:
    """Return a randomly augmented copy of each training image, with the parameters used."""
    augmented_df = augment.augment(filter_training_images(read_images(spark, folder)))
    return augmented_df.select(
        "image_id", "label", *augment.AUGMENTATION_RANGES, "pixels"
    )


def top5_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five signs with the nearest templates for each test image and camera frame."""
    images_df = read_images(spark, folder)
    scorer = templates.TemplateScorer(templates.fit(filter_training_images(images_df)))
    return scorer.rank(
        filter_valid_images(images_df, "test", "camera").select("image_id", "pixels")
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the test images by true sign and nearest-template prediction."""
    return metrics.confusion_matrix(_template_confusion(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall and F1 of the nearest-template model on the test images."""
    return metrics.classification_report(_template_confusion(spark, folder))


def classifier_train(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train and save the classifier, then score the test images with the reloaded model.

    Models are versioned by training timestamp. The latest model's predictions, accuracy (train,
    validation and test), confusion matrix and classification report are saved alongside them.
    """
    images_df = read_images(spark, folder)
    target = target or allocate_scratch_path(spark, "classifier")
    model_path = join_path(
        target, "sign_classifier", f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    train_val_accuracy = classifier.train(filter_training_images(images_df), model_path)
    test_df = filter_valid_images(images_df, "test").select(
        "image_id", "label", "pixels"
    )
    predictions = materialize_table(
        classifier.predict(test_df, model_path), target, "sign_predictions"
    )

    test_accuracy = classifier.compute_accuracy(
        predictions.withColumn("subset", lit("test"))
    )
    accuracies = materialize_table(
        train_val_accuracy.union(test_accuracy), target, "sign_accuracy"
    )
    _log.info("accuracy: %s", dict(accuracies.drop("images").collect()))
    counts = metrics.confusion_counts(predictions)
    materialize_table(metrics.confusion_matrix(counts), target, "sign_confusion_matrix")
    materialize_table(
        metrics.classification_report(counts), target, "sign_classification_report"
    )
    return predictions


def template_train(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Save each sign's mean image as the ``sign_templates`` model."""
    return materialize_table(
        templates.fit(filter_training_images(read_images(spark, folder))),
        target,
        "sign_templates",
    )


def _template_confusion(spark: SparkSession, folder: str) -> DataFrame:
    images_df = read_images(spark, folder)
    scorer = templates.TemplateScorer(
        templates.fit(filter_training_images(images_df)), top=1
    )
    return metrics.confusion_counts(
        scorer.rank(filter_valid_images(images_df, "test").select("label", "pixels"))
    )
