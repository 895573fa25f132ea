"""A hand-sign classifier: multinomial logistic regression on centred, downsampled images."""

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    col,
    count,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from smeltery.operators.reshape import explode_with_position
from smeltery.shipping import ship_library
from smeltery.signs import pixels
from smeltery.signs.images import (
    TRAIN,
    get_class_counts,
    label_to_letter,
    stratified_split,
)
from smeltery.signs.templates import TOP_LABELS
from smeltery.sources.scratch import materialize

MAX_ITERATIONS = 30
REGULARIZATION = 0.01


def train(labelled_df: DataFrame, model_path: str) -> DataFrame:
    """Fit on a stratified 80% split, save to a new path and return train and validation accuracy."""
    features_df = materialize(
        _with_features(stratified_split(labelled_df)).select(
            "label", "subset", "features"
        )
    )
    labels = [str(label) for label in get_class_counts(features_df)]
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="class"
    )
    regression = LogisticRegression(
        labelCol="class",
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARIZATION,
    )
    model = Pipeline(stages=[indexer, regression]).fit(
        features_df.filter(col("subset") == TRAIN)
    )
    model.save(model_path)
    return compute_accuracy(_classify(model, features_df))


def predict(images: DataFrame, model_path: str) -> DataFrame:
    """Replace the pixels of valid images with a saved model's predicted label and its probability."""
    return _classify(PipelineModel.load(model_path), _with_features(images))


class Classifier:
    """Ranks the most likely signs for each image using a saved model."""

    def __init__(self, model_path: str):
        self._indexer, self._regression = PipelineModel.load(model_path).stages

    def rank(self, images: DataFrame) -> DataFrame:
        """Return one row per valid image and top label, with its probability as a percentage."""
        labels = lit([int(label) for label in self._indexer.labels])
        candidates = zip_with(
            vector_to_array("probability"),
            labels,
            lambda prob, label: struct(
                (-100 * prob).alias("lag"), label.alias("label")
            ),
        )
        top_k = F.slice(sort_array(candidates), 1, TOP_LABELS)
        scored_df = self._regression.transform(_with_features(images))
        return explode_with_position(scored_df, top_k, "score_rank", "best").select(
            *images.drop("pixels").columns,
            "score_rank",
            col("best.label").alias("predicted_label"),
            label_to_letter(col("best.label")).alias("letter"),
            (-col("best.lag")).alias("confidence"),
        )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the labelled image count and the accuracy for each ``subset``."""
    is_correct = (col("label") == col("predicted_label")).cast("int")
    return predictions.groupBy("subset").agg(
        count("label").alias("images"), avg(is_correct).alias("accuracy")
    )


def _classify(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    # The indexer is only used to map class indices to labels; scoring never reads the true label.
    indexer, regression = model.stages
    labels = lit([int(label) for label in indexer.labels])
    return regression.transform(features_df).select(
        *features_df.drop("features").columns,
        get(labels, col("prediction").cast("int")).alias("predicted_label"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _with_features(images: DataFrame) -> DataFrame:
    ship_library(images.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(pixel_lists: pa.Array) -> pa.Array:
        return pixels.to_arrow_lists(
            pixels.apply_in_chunks(
                pixels.normalise, pixels.arrow_to_images(pixel_lists)
            )
        )

    return images.withColumn(
        "features", array_to_vector(extract_features("pixels"))
    ).drop("pixels")
