"""Score and filter toxic documents with a subword classifier.

Text is never truncated. Null or empty text gets the low score of a text with no words. Rows,
including duplicates, are scored independently on their text alone, and empty input yields empty
output. Other columns pass through regardless of their names.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
)

from smeltery.functions.text import null_to_empty
from smeltery.llm.memory import frugal, release_freed_memory
from smeltery.llm.runtime import bounded_sample, store
from smeltery.llm.subwords import SubwordClassifier
from smeltery.shipping import prepare_python_tasks

THRESHOLD = 0.5
_FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null id are never held out."""
    return (crc32(col(id_column).cast("string")) % _FOLDS).eqNullSafe(0)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 8_000,
    sample_bytes: int = 40_000_000,
) -> SubwordClassifier:
    """Train a classifier on a stratified sample of the labelled documents.

    The sample holds untruncated texts and is capped at ``sample_rows`` rows (half per class) and
    ``sample_bytes`` bytes. Labels other than 0 and 1, or with no matching document, are ignored.
    An id with both labels counts as toxic, and an id with several texts uses the one sorting first.
    """
    texts = documents.select(id_column, _to_valid_utf8(text_column)).toDF("id", "text")
    valid_labels = store(
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .join(texts.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    non_toxic, toxic = (
        bounded_sample(
            valid_labels.filter(f"label = {n}"),
            "id",
            sample_rows // 2,
            class_counts.get(n, 0),
        )
        for n in (0, 1)
    )
    text_bytes = octet_length("text")
    sample = (
        texts.join(broadcast(non_toxic.union(toxic)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .filter(text_bytes <= sample_bytes)
        .withColumn(
            "so_far", F.sum(text_bytes).over(Window.orderBy(F.hash("id"), "id"))
        )
        .filter(col("so_far") <= sample_bytes)
        .toArrow()
    )
    classifier = SubwordClassifier.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy()
    )
    del sample
    release_freed_memory(documents.sparkSession)
    return classifier


def score_toxicity(
    spark: SparkSession, classifier: SubwordClassifier, text: Column | str
) -> Column:
    """Return the probability that a text is toxic. Broadcasts the model (about 8 MB)."""
    prepare_python_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(classifier)

    @arrow_udf("double")
    @frugal
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(broadcast_model.value.scores(texts)) for texts in batches)

    return toxicity_score(_to_valid_utf8(text))


def drop_toxic(
    documents: DataFrame,
    classifier: SubwordClassifier,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below the threshold. Does not shuffle."""
    return documents.filter(
        score_toxicity(documents.sparkSession, classifier, text_column) < threshold
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))
