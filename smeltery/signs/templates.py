"""A nearest-centroid baseline with no training loop: score by distance to each sign's mean image."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from smeltery.operators.reshape import explode_with_position
from smeltery.shipping import ship_library
from smeltery.signs import pixels
from smeltery.signs.images import label_to_letter

TOP_LABELS = 5

# Maximum number of templates per broadcast (13 MB). Larger label sets are scored block by block.
TEMPLATES_PER_BLOCK = 2048

_MATCHES_SCHEMA = (
    "struct<weight_sum: double, distance: array<double>, label: array<int>>"
)


def fit(labelled_df: DataFrame) -> DataFrame:
    """Compute each label's ``template``: the per-pixel mean of its images, rounded down."""
    ship_library(labelled_df.sparkSession)
    pixel_means = (
        labelled_df.select("label", "pixels")
        .mapInArrow(_sum_batches, "label int, pictures bigint, sums array<bigint>")
        .select("label", "pictures", posexplode("sums").alias("place", "sum"))
        .groupBy("label", "place")
        .agg(floor(F.sum("sum") / F.sum("pictures")).cast("int").alias("mean"))
    )
    ordered_pixels = sort_array(collect_list(struct("place", "mean")))
    return pixel_means.groupBy("label").agg(ordered_pixels["mean"].alias("template"))


class TemplateScorer:
    """Scores images without a shuffle, against templates broadcast once to the executors."""

    def __init__(
        self,
        templates: DataFrame,
        top: int = TOP_LABELS,
        block_size: int = TEMPLATES_PER_BLOCK,
    ):
        spark = templates.sparkSession
        ship_library(spark)
        self._top = top
        blocks = batched(templates.toLocalIterator(), block_size)
        self._matches = [_match_template_block(spark, block, top) for block in blocks]

    def rank(self, images: DataFrame) -> DataFrame:
        """Return one row per valid image and top label, ranked by ascending distance.

        A label's weight is 1 / (1 + squared distance); ``confidence`` is its percentage of the total.
        """
        matches = array(*self._matches).cast(f"array<{_MATCHES_SCHEMA}>")
        candidates = arrays_zip(
            *(flatten(f"matches.{name}").alias(name) for name in ("distance", "label"))
        )
        scored_df = images.withColumn("matches", matches).withColumn(
            "weight_sum",
            aggregate("matches.weight_sum", lit(0.0), lambda acc, x: acc + x),
        )
        top_k = F.slice(sort_array(candidates), 1, self._top)
        return explode_with_position(scored_df, top_k, "score_rank", "best").select(
            *images.drop("pixels").columns,
            "score_rank",
            col("best.label").alias("predicted_label"),
            label_to_letter(col("best.label")).alias("letter"),
            expr("100 / (1 + best.distance) / weight_sum").alias("confidence"),
        )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by label, so that only partial sums are exploded into pixel rows."""
    for batch in batches:
        images, labels = (
            pixels.arrow_to_images(batch["pixels"]),
            batch["label"].to_numpy(),
        )
        unique_labels, counts = np.unique(labels, return_counts=True)
        sums = [
            images[labels == label].sum(axis=0, dtype=np.int64).ravel()
            for label in unique_labels
        ]
        yield pa.record_batch(
            {"label": unique_labels, "pictures": counts, "sums": sums}
        )


def _match_template_block(
    spark: SparkSession, block: Sequence[Row], top: int
) -> Column:
    """Build a column with each image's total weight and nearest labels for one template block."""
    labels, templates = zip(*sorted((row.label, row.template) for row in block))
    broadcast_block = spark.sparkContext.broadcast(
        (np.int32(labels), np.float64(templates))
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def find_nearest_templates(pixel_lists: pa.Array) -> pa.Array:
        block_labels, means = broadcast_block.value
        vectors = (
            pixels.arrow_to_images(pixel_lists)
            .reshape(-1, pixels.NUM_PIXELS)
            .astype(np.float64)
        )
        # Integers of this magnitude are exact in float64, so ties in distance are preserved.
        distances = (
            np.vecdot(vectors, vectors)[:, None]
            - 2 * (vectors @ means.T)
            + np.vecdot(means, means)
        )
        top_indices = np.argsort(distances, axis=1, kind="stable")[:, :top]
        columns = {
            "weight_sum": pa.array((1 / (1 + distances)).sum(axis=1)),
            "distance": pixels.to_arrow_lists(
                np.take_along_axis(distances, top_indices, axis=1)
            ),
            "label": pixels.to_arrow_lists(block_labels[top_indices]),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return find_nearest_templates("pixels")
