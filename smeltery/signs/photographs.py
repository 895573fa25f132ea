"""Convert photographs of any size and colour mode to model inputs and score them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, when

from smeltery.session import settings
from smeltery.shipping import ship_library
from smeltery.signs import pixels
from smeltery.signs.models import Ranker
from smeltery.sources.scratch import materialize

SCORED, UNREADABLE = "scored", "unreadable"

# Spark's default open cost adds 4 MB to each file's size, so it starts a task for every 32
# photographs, however small they are.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_PHOTOGRAPH_OPEN_COST = "64k"
# Without this, the image data source reruns code generation for the single row of every file.
_NO_CODEGEN_CONF = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}


def decode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path`` and decoded ``image``, which is null if decoding fails."""
    decoded_df = (
        spark.read.format("image").option("recursiveFileLookup", True).load(folder)
    )
    image = when(col("image.width") > 0, col("image").dropFields("origin", "mode"))
    return decoded_df.select(col("image.origin").alias("path"), image.alias("image"))


def read_photographs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path`` with its size and greyscale ``pixels`` (null if unreadable)."""
    ship_library(spark)

    @arrow_udf("array<int>")
    def resize_batch(images: pa.Array) -> pa.Array:
        valid_images = images.drop_null()
        dimensions = (
            valid_images.field(name).to_numpy()
            for name in ("height", "width", "nChannels")
        )
        data = np.frombuffer(b"".join(valid_images.field("data").to_pylist()), np.uint8)
        resized = pixels.to_arrow_lists(
            np.rint(pixels.resize_to_greyscale(data, *dimensions)).astype(np.int32)
        )
        is_valid = images.is_valid().to_numpy(zero_copy_only=False)
        return resized.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return decode_files(spark, folder).select(
        "path", "image.width", "image.height", resize_batch("image").alias("pixels")
    )


def score_photographs(spark: SparkSession, folder: str, model: Ranker) -> DataFrame:
    """Return every file in a folder with its ``status`` and, if readable, its predicted sign."""
    open_cost = spark.conf.get(_OPEN_COST, _PHOTOGRAPH_OPEN_COST)
    with settings(spark, {_OPEN_COST: open_cost, **_NO_CODEGEN_CONF}):
        photographs = materialize(read_photographs(spark, folder))
    status = when(isnull("pixels"), UNREADABLE).otherwise(SCORED).alias("status")
    files_df = photographs.select("path", status, "width", "height", "pixels")
    # Ranking drops the pixels column, so pass a copy through to avoid joining it back.
    readable_df = files_df.filter("pixels IS NOT NULL").withColumn(
        "grey", col("pixels")
    )
    predictions = model.rank(readable_df).filter("score_rank = 1").drop("score_rank")
    return predictions.withColumnRenamed("grey", "pixels").unionByName(
        files_df.filter("pixels IS NULL"), allowMissingColumns=True
    )
