"""Read, filter, count and split the hand-sign images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    char,
    col,
    count,
    forall,
    isnotnull,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from smeltery.operators.joins import lookup_join, with_totals
from smeltery.operators.quantiles import order_statistics
from smeltery.operators.ranking import with_row_numbers
from smeltery.signs.pixels import NUM_PIXELS, MAX_PIXEL_VALUE
from smeltery.sources.raw import read_raw

SCHEMA = "image_id bigint, origin string, label int, session_id bigint, frame_no int, pixels array<int>"
SEED = 42
VALIDATION_FRACTION = 0.2
TRAIN, VALIDATION = "train", "validation"

# Hashes are uniform 64-bit values, so their top 16 bits split each label into even buckets.
_HASH_BUCKET_BITS = 48


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``sign_images`` from a folder of raw tables."""
    return read_raw(spark, folder, "sign_images", SCHEMA)


def filter_valid_images(images: DataFrame, *origins: str) -> DataFrame:
    """Keep images from the given origins that have a full-size pixel array with no nulls."""
    is_complete = (array_size("pixels") == NUM_PIXELS) & forall("pixels", isnotnull)
    return images.filter(col("origin").isin(*origins) & is_complete)


def filter_training_images(images: DataFrame) -> DataFrame:
    """Keep valid, labelled training images."""
    return filter_valid_images(images.filter(isnotnull("label")), "train")


def get_class_counts(labelled_df: DataFrame) -> dict[int, int]:
    """Return the image count per label, sorted by label; raise if there is no training data."""
    counts = labelled_df.groupBy("label").count().orderBy("label").collect()
    if not counts:
        raise ValueError("there are no usable, labelled training pictures")
    return dict(counts)


def label_to_letter(label: Column) -> Column:
    """Map labels 0-25 to the letters A-Z and any other label to null."""
    return when(label.between(0, 25), char(label + ord("A")))


def label_distribution(images: DataFrame) -> DataFrame:
    """Return the count and percentage of training images per label, including invalid images."""
    counts = (
        images.filter("origin = 'train' AND label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("image_count"))
    )
    share_pct = col("image_count") * 100 / counts.select(F.sum("image_count")).scalar()
    return counts.select(
        "label",
        label_to_letter(col("label")).alias("letter"),
        "image_count",
        share_pct.alias("share_pct"),
    )


def stratified_split(
    labelled_df: DataFrame,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset`` and ``class_index``, holding out exactly ``validation_fraction`` of each label.

    Within each label, the images with the lowest ID hashes are held out. Only the threshold hash
    has to be found, which avoids a full sort of each label's rows.
    """
    id_hash = xxhash64(lit(seed), "image_id")

    def get_threshold_positions(group_size: Column) -> dict[str, Column]:
        return {
            "first_trained": least(
                F.round(group_size * validation_fraction), group_size - 1
            )
        }

    thresholds = order_statistics(
        labelled_df, id_hash, get_threshold_positions, ["label"], _HASH_BUCKET_BITS
    )
    classes = with_row_numbers(
        thresholds.drop("group_size"), {"class_number": [asc("label")]}
    )
    subset = when(id_hash < col("first_trained"), VALIDATION).otherwise(TRAIN)
    class_count = classes.select(count("*").cast("int").alias("class_count"))
    return with_totals(
        lookup_join(labelled_df, classes, "label", "inner"), class_count
    ).select(
        *labelled_df.columns,
        subset.alias("subset"),
        (col("class_number") - 1).cast("int").alias("class_index"),
        "class_count",
    )


def encode(split_df: DataFrame) -> DataFrame:
    """Add ``one_hot`` labels and ``scaled_pixels`` in [0, 1] to a ``stratified_split`` result."""
    class_indices = sequence(lit(0), col("class_count") - 1)
    return split_df.withColumns(
        {
            "one_hot": transform(
                class_indices, lambda i: (i == col("class_index")).cast("int")
            ),
            "scaled_pixels": transform("pixels", lambda pixel: pixel / MAX_PIXEL_VALUE),
        }
    )
