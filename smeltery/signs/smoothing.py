"""Smooth per-frame predictions with a sliding-window majority vote within each camera session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_size,
    asc,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from smeltery.operators.ranking import with_row_numbers

BUFFER_FRAMES, LEAST_VOTES = 10, 5
FRAMES_PER_BLOCK = 10_000

FRAME_ORDER = ("frame_no", "image_id")


def smooth_predictions(
    frames: DataFrame, block_size: int = FRAMES_PER_BLOCK
) -> DataFrame:
    """Add ``smoothed_label`` and ``smoothed_confidence`` to frames with a raw label and confidence.

    Sessions can be very long, so frames are partitioned into fixed-size blocks to avoid skew. The
    last frames of each block are replicated to the next, where they only fill the sliding window.
    """
    if block_size < BUFFER_FRAMES:
        raise ValueError(f"a block needs at least {BUFFER_FRAMES} frames")
    order = {"position": [asc(name) for name in ("session_id", *FRAME_ORDER)]}
    primary_block, last_block = (
        floor((col("position") + offset) / block_size)
        for offset in (0, BUFFER_FRAMES - 1)
    )
    window = (
        Window.partitionBy("block", "session_id")
        .orderBy("position")
        .rowsBetween(1 - BUFFER_FRAMES, Window.currentRow)
    )
    buffer = col("buffer")
    votes = when(array_size(buffer) >= LEAST_VOTES, buffer).otherwise(
        F.slice(buffer, -1, 1)
    )
    return (
        with_row_numbers(frames, order)
        .withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn(
            "buffer", collect_list(struct("raw_label", "confidence")).over(window)
        )
        .filter(col("block") == primary_block)
        .withColumn("buffer", votes)
        .withColumn("winner", _majority_vote(buffer))
        .select(*frames.columns, "winner.smoothed_label", "winner.smoothed_confidence")
    )


def _majority_vote(votes: Column) -> Column:
    """Return the most frequent label and its mean confidence, breaking ties by lowest label."""

    def aggregate_votes(label: Column) -> Column:
        confidences = F.filter(votes, lambda vote: vote.raw_label == label).confidence
        vote_count = array_size(confidences)
        mean = aggregate(confidences, lit(0.0), lambda acc, x: acc + x) / vote_count
        return struct(
            (-vote_count).alias("rank"),
            label.alias("smoothed_label"),
            mean.alias("smoothed_confidence"),
        )

    return array_min(transform(array_distinct(votes.raw_label), aggregate_votes))
