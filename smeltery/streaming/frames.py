"""Score streaming camera frames and smooth their predictions, allowing out-of-order arrival.

Each batch appends new and updated results to a log, where the latest entry per frame takes
precedence. A second log stores each session's trailing frames, which is enough for in-order data;
session history is read only for late-arriving frames. Tasks hold no session state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.dedupe import first_per_key, top_per_key
from smeltery.operators.joins import lookup_join
from smeltery.signs import images
from smeltery.signs.models import Ranker
from smeltery.signs.smoothing import BUFFER_FRAMES, FRAME_ORDER, smooth_predictions
from smeltery.sources.deltas import DeltaLog
from smeltery.sources.files import join_path
from smeltery.sources.scratch import materialize
from smeltery.streaming import batches

_FRAME_SCHEMA = (
    "image_id bigint, session_id bigint, frame_no int, raw_label int, confidence double"
)
_RESULT_SCHEMA = (
    f"{_FRAME_SCHEMA}, smoothed_label int, smoothed_confidence double, batch_id bigint"
)
_FRAME_KEY = ("session_id", *FRAME_ORDER)


def read_frames_stream(
    spark: SparkSession, folder: str, files_per_batch: int = batches.FILES_PER_BATCH
) -> batches.StreamSource:
    """Stream images from the Parquet files that land in a folder."""
    return batches.StreamSource(
        batches.create_file_stream_reader(
            spark, images.SCHEMA, files_per_batch
        ).parquet(folder)
    )


class FrameSmoother:
    """Predicts a sign for each camera frame and smooths it over a trailing window of frames."""

    def __init__(self, spark: SparkSession, target: str, scorer: Ranker):
        results = join_path(target, "smoothed_frames")
        tails = join_path(target, "last_frames")
        self._results = DeltaLog(
            spark, results, _RESULT_SCHEMA, _get_latest_results, _FRAME_KEY
        )
        self._tails = DeltaLog(
            spark, tails, _FRAME_SCHEMA, _get_trailing_frames, _FRAME_KEY
        )
        self._progress = join_path(target, "_frames_progress")
        self._scorer = scorer

    def start(
        self, frames: batches.StreamSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing the image stream, resuming from the checkpoint."""
        return batches.start(frames, self.handle, self._progress, trigger_interval)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Score and smooth a micro-batch, and recompute stored frames whose windows it affects."""
        frames = images.filter_valid_images(batch, "camera").dropna(
            subset=["session_id", "frame_no"]
        )
        incoming_df = materialize(
            self._scorer.rank(frames)
            .filter("score_rank = 1")
            .withColumnRenamed("predicted_label", "raw_label")
            .select(
                *_FRAME_KEY, "raw_label", "confidence", lit(True).alias("is_affected")
            )
        )
        neighbours_df = self._neighbours(incoming_df).select(*incoming_df.columns)
        smoothed_df = smooth_predictions(neighbours_df.union(incoming_df)).filter(
            "is_affected"
        )
        # Write results first, so a retry with uncommitted results never reads its own frames back.
        self._results.append(
            smoothed_df.withColumn("batch_id", lit(batch_id)), batch_id
        )
        self._tails.append(_get_trailing_frames(incoming_df), batch_id)

    def frames(self) -> DataFrame:
        """Return all processed frames with their raw and smoothed predictions."""
        return self._results.read().drop("confidence", "batch_id")

    def _neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """Return stored frames in each session's incoming range, plus one window on either side."""
        position = struct(*FRAME_ORDER)
        is_before = position < col("first")
        is_after = position > col("last")
        bounds_df = incoming_df.groupBy("session_id").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
        trailing_df = materialize(_read_session_rows(self._tails, bounds_df))
        late_sessions_df = (
            trailing_df.filter(~is_before).select(*bounds_df.columns).distinct()
        )
        if late_sessions_df.isEmpty():
            return trailing_df.withColumn("is_affected", lit(False))

        history_df = _read_session_rows(self._results, late_sessions_df).select(
            *trailing_df.columns
        )
        stored_df = trailing_df.join(late_sessions_df, "session_id", "anti").union(
            history_df
        )
        stored_df = stored_df.withColumn("is_affected", ~is_before)
        nearest_first = [when(is_before, position).desc(), position.asc()]
        group_cols = ["session_id", "is_affected"]
        adjacent_df = top_per_key(
            stored_df.filter(is_before | is_after),
            group_cols,
            nearest_first,
            BUFFER_FRAMES - 1,
        )
        return stored_df.filter(~is_before & ~is_after).union(adjacent_df)


def _read_session_rows(log: DeltaLog, sessions_df: DataFrame) -> DataFrame:
    # Literal bounds enable predicate pushdown, so the scan skips the row groups of old sessions.
    min_id, max_id = sessions_df.agg(F.min("session_id"), F.max("session_id")).first()
    in_range_df = log.read().filter(col("session_id").between(min_id, max_id))
    return lookup_join(in_range_df, sessions_df, "session_id", "inner")


def _get_latest_results(results: DataFrame) -> DataFrame:
    return first_per_key(results, _FRAME_KEY, [desc("batch_id")])


def _get_trailing_frames(frames: DataFrame) -> DataFrame:
    return top_per_key(
        frames, ["session_id"], [*map(desc, FRAME_ORDER)], BUFFER_FRAMES - 1
    )
