"""Incrementally maintain cleaned ratings and their daily totals from a stream of raw ratings.

Rows can arrive arbitrarily late, so a watermark could never evict streaming state. Instead, each
batch is appended to a log and merged on read, so its write cost depends only on its own size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_seconds, to_date
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.dates import today
from smeltery.operators.dedupe import first_per_key
from smeltery.ratings import activity, events, facts
from smeltery.sources.deltas import DeltaLog
from smeltery.sources.files import join_path
from smeltery.sources.scratch import materialize
from smeltery.streaming import batches

_MERGE_KEY = ("rating_date", *events.RATING_KEY)
_RECEIVED_SCHEMA = (
    "rating_date date, user_id bigint, movie_id bigint, timestamp_unix bigint, rating double, "
    "times_received bigint"
)
_DAILY_TOTALS_SCHEMA = (
    "rating_date date, daily_ratings bigint, daily_active_users bigint, positive_ratings bigint, "
    "negative_ratings bigint, daily_avg_rating double, batch_id bigint"
)


class RatingUpserter:
    """Upserts batches of raw ratings into one row per user, movie and timestamp.

    The highest raw rating per key is retained even if invalid, because it must still supersede
    lower ratings that arrive later. Ratings dated after ``as_of`` are excluded; if ``as_of`` is
    not set, each batch uses the current date.
    """

    def __init__(self, spark: SparkSession, target: str, as_of: date | None = None):
        path = join_path(target, "received_ratings")
        self._received = DeltaLog(
            spark, path, _RECEIVED_SCHEMA, _merge_ratings, _MERGE_KEY
        )
        self._progress = join_path(target, "_ratings_progress")
        self._as_of = as_of

    def start(
        self, source: batches.StreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of raw ratings, resuming from the last checkpoint."""
        return batches.start(source, self.handle, self._progress, interval)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replaying a batch is idempotent."""
        self._received.append(self._changes(batch_df), batch_id)

    def ratings(self) -> DataFrame:
        """Return the current valid ratings, including ``times_received``."""
        return _get_valid_ratings(self._received.read())

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        rating_date = to_date(timestamp_seconds("timestamp_unix"))
        valid_key_df = batch_df.filter(events.has_valid_key(self._as_of or today()))
        return _merge_ratings(
            valid_key_df.withColumns(
                {"rating_date": rating_date, "times_received": lit(1)}
            )
        )


class DailyActivity(RatingUpserter):
    """Upserts ratings and maintains their daily totals.

    A late row can replace or remove a rating that was already counted, so the dates affected by a
    batch are recomputed from their merged ratings rather than incremented.
    """

    def __init__(self, spark: SparkSession, target: str, as_of: date | None = None):
        super().__init__(spark, join_path(target, "daily_state"), as_of)
        path = join_path(target, "daily_activity")
        self._days = DeltaLog(
            spark,
            path,
            _DAILY_TOTALS_SCHEMA,
            _get_latest_daily_totals,
            ("rating_date",),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and recompute the totals for the affected dates."""
        changes_df = materialize(self._changes(batch_df))
        self._received.append(changes_df, batch_id)
        dates_df = changes_df.select("rating_date").distinct()
        # Filter on literals (at most one per calendar day) so the scan can prune other dates.
        date_literals = "".join(f", DATE '{day}'" for (day,) in dates_df.collect())
        affected_df = self._received.read().filter(
            f"rating_date IN (NULL{date_literals})"
        )
        daily_df = activity.daily(
            facts.ratings(_get_valid_ratings(affected_df)), few_days=True
        ).withColumnsRenamed(
            {f"daily_{name}": name for name in ("positive_ratings", "negative_ratings")}
        )
        # A date with no ratings left gets a tombstone row of nulls that supersedes earlier totals.
        totals_df = dates_df.join(daily_df, "rating_date", "left")
        self._days.append(totals_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def days(self) -> DataFrame:
        """Return one row of totals for each date that has valid ratings."""
        return self._days.read().filter("daily_ratings > 0").drop("batch_id")


def _merge_ratings(received: DataFrame) -> DataFrame:
    return received.groupBy(*_MERGE_KEY).agg(
        F.max("rating").alias("rating"), F.sum("times_received").alias("times_received")
    )


def _get_valid_ratings(merged_df: DataFrame) -> DataFrame:
    return events.with_calendar_columns(
        merged_df.filter(col("rating").between(*events.RATING_RANGE))
    )


def _get_latest_daily_totals(totals: DataFrame) -> DataFrame:
    return first_per_key(totals, ["rating_date"], [desc("batch_id")])
