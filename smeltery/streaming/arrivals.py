"""Clean each ratings CSV file once, as it lands under a monitored prefix."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.functions.dates import today
from smeltery.operators.joins import lookup_join
from smeltery.ratings import events
from smeltery.ratings.bronze import HEADER_ALIASES, SOURCES
from smeltery.sources.files import join_path
from smeltery.sources.scratch import materialize
from smeltery.streaming import batches
from smeltery.streaming.log import BatchLog

_KEY_SCHEMA = (
    "source_file string, user_id bigint, movie_id bigint, timestamp_unix bigint"
)
_CLEAN_SCHEMA = (
    f"{_KEY_SCHEMA}, rating decimal(2,1), rating_datetime timestamp, rating_date date, "
    "rating_year int, rating_month int, rating_day int, rating_day_of_week string"
)
_REJECTED_SCHEMA = (
    f"{_KEY_SCHEMA}, rating double, unreadable_line string, duplicate_rank bigint, "
    "data_quality_status string"
)
_BYTE_ORDER_MARK = "\ufeff"


def read_ratings_stream(
    spark: SparkSession, prefix: str, files_per_batch: int = batches.FILES_PER_BATCH
) -> batches.StreamSource:
    """Stream raw ratings from the CSV files under a prefix, tagged with their ``source_file``.

    Columns are matched by each file's header, in any order. Malformed input never fails the stream:
    an unparseable value becomes null, as do all values of a line with the wrong field count or an
    unrecognized header. The raw line is preserved in ``unreadable_line``.
    """
    raw_df = batches.create_file_stream_reader(
        spark, "value string", files_per_batch
    ).text(prefix, pathGlobFilter="*.[cC][sS][vV]")
    lines_df = raw_df.filter("value != ''").selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    return batches.StreamSource(lines_df, _parse_csv_by_header)


def _parse_csv_by_header(batch: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SOURCES["ratings"].schema)
    # A single shuffle balances the lines across tasks and is reused for header extraction.
    lines_df = batch.withColumn("serial", monotonically_increasing_id()).hint(
        "rebalance", "line"
    )
    position = struct("block", "serial")
    aliases = create_map(
        *(lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    raw_header = _split_csv_line(min_by("line", position))
    header = transform(raw_header, lambda name: coalesce(aliases[name], name))
    headers_df = lines_df.groupBy("source_file").agg(
        F.min(position).alias("top"), header.alias("header")
    )

    is_valid_header = sort_array("header") == lit(sorted(schema.names))
    field_map = when(
        is_valid_header & (size("fields") == len(schema)),
        map_from_arrays("header", "fields"),
    )
    raw_values = {column.name: col("texts")[column.name] for column in schema}
    typed_values = {
        column.name: raw_values[column.name].try_cast(column.dataType)
        for column in schema
    }
    cast_failures = array(
        *((raw_values[name] != "") & typed_values[name].isNull() for name in raw_values)
    )
    unreadable_line = when(
        isnull("texts") | array_contains(cast_failures, True), col("line")
    )
    return (
        # Safe to broadcast: a batch has at most ``files_per_batch`` headers, regardless of file size.
        lookup_join(lines_df, broadcast(headers_df), "source_file", "inner")
        .filter((position != col("top")) | ~is_valid_header)
        .withColumn("fields", _split_csv_line(col("line")))
        .withColumn("texts", field_map)
        .withColumns({**typed_values, "unreadable_line": unreadable_line})
        .select(*schema.names, "source_file", "unreadable_line")
    )


def _split_csv_line(line: Column) -> Column:
    # Column names and numeric values never contain commas, so trimming quotes is enough.
    return transform(
        split(line, ","), lambda field: btrim(field, lit(f' "{_BYTE_ORDER_MARK}'))
    )


class ArrivalCleaner:
    """Validates each file independently and routes its rows to ``cleaned`` or ``rejected``.

    Ratings dated after ``as_of`` are rejected. If it is unset, each batch uses the current date.
    """

    def __init__(self, spark: SparkSession, target: str, as_of: date | None = None):
        self.cleaned = BatchLog(spark, join_path(target, "cleaned"), _CLEAN_SCHEMA)
        self.rejected = BatchLog(spark, join_path(target, "rejected"), _REJECTED_SCHEMA)
        self._progress = join_path(target, "_arrivals_progress")
        self._as_of = as_of

    def start(
        self, source: batches.StreamSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start cleaning files from ``read_ratings_stream``, resuming from the checkpoint."""
        return batches.start(source, self.handle, self._progress, trigger_interval)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Clean one micro-batch of complete files."""
        as_of = self._as_of or today()
        audited_df = events.audit_ratings(
            batch, as_of, within=["source_file"], carried=["unreadable_line"]
        )
        is_valid = col("data_quality_status") == events.VALID
        flagged_df = materialize(
            audited_df.withColumn("valid", is_valid), split_by="valid"
        )
        valid_df = flagged_df.filter("valid").select(
            "source_file", *events.RATING_KEY, "rating"
        )
        self.cleaned.write(events.with_calendar_columns(valid_df), batch_id)
        self.rejected.write(
            flagged_df.filter("NOT valid").drop("is_duplicate", "valid"), batch_id
        )

    def report(self) -> DataFrame:
        """Summarize the outputs per source file: row counts and the time range of clean ratings."""
        rating_datetime = col("rating_datetime")
        return (
            self.cleaned.read()
            .select("source_file", rating_datetime)
            .unionByName(
                self.rejected.read().select("source_file"), allowMissingColumns=True
            )
            .groupBy("source_file")
            .agg(
                count("*").alias("rows_received"),
                count(rating_datetime).alias("rows_clean"),
                count_if(rating_datetime.isNull()).alias("rows_rejected"),
                F.min(rating_datetime).alias("first_rating_at"),
                F.max(rating_datetime).alias("last_rating_at"),
            )
        )
