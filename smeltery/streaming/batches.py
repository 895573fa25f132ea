"""Process a file stream in micro-batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from smeltery.session import prepare_session
from smeltery.sources.scratch import short_lived

FILES_PER_BATCH = 1000


class StreamSource(NamedTuple):
    """A streaming DataFrame and the function that parses each micro-batch into a job's input."""

    stream: DataFrame
    parse: Callable[[DataFrame], DataFrame] = lambda batch: batch


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively."""
    prepare_session(spark)
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def start(
    source: StreamSource,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its ID, resuming from ``checkpoint_dir``.

    By default, the query stops once all available files are processed. With a ``trigger_interval``
    such as ``'1 minute'``, it keeps polling. After a restart, Spark may replay the last batch with
    the same ID, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived(batch.sparkSession):
            batch_handler(source.parse(batch), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = source.stream.writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
