"""SparkSession creation and configuration for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the legacy INT96 encoding, microsecond timestamps carry min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column slows down plan construction for wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 16

_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    # Loading Spark's classes would otherwise trigger repeated full GCs.
    "-XX:MetaspaceSize=512m",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("smeltery")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given cores and driver memory."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings that jobs require to any session, including external ones.

    Sets the time zone to UTC and allows duplicate JSON keys, keeping the last value. Unless already
    configured, partition discovery is limited to about one task per core instead of Spark's default
    of one task per partition.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM_KEY, max(cores, _MIN_LISTING_PARALLELISM))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
