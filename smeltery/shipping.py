"""Distribute this package to the executors for the few jobs that run Python inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.sources import files
from smeltery.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "smeltery-library.zip"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application."""
    # A package imported from an archive was submitted with --py-files, so the executors have it.
    if not _PACKAGE_DIR.is_dir():
        return
    with _ship_lock:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            path = files.qualify_path(
                spark, files.join_path(get_application_folder(spark), _ARCHIVE_NAME)
            )
            files.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(path)


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to about 4 MB, unless a limit is already set.

    Text and image operators use a multiple of their batch size in memory, so batches are limited
    by bytes as well as by row count. An oversized row gets its own batch and is never split.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
