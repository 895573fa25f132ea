"""File utilities for any storage the cluster can reach, built on the Hadoop FileSystem API."""

import re
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder."""

    path: str
    name: str
    is_folder: bool


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder or storage prefix."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if not name.startswith(("_", ".")):
            entries.append(FileEntry(path, name, status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """List partition folder names, such as ``year=2024``."""
    return [e.name for e in list_folder(spark, folder) if e.is_folder and "=" in e.name]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder; the destination must not exist."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if a folder about to be overwritten contains anything other than Spark output."""
    for entry in list_folder(spark, folder) if exists(spark, folder) else []:
        if not (
            "=" in entry.name if entry.is_folder else entry.name.startswith("part-")
        ):
            raise FileExistsError(
                f"{folder} is not a table to replace: it holds {entry.name}"
            )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
