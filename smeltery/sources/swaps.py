"""Replace a folder, or some of its partitions, only after the new data is fully written.

New data is staged next to the folder, under ``_<name>.swaps/<time>/new``. Writing a manifest commits
the swap, which is then applied by renaming; replaced data is kept in ``old``. The next writer
completes an interrupted swap. Until then, readers use the manifest to locate the data.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

from smeltery.sources import files

# Sentinel partition name that refers to the entire folder.
WHOLE_FOLDER = ""


@dataclass(frozen=True)
class Swap:
    """A staged change that adds or replaces ``arriving`` partitions and drops ``leaving`` ones."""

    spark: SparkSession
    folder: str
    name: str
    arriving: Sequence[str] = ()
    leaving: Sequence[str] = ()

    @classmethod
    def pending(cls, spark: SparkSession, folder: str) -> Self | None:
        """Return the committed but unfinished swap, if any."""
        manifest_json = files.read_text_file(
            spark, _get_swap_path(spark, folder, "pending.json")
        )
        return (
            cls(spark, folder, **json.loads(manifest_json)) if manifest_json else None
        )

    @property
    def staged(self) -> str:
        """The staging path for the new data."""
        return _get_swap_path(self.spark, self.folder, self.name, "new")

    def waiting(self) -> list[str]:
        """Return the incoming partitions that are still in staging."""
        spark, staging_path = self.spark, self.staged
        return [
            partition
            for partition in self.arriving
            if files.exists(spark, files.join_path(staging_path, partition))
        ]

    def finish(self) -> None:
        """Apply the remaining renames. Safe to retry after an interruption."""
        staging_path = self.staged
        backup_path = _get_swap_path(self.spark, self.folder, self.name, "old")
        for partition in (*self.leaving, *self.waiting()):
            target_path = files.join_path(self.folder, partition)
            if files.exists(self.spark, target_path):
                files.move(
                    self.spark, target_path, files.join_path(backup_path, partition)
                )
            if partition not in self.leaving:
                files.move(
                    self.spark, files.join_path(staging_path, partition), target_path
                )
        files.write_text_file(
            self.spark, _get_swap_path(self.spark, self.folder, "pending.json"), ""
        )


def recover_pending_swap(spark: SparkSession, folder: str) -> None:
    """Complete the folder's last swap if it was interrupted."""
    if swap := Swap.pending(spark, folder):
        swap.finish()


def write_and_swap(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], None],
    partitions: Sequence[str] = (WHOLE_FOLDER,),
) -> None:
    """Call ``write_fn`` on a staging path, then swap its output into ``folder``.

    Any of ``partitions`` that it does not write are dropped. If the write fails, nothing changes.
    """
    recover_pending_swap(spark, folder)
    files.require_replaceable(spark, folder)
    swap_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = Swap(spark, folder, swap_name).staged
    write_fn(staging_path)
    incoming = (
        [WHOLE_FOLDER]
        if WHOLE_FOLDER in partitions
        else files.list_partition_folders(spark, staging_path)
    )
    manifest = {
        "name": swap_name,
        "arriving": incoming,
        "leaving": sorted(set(partitions) - set(incoming)),
    }
    files.write_text_file(
        spark, _get_swap_path(spark, folder, "pending.json"), json.dumps(manifest)
    )
    Swap(spark, folder, **manifest).finish()


def _get_swap_path(spark: SparkSession, folder: str, *names: str) -> str:
    parent, _, folder_name = files.qualify_path(spark, folder).rpartition("/")
    return files.join_path(parent, f"_{folder_name}.swaps", *names)
