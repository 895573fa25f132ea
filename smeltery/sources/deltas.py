"""A merge-on-read delta log, so the cost of an update depends only on the changed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources import files

_COMPACTION_FAN_IN = 16
_COMPACTION_LEVELS = 7
# Holds the entry's batch ID. Written last, so it also serves as the commit marker.
_BATCH_MARKER_FILE = "_batch"
_NO_BATCH = -1


@dataclass(frozen=True)
class DeltaLog:
    """Numbered Parquet folders whose rows are combined by ``merge``, which must be associative.

    Compaction is tiered: every 16th entry compacts the previous 15, every 256th the previous 15
    compacted entries, and so on. Over n updates, a row is rewritten log n times and a reader opens
    O(log n) folders. Superseded entries are never read again. Files are sorted by ``cluster_by``,
    so a filter on those columns skips most of them.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    cluster_by: tuple[str, ...]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append an entry, skipping micro-batches that are already committed."""
        count = self._count()
        if batch_id is not None and count and batch_id <= int(self._batch(count)):
            return
        entry_id = count + 1
        ids_to_compact = sorted(
            set(_live_entries(count)) - set(_live_entries(entry_id))
        )
        existing_df = self._rows(ids_to_compact)
        entry_df = df.to(existing_df.schema)
        if ids_to_compact:
            entry_df = self.merge(existing_df.union(entry_df)).repartitionByRange(
                *self.cluster_by
            )
        folder = self._folder(entry_id)
        entry_df.sortWithinPartitions(*self.cluster_by).write.parquet(
            folder, mode="overwrite"
        )
        marker = str(_NO_BATCH if batch_id is None else batch_id)
        files.write_text_file(
            self.spark, files.join_path(folder, _BATCH_MARKER_FILE), marker
        )

    def exists(self) -> bool:
        """Return whether the log has a committed entry."""
        return self._count() > 0

    def read(self) -> DataFrame:
        """Merge all committed entries; filters on the merge key are pushed down to the scan."""
        return self.merge(self._rows(_live_entries(self._count())))

    def _rows(self, entry_ids: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, entry_ids)
        )

    def _count(self) -> int:
        """Count the committed entries without listing the folder."""
        count = 0
        for level in reversed(range(_COMPACTION_LEVELS)):
            while self._batch(count + _COMPACTION_FAN_IN**level):
                count += _COMPACTION_FAN_IN**level
        return count

    def _batch(self, entry_id: int) -> str | None:
        return files.read_text_file(
            self.spark, files.join_path(self._folder(entry_id), _BATCH_MARKER_FILE)
        )

    def _folder(self, entry_id: int) -> str:
        return files.join_path(self.path, f"entry-{entry_id}")


def _live_entries(count: int) -> list[int]:
    """Return the IDs among the first ``count`` entries that compaction has not superseded."""
    entry_ids = [0]
    for level in reversed(range(_COMPACTION_LEVELS)):
        entry_ids += range(
            entry_ids[-1] + _COMPACTION_FAN_IN**level,
            count + 1,
            _COMPACTION_FAN_IN**level,
        )
    return entry_ids[1:]
