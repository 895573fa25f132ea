"""Cross-document line deduplication using a sharded minimal perfect hash.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased; keys are compared by a 128-bit hash. Duplicate lines are kept only in their *owner*,
the document with the smallest id that contains the key.

A null or empty text counts as one empty line, and texts are never truncated. Each row counts as a
document, but rows with the same id share ownership. A row with a null id is never an owner, and
lines that appear only in such rows are kept. Empty input produces empty output. Other columns are
not read, so their names do not matter.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    md5,
    pmod,
    sequence,
    split,
    struct,
    transform,
    unhex,
)

from smeltery.functions.text import null_to_empty
from smeltery.llm.arrays import to_list_array
from smeltery.llm.perfect_hash import PerfectHash
from smeltery.llm.runtime import salt_by_key, store
from smeltery.operators.joins import lookup_join
from smeltery.shipping import prepare_python_tasks

_SHARD_SCHEMA = (
    "shard long, level_words array<int>, bits binary, "
    "fingerprints binary, counts binary, owners binary"
)
_LINE_SCHEMA = (
    "id long, text_key binary, number int, is_first boolean, high long, low long"
)


@dataclass(frozen=True)
class LineIndex:
    """Index of the ``size`` keys that occur in two or more documents, stored as one row per shard.

    Each shard holds a perfect hash and, per slot, a 64-bit fingerprint, a document count and the
    owner id: about 18 bytes per key. Keys seen once need no slot, as the fingerprint check rejects
    them.
    """

    shards: DataFrame
    shard_count: int
    size: int
    min_chars: int


def build_line_index(
    documents: DataFrame,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_keys: int = 65_536,
) -> LineIndex:
    """Count documents per key of at least ``min_chars`` code points and index the duplicates."""
    duplicate_keys = store(
        _explode_line_hashes(
            _select_texts(documents, id_column, text_column), min_chars
        )
        .filter("is_first")
        .groupBy("high", "low")
        .agg(count("*").alias("documents"), F.min("id").alias("owner"))
        .filter("documents > 1 AND owner IS NOT NULL")
    )
    key_count = duplicate_keys.count()
    shard_count = max(1, math.ceil(key_count / shard_keys))
    shards = (
        duplicate_keys.withColumn("shard", pmod("high", lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(_build_index_shard, _SHARD_SCHEMA)
    )
    return LineIndex(store(shards), shard_count, key_count, min_chars)


def drop_repeated_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_keys: int = 2_000_000,
    lane_probes: int = 250_000,
) -> DataFrame:
    """Return each row's integer id, ``n_lines``, ``n_dropped`` and deduplicated text.

    A line is dropped if its key occurs in at least ``min_documents`` documents and is owned by
    another document. An index of up to ``broadcast_keys`` keys (about 40 MB) is broadcast to avoid
    shuffling the documents. For a larger index, line hashes are shuffled to their shards and salted
    into tasks of ``lane_probes`` rows, which spreads hot keys across shard replicas. Both
    strategies return the same rows.
    """
    texts = _select_texts(documents, id_column, text_column)
    if index.size <= broadcast_keys:
        flagged_df = _probe_by_broadcast(texts, index, min_documents)
    else:
        flagged_df = _probe_by_shuffle(texts, index, min_documents, lane_probes)
    lines = col("lines")
    kept_line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), "dropped")
    return flagged_df.withColumn("lines", split("text", "\n")).select(
        col("id").alias(id_column),
        F.size(lines).cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        array_join(transform(kept_line_numbers, lambda i: lines[i]), "\n").alias(
            text_column
        ),
    )


@dataclass(frozen=True)
class _Shard:
    slots_of: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def read(cls, row: Mapping) -> Self:
        owners = np.frombuffer(row["owners"], "<i8")
        return cls(
            PerfectHash(row["level_words"], np.frombuffer(row["bits"], "<u8")),
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], f"<u{len(row['counts']) // len(owners)}"),
            owners,
        )

    def drops(self, lines: pa.Table, min_documents: int) -> np.ndarray:
        """Return a mask of lines that meet ``min_documents`` and are owned by another document."""
        high, low = _hash_halves(lines)
        slots = self.slots_of.slots(high, low)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        ids = lines["id"]
        is_owner = ids.is_valid().to_numpy() & (
            ids.fill_null(0).to_numpy() == self.owners[slots]
        )
        return is_indexed & (self.counts[slots] >= min_documents) & ~is_owner


def _build_index_shard(keys: pa.Table) -> pa.Table:
    high, low = _hash_halves(keys)
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = keys["documents"].to_numpy()[slot_order]
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "level_words": pa.array([perfect_hash.level_words], pa.list_(pa.int32())),
            "bits": [perfect_hash.bits.tobytes()],
            "fingerprints": [low[slot_order].tobytes()],
            "counts": [counts.astype(np.min_scalar_type(counts.max())).tobytes()],
            "owners": [keys["owner"].to_numpy()[slot_order].tobytes()],
        }
    )


def _probe_by_broadcast(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``dropped`` line numbers by broadcasting all shards to every executor."""
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        {row["shard"]: _Shard.read(row) for row in index.shards.toArrow().to_pylist()}
    )
    shard_count = index.shard_count
    min_chars = index.min_chars

    @arrow_udf("array<int>")
    def find_lines_to_drop(ids: pa.Array, batch: pa.Array) -> pa.Array:
        lines = _hash_lines(ids, batch, min_chars)
        shard_ids = lines["high"].to_numpy() % shard_count
        drop_mask = np.zeros(len(lines), bool)
        for shard_id, shard in broadcast_shards.value.items():
            probe_idx = np.flatnonzero(shard_ids == shard_id)
            drop_mask[probe_idx] = shard.drops(lines.take(probe_idx), min_documents)
        rows, line_numbers = (
            lines[name].to_numpy()[drop_mask] for name in ("row", "number")
        )
        return to_list_array(
            line_numbers, np.searchsorted(rows, np.arange(len(batch) + 1))
        )

    return texts.withColumn("dropped", find_lines_to_drop("id", "text"))


def _probe_by_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int, lane_probes: int
) -> DataFrame:
    """Add the ``dropped`` line numbers by shuffling each line hash to a replica of its shard."""

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        for row in shard.to_pylist():
            drop_mask = _Shard.read(row).drops(lines, min_documents)
        return lines.filter(drop_mask).select(["id", "text_key", "number"])

    shard_id = pmod("high", lit(index.shard_count))
    salted_probes = salt_by_key(
        _explode_line_hashes(texts, index.min_chars).withColumn("shard", shard_id),
        "shard",
        lane_probes,
    )
    dropped_lines = (
        salted_probes.rows.groupBy("shard", "lane")
        .cogroup(
            salted_probes.lanes.join(index.shards, "shard").groupBy("shard", "lane")
        )
        .applyInArrow(probe_shard, "id long, text_key binary, number int")
        .groupBy(struct("id", "text_key").alias("document"))
        .agg(collect_set("number").alias("dropped"))
    )
    keyed_df = texts.withColumn("document", struct("id", _text_key()))
    flagged_df = lookup_join(keyed_df, dropped_lines, "document")
    return flagged_df.withColumn("dropped", coalesce("dropped", array()))


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    prepare_python_tasks(documents.sparkSession)
    selected_df = documents.select(
        col(id_column).cast("long"), null_to_empty(text_column)
    )
    return selected_df.toDF("id", "text")


def _text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return unhex(md5("text")).alias("text_key")


def _explode_line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_lines(batch["id"], batch["text"], min_chars)
            keys = batch["text_key"].take(lines["row"].combine_chunks())
            yield from lines.set_column(1, "text_key", keys).to_batches()

    return texts.select("*", _text_key()).mapInArrow(hash_batches, _LINE_SCHEMA)


def _hash_lines(ids: pa.Array, texts: pa.Array, min_chars: int) -> pa.Table:
    """Hash each line whose key has at least ``min_chars`` code points, returning one row per line.

    ``is_first`` marks the first occurrence of a key within its text.
    """
    rows = []
    line_numbers = []
    is_first = []
    digests = []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        first_line_by_digest: dict[bytes, int] = {}
        # On bytes, lower() and strip() only affect A-Z and ASCII whitespace.
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_chars:
                digest = xxhash.xxh3_128_digest(key)
                rows.append(row)
                line_numbers.append(line_number)
                is_first.append(
                    first_line_by_digest.setdefault(digest, line_number) == line_number
                )
                digests.append(digest)
    halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return pa.table(
        {
            "id": ids.take(pa.array(rows, pa.int32())),
            "row": pa.array(rows, pa.int32()),
            "number": pa.array(line_numbers, pa.int32()),
            "is_first": pa.array(is_first, pa.bool_()),
            "high": halves[:, 0],
            "low": halves[:, 1],
        }
    )


def _hash_halves(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return keys["high"].to_numpy().view(np.uint64), keys["low"].to_numpy().view(
        np.uint64
    )
