"""Exact deduplication as a stateful stream over Parquet files, using only Spark built-ins.

Texts are duplicates if they are identical after lowercasing A-Z. Nulls are treated as empty, and
texts are never truncated. Exactly one row per group is kept: the one with the largest id, where
null ids sort lowest and ties go to the row stored last. Empty input produces empty output. Other
columns are not read, so their names do not matter.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery.functions.text import null_to_empty
from smeltery.llm.columns import ascii_lower
from smeltery.llm.locators import locator, filter_by_locators
from smeltery.llm.runtime import store
from smeltery.operators.joins import lookup_join
from smeltery.session import settings
from smeltery.sources import files
from smeltery.sources.scratch import allocate_scratch_path

# Spark allocates a block cache for every state store it opens and does not free it on close.
_NO_BLOCK_CACHE = {"spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "0"}
_ROCKSDB_STATE_CONFIG = {
    **_NO_BLOCK_CACHE,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Keep only the state stores of running tasks in executor memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class DuplicateRegistry:
    """Tracks duplicate rows in an append-only Parquet table.

    ``catch_up`` streams new files from ``source`` into two datasets under ``folder``: a ledger with
    each row's id, digest and locator (file path and row index), and non-expiring RocksDB state with
    each digest's row count and the id and locator of its canonical row (``keeper``). Neither stores
    any text. To rule out hash collisions, texts with matching digests are fetched by locator and
    compared in full, so existing files in ``source`` must not change.
    """

    spark: SparkSession
    source: str
    schema: StructType
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int = 10_000) -> Self:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        # The streaming reader rejects a single file path but accepts a glob matching only that file.
        parent, _, name = files.qualify_path(self.spark, self.source).rpartition("/")
        pattern = f"{files.escape_glob(parent)}/{{{files.escape_glob(name)}}}"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        fingerprints = self._fingerprints(reader.schema(self.schema).parquet(pattern))
        self._run(
            fingerprints.writeStream.format("parquet").option("path", self._ledger),
            "arrivals",
        )

        ledger = reader.schema(fingerprints.schema).parquet(self._ledger)
        with settings(self.spark, _ROCKSDB_STATE_CONFIG):
            groups = _aggregate_groups(ledger, "digest")
            self._run(groups.writeStream.outputMode("update").format("noop"), "digests")
        return self

    def verdicts(self) -> DataFrame:
        """Return each ingested row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        return self._judged().select(
            col("member.id").alias(self.id_column),
            col("keeper.id").alias("keep_id"),
            "group_size",
            (col("member") == col("keeper")).alias("kept"),
            "digest",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        canonical_locators = (
            self._judged()
            .filter(col("member") == col("keeper"))
            .select("member.locator")
        )
        source_df = self._rows()
        return filter_by_locators(source_df, locator(source_df), canonical_locators)

    @property
    def _ledger(self) -> str:
        return files.join_path(self.folder, "ledger")

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        checkpointed = writer.option(
            "checkpointLocation", files.join_path(self.folder, checkpoint_name)
        )
        checkpointed.trigger(availableNow=True).start().awaitTermination()

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.escape_glob(self.source)
        )

    def _fingerprints(self, df: DataFrame) -> DataFrame:
        member = struct(df[self.id_column].alias("id"), locator(df).alias("locator"))
        content = ascii_lower(null_to_empty(df[self.text_column]))
        return df.select(self.digest(content).alias("digest"), member.alias("member"))

    def _judged(self) -> DataFrame:
        """Return each ledger ``member`` with its ``digest``, ``keeper`` and ``group_size``."""
        empty_df = self._fingerprints(self._rows()).limit(0)
        checkpoint = files.join_path(self.folder, "digests")
        if not files.exists(self.spark, files.join_path(checkpoint, "state")):
            return _aggregate_groups(empty_df, "digest").withColumn(
                "member", col("keeper")
            )
        with settings(self.spark, _NO_BLOCK_CACHE):
            entries = self.spark.read.format("statestore").load(checkpoint)
            state = store(
                entries.select("key.*", "value.*").toDF(
                    "digest", "keeper", "group_size"
                )
            )
        ledger = self.spark.read.schema(empty_df.schema).parquet(self._ledger)
        candidates = store(
            lookup_join(ledger, state.filter("group_size > 1"), "digest", "inner")
        )
        singletons = state.filter("group_size = 1").withColumn("member", col("keeper"))
        return singletons.unionByName(self._compare_bytes(candidates))

    def _compare_bytes(self, candidates: DataFrame) -> DataFrame:
        """Regroup rows that share a digest by full text; only these texts need to be shuffled."""
        source_df = self._rows()
        texts = source_df.select(
            locator(source_df).alias("locator"),
            null_to_empty(source_df[self.text_column]).alias("text"),
        )
        texts = filter_by_locators(
            texts, col("locator"), candidates.select("member.locator")
        )
        missing_file_error = raise_error(
            concat(lit("a registered file is gone: "), "member.locator.file")
        )
        content = ascii_lower(coalesce("text", missing_file_error)).alias("content")
        candidate_texts = store(
            candidates.join(
                texts, col("member.locator") == col("locator"), "left"
            ).select("digest", "member", "keeper", content)
        )
        canonical_texts = candidate_texts.filter(col("member") == col("keeper")).select(
            "digest", col("content").alias("original")
        )
        # The grouping key only needs to include the text if it differs from the canonical text.
        colliding_text = when(col("content") != col("original"), col("content"))
        variants = store(
            lookup_join(candidate_texts, canonical_texts, "digest", "inner").select(
                "digest",
                "member",
                struct("digest", colliding_text.alias("text")).alias("variant"),
            )
        )
        return lookup_join(
            variants, _aggregate_groups(variants, "variant"), "variant", "inner"
        ).drop("variant")


def build_duplicate_registry(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DuplicateRegistry:
    """Create a registry in scratch space and ingest all documents into it.

    A full scan of a Parquet file or directory is streamed in place; any other input is first
    written to scratch space.
    """
    spark = documents.sparkSession
    source = _get_source_path(documents)
    if source is None:
        source = allocate_scratch_path(spark, "documents")
        documents.write.parquet(source)
    registry_dir = allocate_scratch_path(spark, "copies")
    return DuplicateRegistry(
        spark, source, documents.schema, registry_dir, id_column, text_column
    ).catch_up()


def _get_source_path(df: DataFrame) -> str | None:
    """Return the source path if ``df`` is a plain, full scan of one Parquet path, else None."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    paths = plan.relation().location().rootPaths()
    return paths.head().toString() if paths.size() == 1 else None


def _aggregate_groups(members: DataFrame, key: str) -> DataFrame:
    return members.groupBy(key).agg(
        F.max("member").alias("keeper"), count("*").alias("group_size")
    )
