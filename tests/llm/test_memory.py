"""Freed memory goes back to the system between the steps of a job."""

import mmap
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamWriter

from smeltery.llm import memory, pieces
from smeltery.llm.chunks import resolve_tokenizer_path
from smeltery.llm.exact_dedup import build_duplicate_registry
from smeltery.llm.runtime import store
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_tuples


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_storing_rows_releases_freed_memory(spark):
    blocks = [bytearray(b"x") * 60_000 for _ in range(4_000)]
    # The blocks that stay keep the allocator from shrinking its heap by itself.
    blocks = blocks[49::50]
    before = get_rss_bytes()
    assert store(spark.range(3)).count() == 3
    assert before - get_rss_bytes() > 150_000_000


def test_a_worker_does_not_grow_with_the_tasks_that_it_tokenises(spark):
    definition = Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    texts = pa.array([generate_text(12_000, 1)])

    def resident_after(tasks: int) -> int:
        for _ in range(tasks):
            pieces._build_encoder(definition)(texts)
        memory.release_freed_memory(spark)
        return get_rss_bytes()

    before = resident_after(2)
    assert resident_after(12) - before < 15_000_000


def test_a_frugal_task_gets_every_row_whole_and_in_small_slices():
    batches = [
        [f"{number:1000}" for number in range(4_000)],
        [],
        [None, ""],
        ["x" * 3_000_000],
    ]
    *small, long = memory.frugal(iter)(
        pa.array(texts, pa.string()) for texts in batches
    )
    assert pa.concat_arrays([*small, long]).to_pylist() == sum(batches, [])
    assert max(texts.nbytes for texts in small) <= 2**20


def test_a_frugal_task_releases_freed_memory():
    kept = []

    @memory.frugal
    def task(batches):
        blocks = [bytearray(b"x") * 60_000 for _ in range(4_000)]
        kept.extend(blocks[49::50])
        yield pa.array([get_rss_bytes()])

    (during,) = task(iter([]))
    assert during[0].as_py() - get_rss_bytes() > 150_000_000


def test_state_is_written_and_read_without_block_caches(spark, monkeypatch):
    setting = "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB"
    sizes = {}

    def noting_size(method):
        def call(*arguments):
            sizes[method.__name__] = spark.conf.get(setting, None)
            return method(*arguments)

        return call

    monkeypatch.setattr(DataStreamWriter, "start", noting_size(DataStreamWriter.start))
    monkeypatch.setattr(DataFrameReader, "load", noting_size(DataFrameReader.load))
    register = build_duplicate_registry(documents(spark, [(1, "Same"), (2, "same")]))
    assert collect_sorted_tuples(register.survivors(), "doc_id") == [(2,)]
    assert sizes == {"start": "0", "load": "0"}
    assert spark.conf.get(setting, None) is None
