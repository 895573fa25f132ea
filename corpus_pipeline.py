"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so deduplication never drops a clean document in favour of a toxic
duplicate. Exact deduplication runs next because it is cheap and reduces the input to near-duplicate
detection. The remaining documents are tokenised and packed.

Each stage takes the session, the previous stage's output and the raw table directory. All but the
last filter rows and preserve every input column, regardless of its name. Texts are never truncated,
and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.exact_dedup import build_duplicate_registry
from smeltery.llm.near_dedup import drop_near_duplicates
from smeltery.llm.queries import packing_report, toxicity_classifier
from smeltery.llm.runtime import store
from smeltery.llm.toxicity import drop_toxic
from smeltery.sources.raw import read_raw

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null text is treated as empty.
    """
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal. Fully identical rows are also deduplicated.
    """
    return build_duplicate_registry(docs).survivors()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence; null or empty text becomes one end token."""
    return packing_report(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
