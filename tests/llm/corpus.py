"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "id key kept keeper keep_id digest locator member component component_id score label labels "
    "lines dropped length serial piece ids vector list lane rank stack range _route _metadata a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words with few, if any, duplicates."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(generate_words(word_count, seed))


LONG_TEXT = "\n".join(generate_text(1000, seed) for seed in range(1000, 1060))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, None),
    (None, "A row without an id, which is here twice."),
    (None, "A row without an id, which is here twice."),
    (9004, "A whole row that is repeated, word for word."),
    (9004, "A whole row that is repeated, word for word."),
    (9005, "One of two texts that share an id."),
    (9005, "The other: ÄÖ İ K 😀 \x00 \xa0 <|endoftext|>"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, LONG_TEXT + "\nand one last line"),
]


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Append a placeholder column for each name in ``CLASHING_COLUMNS``."""
    return df.select("*", *(lit("other").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, plus columns with clashing names."""
    return add_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    )


def table(data_dir: str, name: str) -> list[dict]:
    """Read a raw Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
