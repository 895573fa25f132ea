"""Queries that run each corpus operator on a folder of raw tables with production parameters.

The results are reports, so large outputs such as cleaned text and token ids appear as digests. See
each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, sha2, size

from smeltery.llm.bpe import BytePairCodec
from smeltery.llm.chunks import resolve_tokenizer_path
from smeltery.llm.columns import constant_table
from smeltery.llm.exact_dedup import build_duplicate_registry
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import build_line_index, drop_repeated_lines
from smeltery.llm.main_text import extract_main_text
from smeltery.llm.minhash import MinHash
from smeltery.llm.near_dedup import find_near_duplicates
from smeltery.llm.neighbours import build_index, search
from smeltery.llm.packing import Capacity, pack
from smeltery.llm.pieces import tokenize_into_pieces
from smeltery.llm.subwords import SubwordClassifier
from smeltery.llm.toxicity import (
    THRESHOLD,
    is_held_out,
    score_toxicity,
    train_classifier,
)
from smeltery.llm.url_rules import RULE_SCHEMA, apply_url_rules
from smeltery.sources.raw import read_raw

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
BPE_RANKS = "byte_bpe_50k.tiktoken"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    pages = read_raw(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, constant_table(spark, RULE_SCHEMA, URL_RULES)).drop(
        "url"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    return packing_report(read_raw(spark, folder, "documents"))


def packing_report(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    capacity = Capacity()
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, capacity.tokens, END_OF_DOCUMENT
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_raw(spark, folder, "embeddings")
    return search(build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag which ones to keep."""
    return find_near_duplicates(
        read_raw(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(read_raw(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of removed duplicate lines and a digest of its cleaned text."""
    documents = read_raw(spark, folder, "documents")
    cleaned = drop_repeated_lines(documents, build_line_index(documents))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = score_toxicity(spark, toxicity_classifier(spark, folder), "text")
    return (
        read_raw(spark, folder, "documents")
        .select("doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
    )


def toxicity_classifier(spark: SparkSession, folder: str) -> SubwordClassifier:
    """Train a classifier on the folder's labelled documents, excluding the holdout set."""
    labels = read_raw(spark, folder, "labels").filter(~is_held_out("doc_id"))
    return train_classifier(read_raw(spark, folder, "documents"), labels)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(read_raw(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BPE_RANKS, tokenizers))
    documents = read_raw(spark, folder, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    dedup_results = build_duplicate_registry(
        read_raw(spark, folder, "documents")
    ).verdicts()
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
