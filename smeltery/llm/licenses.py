"""License notice detection with an exact set-similarity join, using only Spark built-ins."""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from smeltery.functions.text import null_to_empty
from smeltery.llm.columns import ascii_lower, constant_table
from smeltery.llm.license_texts import PHRASES, TEMPLATES
from smeltery.llm.runtime import store

# Every ASCII character except digits and lowercase letters is a word separator.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A line break only ends a block after a sentence terminator or a blank line, so hard-wrapped
# sentences are not split.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, phrase matches, license ``labels`` and ``score``.

    A phrase matches where its words appear consecutively: ``n_base`` counts the matches,
    ``first_word`` and ``last_word`` are the first and last start positions (null if there is no
    match), and ``base_labels`` holds their labels. A template matches any text block containing at
    least the fraction ``containment`` of its distinct words, in any order. Labels are deduplicated,
    sorted and comma-separated. The score is the highest containment among the matches: 1 for a
    phrase match, 0 if nothing matches.

    Texts are read once and never shuffled or truncated. A null or empty text has no words and no
    labels. Rows are scored independently, even with null or duplicate ids, and empty input produces
    empty output. Other columns are not read, so their names do not matter.
    """
    template_words = [(label, set(_words(text))) for label, text in templates]
    phrase_words = [(label, _words(text)) for label, text in phrases]
    if (
        not template_words
        or not 0 < containment <= 1
        or not all(words for _, words in template_words + phrase_words)
    ):
        raise ValueError(
            "there must be templates, all with words, and a containment in (0, 1]"
        )

    texts = documents.select(id_column, null_to_empty(text_column)).toDF("id", "text")
    parsed_df = store(
        _parse_texts(
            texts,
            phrase_words,
            sorted(set().union(*(words for _, words in template_words))),
        )
    )
    blocks = parsed_df.select("serial", explode("blocks").alias("tokens"))
    template_matches = (
        _containment_join(blocks, template_words, Fraction(str(containment)))
        .groupBy("serial")
        .agg(collect_set("label").alias("labels"), F.max("score").alias("score"))
    )
    return parsed_df.join(template_matches, "serial", "left").select(
        col("id").alias(id_column),
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", coalesce("labels", array()))).alias(
            "labels"
        ),
        greatest("score", (size("places") > 0).cast("double")).alias("score"),
    )


def _parse_texts(
    texts: DataFrame, phrases: list[tuple[str, list]], vocabulary: list[str]
) -> DataFrame:
    """Extract each text's phrase positions (``places``) and ``blocks`` as sets of template words.

    Other words cannot affect containment and are dropped, so blocks are much smaller than the text.
    """
    blocks = split(ascii_lower(col("text")), _BLOCK_END_PATTERN)
    words_by_block = transform(
        blocks, lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0)
    )
    tokenized_df = texts.select("id", words_by_block.alias("all")).withColumn(
        "words", flatten("all")
    )
    positions = array().cast("array<struct<start: int, label: string>>")
    for label, phrase in phrases:
        positions = concat(
            positions, _find_phrase_positions(col("words"), phrase, label)
        )
    token_sets = transform(
        "all",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return tokenized_df.select(
        "id",
        monotonically_increasing_id().alias("serial"),
        size("words").cast("long").alias("n_words"),
        positions.alias("places"),
        F.filter(token_sets, lambda tokens: size(tokens) > 0).alias("blocks"),
    )


def _find_phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, start + 1, len(phrase)) == lit(phrase)
        )
        return when(is_match, struct(start.alias("start"), lit(label).alias("label")))

    positions = array_compact(transform(words, match_at))
    return when(array_contains(words, phrase[-1]), positions).otherwise(array())


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, set]], containment: Fraction
) -> DataFrame:
    """Return ``serial``, ``label`` and ``score`` for every matching (block, template) pair.

    Tokens are ordered by block frequency across the corpus, rarest first. A block containing
    ``min_overlap`` of a template's n tokens must contain one of its first n - min_overlap + 1, so
    only those are join keys (prefix filter). The block needs at least ``min_overlap`` tokens, both
    in total (length filter) and from the first shared token onwards (positional filter). The exact
    overlap is then computed for the remaining candidates.
    """
    # Safe to collect: at most one row per template word, regardless of corpus size.
    token_counts = (
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    vocabulary = set().union(*(tokens for _, tokens in templates))
    token_order = sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))

    prefix_rows = []
    for label, tokens in templates:
        ordered = [token for token in token_order if token in tokens]
        min_overlap = math.ceil(containment * len(ordered))
        prefix_rows += [
            (key, label, min_overlap, ordered)
            for key in ordered[: len(ordered) - min_overlap + 1]
        ]
    schema = "token string, label string, needed int, template array<string>"
    prefixes = constant_table(blocks.sparkSession, schema, prefix_rows)

    join_keys = sorted({row[0] for row in prefix_rows})
    block_size, min_overlap = size("tokens"), col("needed")
    overlap = array_intersect("tokens", "template")
    return (
        blocks.filter(exists("tokens", lambda token: token.isin(join_keys)))
        .withColumn("tokens", array_intersect(lit(token_order), "tokens"))
        .select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(prefixes), "token")
        .filter(
            (block_size >= min_overlap) & (block_size - col("position") >= min_overlap)
        )
        # Deduplicate pairs that join on several tokens by keeping only the first shared token.
        .filter((size(overlap) >= min_overlap) & (get(overlap, 0) == col("token")))
        .select("serial", "label", (size(overlap) / size("template")).alias("score"))
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
