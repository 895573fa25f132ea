"""Extract elements and text from browser-serialised HTML (closed tags, double-quoted attributes).

A selector is a tag name (``'h1'``) or a class (``'.price'``). Matches, including nested ones, are
returned as inner HTML in document order, so selections can be chained.

A regex finds the closing tag of elements that contain only a few nested levels of the same tag,
which covers nearly all cases. Otherwise it captures the rest of the input, and the closing tag is
found by tracking the nesting depth.
"""

import re
from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    expr,
    get,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_reflect,
    when,
)

_REST_OF_TAG = r'(?:[^>"]++|"[^"]*+")*+>'
_TAG = rf"<[/!a-zA-Z]{_REST_OF_TAG}"
# Group 2 matches a tag with "<" in an attribute value, so that the tag is skipped and preserved.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?-->|<(script|style)[\s>].*?</\1\s*>"
    rf'|(<[a-z](?:[^>"]++|"[^"<]*+")*+(?="){_REST_OF_TAG})'
)
# Void elements have no content or closing tag.
_VOID_TAG_PATTERN = (
    r"(?i:area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr)[\s/>]"
)

_MAX_PATTERN_DEPTH = 8

# Space-separated "&name;characters" entries. Short names come first because they are more common.
_NAMED_ENTITIES = " ".join(
    f"&{n}{html5[n]}" for n in sorted(html5, key=len) if n.endswith(";")
)

# Trims an ``_element_pattern`` match to the element's inner HTML.
_MATCH_CONTENT_SQL = f"""
    found -> if(
        endswith(found, '</'),
        substring(found, 1, length(found) - 2),
        aggregate(
            split(found, '(?=</?[a-zA-Z])'),
            struct(0 AS depth, 0 AS size),
            (inside, piece) -> CASE
                WHEN inside.depth < int(piece LIKE '</%')
                    THEN struct(-1 AS depth, inside.size AS size)
                ELSE struct(
                    inside.depth + int(piece RLIKE r'^<(?!{_VOID_TAG_PATTERN})[a-zA-Z]') - int(piece LIKE '</%')
                        AS depth,
                    inside.size + length(piece) AS size)
            END,
            inside -> substring(found, 1, inside.size)))
"""


def strip_non_content(html: Column | str) -> Column:
    """Remove comments, scripts and styles, whose contents could be mistaken for markup."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, "$2")


def elements(html: Column | str, selector: str) -> Column:
    """Return the inner HTML of each match. Unclosed elements extend to the end of the input."""
    matches = regexp_extract_all(html, lit(_element_pattern(selector)), 3)
    return call_function("transform", matches, expr(_MATCH_CONTENT_SQL))


def extract_element(html: Column | str, selector: str) -> Column:
    """Return the inner HTML of the first matching element, or null if none matches."""
    return get(elements(html, selector), 0)


def texts(html: Column | str, selector: str) -> Column:
    """Return each match's text with tags stripped, entities decoded and whitespace normalised."""
    return _clean_fragments(elements(html, selector))


def text(html: Column | str, selector: str) -> Column:
    """Return the cleaned text of the first matching element, or null if none matches."""
    return get(_clean_fragments(F.slice(elements(html, selector), 1, 1)), 0)


def extract_records(
    fragments: Column, selectors: Mapping[str, str], missing: str | None = None
) -> Column:
    """Build a struct per fragment from the ``text`` of each selector, defaulting to ``missing``."""

    def build_record(fragment: Column) -> Column:
        fields = {
            name: text(fragment, selector) for name, selector in selectors.items()
        }
        return struct(
            *(coalesce(v, lit(missing)).alias(name) for name, v in fields.items())
        )

    return transform(fragments, build_record)


def attributes(html: Column | str, selector: str, name: str) -> Column:
    """Return each match's attribute value with entities decoded, or null where it is absent."""
    value_pattern = lit(rf'\A{_attribute_prefix_pattern(name)}([^"]*+)"')
    tags = regexp_extract_all(
        html, lit(_opening_bracket_pattern(selector) + _REST_OF_TAG), 0
    )
    values = transform(tags, lambda tag: get(regexp_extract_all(tag, value_pattern), 0))
    return transform(values, _decode_entities)


def extract_attribute(html: Column | str, selector: str, name: str) -> Column:
    """Return the attribute value of the first matching element."""
    return get(attributes(html, selector, name), 0)


def _clean_fragments(fragments: Column) -> Column:
    stripped = transform(fragments, lambda fragment: regexp_replace(fragment, _TAG, ""))
    return transform(
        stripped,
        lambda raw: trim(regexp_replace(_decode_entities(raw), r"(?U)\s+", " ")),
    )


def _decode_entities(raw: Column) -> Column:
    decoded = array_join(transform(split(raw, "(?=&)"), _decode_leading_entity), "")
    return when(raw.contains("&"), decoded).otherwise(raw)


def _decode_leading_entity(piece: Column) -> Column:
    """Decode a leading entity. Unknown names are preserved; invalid code points become U+FFFD."""
    entity = left(piece, instr(piece, ";"))
    suffix = substr(piece, length(entity) + 1)
    # This decoder ships with Spark, but only supports HTML 4 entity names.
    decoder = (lit("org.apache.commons.text.StringEscapeUtils"), lit("unescapeHtml4"))
    decoded_numeric = coalesce(try_reflect(*decoder, entity), lit("\ufffd"))
    # A named entity decodes to one or two characters.
    lookup = lit(_NAMED_ENTITIES)
    position = instr(lookup, entity)
    decoded_named = substring_index(
        substr(lookup, position + length(entity), lit(2)), " ", 1
    )
    is_named = entity.startswith("&") & (position > 0)
    decoded = when(entity.startswith("&#"), decoded_numeric).when(
        is_named, decoded_named
    )
    return concat(coalesce(decoded, entity), suffix)


def _attribute_prefix_pattern(name: str) -> str:
    prefix = f'{re.escape(name)}="'
    return rf'(?:[^>"\s]++|"[^"]*+"|\s(?!{prefix}))*+\s{prefix}'


def _opening_bracket_pattern(selector: str) -> str:
    """Build a regex for the opening angle bracket of a matching element."""
    if selector.startswith("."):
        class_pattern = rf'{_attribute_prefix_pattern("class")}[^"]*?(?<=[\s"]){re.escape(selector[1:])}[\s"]'
        return rf"<(?=[a-zA-Z]{class_pattern})"
    return rf"<(?=(?i:{re.escape(selector)})[\s/>])"


def _element_pattern(selector: str) -> str:
    """Build a regex whose group 3 captures the inner HTML plus ``</``, or the rest of the input.

    The content is captured in a lookahead so that nested elements also match.
    """
    other_markup = r"[^<]++|<(?!/?\k<name>[\s>])"
    balanced = rf"(?:{other_markup})*+"
    for _ in range(_MAX_PATTERN_DEPTH):
        balanced = rf"(?:{other_markup}|<\k<name>{balanced}</\k<name>\s*>)*+"
    # The empty ``void`` group is only set for void elements, so its backreference fails otherwise.
    tag_name = rf"(?:(?={_VOID_TAG_PATTERN})(?<void>)|)(?<name>[\w-]++)"
    opening_tag = _opening_bracket_pattern(selector) + tag_name + _REST_OF_TAG
    return rf"{opening_tag}(?=(?is)(\k<void>|{balanced}</|.*+))"
