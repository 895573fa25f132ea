"""JSON parsing that rejects trailing content.

Spark's parsers stop after the first value and ignore the rest. To detect trailing content, the
input is wrapped in an array whose second element is a sentinel: the input's own digest, which the
input cannot contain. The sentinel only appears in that position if the value spans the whole input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
)

_LENIENT_OPTIONS = {"allowSingleQuotes": "true"}


def parse_list_entries(text: Column) -> Column:
    """Parse a JSON array into JSON strings, allowing single quotes. Return null for other input."""
    parsed = from_json(
        _wrap_with_sentinel(text), "array<array<string>>", _LENIENT_OPTIONS
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1) == array(md5(text)))
    return get(get(validated, 0), 0)


def parse_records(entries: Column, schema: str) -> Column:
    """Parse each array entry as a struct. Non-object entries produce all-null fields."""
    return transform(entries, lambda entry: from_json(entry, schema, _LENIENT_OPTIONS))


def parse_variant(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value."""
    validated = F.filter(
        array(try_parse_json(_wrap_with_sentinel(text))),
        lambda pair: try_variant_get(pair, "$[1][0]", "string") == md5(text),
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def from_python_literal(text: Column) -> Column:
    """Convert unquoted ``None``, ``True`` and ``False`` in a Python list literal to JSON syntax."""
    quoted_pattern = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
    for keyword, json_literal in {
        "None": "null",
        "True": "true",
        "False": "false",
    }.items():
        keyword_pattern = (
            rf"""\G((?:{quoted_pattern}|[^'"{keyword[0]}]++)*+){keyword}"""
        )
        text = regexp_replace(text, keyword_pattern, f"$1{json_literal}")
    return text


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(',["'), md5(text), lit('"]]'))
