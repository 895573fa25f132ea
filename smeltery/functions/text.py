"""Column expressions for cleaning, formatting and profiling text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    right,
    rtrim,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
    zeroifnull,
)

NOT_AVAILABLE = "N/A"

# The characters with Unicode's White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented lowercase letters and their ASCII replacements.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"

# Common placeholders for missing values in form input.
_PLACEHOLDERS = ("", "na", "n/a", "null", "none")

# Count suffixes and their powers of ten, largest first.
_UNITS = {"B": 9, "M": 6, "K": 3}


def trim_white(text: Column | str) -> Column:
    """Trim all Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def lower_trimmed(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return lower(trim(text))


def upper_trimmed(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase."""
    return upper(trim(text))


def fold_accents(text: Column | str) -> Column:
    """Convert to lowercase and strip vowel accents and cedillas."""
    return translate(lower(text), _ACCENTED, _UNACCENTED)


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"\s+", " ")


def zero_padded(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` characters, truncating longer values."""
    return lpad(number.cast("string"), width, "0")


def null_if_placeholder(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is a missing-value placeholder."""
    trimmed = trim(text)
    # Check the length first to avoid lowercasing long strings.
    too_long = octet_length(trimmed) > max(map(len, _PLACEHOLDERS))
    return when(too_long | ~lower(trimmed).isin(*_PLACEHOLDERS), trimmed)


def or_filler(text: Column | str, filler: str = NOT_AVAILABLE) -> Column:
    """Replace nulls and empty strings with ``filler`` to avoid blank spreadsheet cells."""
    return coalesce(nullif(text, lit("")), lit(filler))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words as the number of spaces plus one."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def has_special_chars(text: Column) -> Column:
    """Check for characters other than ASCII letters, digits, underscores, hyphens and whitespace."""
    return text.rlike(r"[^\w\s-]")


def abbreviate_count(text: Column) -> Column:
    """Abbreviate a count, e.g. ``'1,234,567'`` to ``'1.2M'``. Other text is returned unchanged.

    Rounding uses string operations, so the count can have any number of digits.
    """
    digits = regexp_extract(translate(text, ",", ""), r"\A(?:0(?=\d))*+(\d+)\z", 1)

    def abbreviate(count: Column) -> Column:
        candidates = [
            when(
                length(count) > exponent,
                concat(_scale_to_one_decimal(count, exponent), lit(unit)),
            )
            for unit, exponent in _UNITS.items()
        ]
        return coalesce(*candidates, when(count != "", count), text)

    return transform(array(digits), abbreviate)[0]


def _scale_to_one_decimal(count: Column, exponent: int) -> Column:
    """Divide a digit string by ``10 ** exponent``, rounding half up to one decimal place."""
    truncated = left(count, length(count) - (exponent - 1))
    # To round up, increment the last non-9 digit and replace the trailing 9s with zeros.
    prefix = rtrim(truncated, lit("9"))
    rounded_up = concat(
        left(prefix, length(prefix) - 1),
        zeroifnull(right(prefix, lit(1)).try_cast("int")) + 1,
        repeat(lit("0"), length(truncated) - length(prefix)),
    )
    tenths = when(substring(count, 1 - exponent, 1) >= "5", rounded_up).otherwise(
        truncated
    )
    return regexp_replace(tenths, r"\d\z", ".$0")
