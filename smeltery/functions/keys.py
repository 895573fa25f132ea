"""Surrogate keys derived from natural keys, so fact tables need no dimension lookup."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, md5, when, xxhash64


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the hyphen-joined column values, which must not be null."""
    return md5(concat_ws("-", *(col(name).cast("string") for name in columns)))


def fingerprint(*columns: str) -> Column:
    """Return a deterministic 64-bit hash of the columns, or null if any of them is null."""
    all_not_null = reduce(operator.and_, map(isnotnull, columns))
    return when(all_not_null, xxhash64(*columns))
