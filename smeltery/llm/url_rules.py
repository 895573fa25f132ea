"""Allow or block URLs by host and path rules, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
)

from smeltery.functions.text import null_to_empty
from smeltery.llm.columns import ascii_lower
from smeltery.llm.prefix_sweep import with_prefix_stacks
from smeltery.llm.runtime import store
from smeltery.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, and
    is ASCII-lowercased. The path runs from there to ``?``, ``#`` or the end. ``rules`` follows
    ``RULE_SCHEMA`` and may be any size. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest match takes precedence, with ties broken by the longer
    host and then in favour of ``block``. With no match, ``rule`` is null and the verdict is
    ``default``.

    Reversing a host's labels makes it a prefix of its subdomains, so matching takes two range
    joins: one finds all rule hosts that match each host, and the other finds the longest matching
    rule path for each of those.

    All rows are preserved, including duplicates, and empty input yields empty output. A URL that
    is null or lacks ``://`` gets an empty host and path. URLs are never truncated. Input columns
    that share a name with the four new ones are replaced. Rules with no host or an unknown verdict
    are ignored, and a null rule path matches every path.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = _parse_host_and_path(pages[url_column])
    distinct_urls = store(
        pages.select(host.alias("host"), path.alias("path")).distinct()
    )
    # Materializing forces a fresh shuffle, which lets Spark split skewed URL keys in the join.
    matches = store(_resolve_matching_rules(distinct_urls, _normalize_rules(rules)))
    joined = pages.join(
        matches, (host == matches["host"]) & (path == matches["path"]), "left"
    )
    return joined.select(
        pages.drop("host", "path", "rule", "verdict")["*"],
        host.alias("host"),
        path.alias("path"),
        matches["rule"],
        coalesce(matches["verdict"], lit(default)).alias("verdict"),
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _host_key(host: Column) -> Column:
    """Map ``www.example.net`` to ``net.example.www.``; the last dot forces whole-label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    """Join host key and path with ``#``, which no host contains, to prevent cross-host matches."""
    return concat(host_key, lit("#"), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. A greater ``claim`` means higher priority."""
    host = ascii_lower(col("host"))
    path = null_to_empty("path")
    rule = concat(host, path)
    priority = struct(
        length(rule).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return store(
        rules.filter((host != "") & col("verdict").isin(*VERDICTS))
        .groupBy(
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("key"),
        )
        .agg(F.max(priority).alias("claim"))
    )


def _resolve_matching_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each matched host and path."""
    hosts = (
        distinct_urls.select("host")
        .distinct()
        .withColumn("key", _host_key(col("host")))
    )
    rule_hosts = with_prefix_stacks(
        hosts, rules.select(col("host_key").alias("key"))
    ).select("host", explode("stack").alias("rule_host"))
    paths = lookup_join(distinct_urls, rule_hosts, "host", "inner").select(
        "host", "path", _path_key("rule_host", "path").alias("key")
    )
    longest_matches = with_prefix_stacks(paths, rules).withColumn(
        "key", try_element_at("stack", lit(-1))
    )
    return (
        lookup_join(longest_matches, rules, "key", "inner")
        .groupBy("host", "path")
        .agg(F.max("claim").alias("claim"))
        .select("host", "path", "claim.rule", "claim.verdict")
    )
