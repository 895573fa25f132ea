"""Tests comparing URL rule matching with a brute-force reference implementation."""

import random
import re
from collections import Counter

import pytest

from smeltery.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import lowercase_ascii, add_clashing_columns
from tests.support import get_executed_plan, create_dataframe, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, host int, verdict int"


def compute_expected_rule_match(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (lowercase_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in (
            (v, lowercase_ascii(h), p or "") for v, h, p in rules
        )
        if rule_host and verdict in ("allow", "block")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "É"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    rules += [("allow", "tie", "/"), ("block", "TIE", "/"), ("allow", "any", None)]
    rules += [
        (None, "a", ""),
        ("maybe", "b", ""),
        ("allow", None, ""),
        ("allow", "", ""),
    ]
    urls = [f"http://{generate_host()}{generate_path()}?x=/a" for _ in range(800)]
    urls += [f"https://A.b/a{i}" for i in range(400)]
    urls += [
        None,
        "",
        "a/b",
        "://",
        "x://a",
        "x://a#/a",
        "x://a:80/",
        "x://a./",
        "x://tie/",
    ]
    urls += [
        "x://any",
        "x://b/?to=y://a/",
        "x://a/\n",
        "x://" + "a." * 5000 + "b/" + "a" * 50_000,
    ]
    rows = [(page_id, url, 0, 0) for page_id, url in enumerate(urls)] + [
        (None, urls[0], 0, 0)
    ] * 2

    pages_df = add_clashing_columns(create_dataframe(spark, PAGE_SCHEMA, rows))
    verdicts_df = apply_url_rules(
        pages_df, create_dataframe(spark, RULE_SCHEMA, rules), default="block"
    )
    assert sorted(verdicts_df.columns) == sorted([*pages_df.columns, "path", "rule"])
    assert Counter(
        collect_sorted_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ) == Counter(
        (page_id, *compute_expected_rule_match(url, rules)) for page_id, url, *_ in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_url_triggers_skew_join(spark):
    pages_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS html", "'http://a.net/' || if(id % 3 = 0, 0, id) AS url"
    )
    rules_df = create_dataframe(spark, RULE_SCHEMA, [("block", "net", "/")])
    assert "skew=true" in get_executed_plan(apply_url_rules(pages_df, rules_df))


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_dataframe(spark, PAGE_SCHEMA, [(1, "http://a.net/x", 0, 0)])
    rules_df = create_dataframe(spark, RULE_SCHEMA, [("block", "net", "/")])
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_sorted_tuples(apply_url_rules(pages_df.limit(0), rules_df)) == []
