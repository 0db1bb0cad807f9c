"""Tests for URL filtering. All hostnames are synthetic."""

import random
import re

import pytest

from kpimart.llm import queries
from kpimart.llm.url_filter import build_index, classify_urls
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import ascii_lower, get_executed_plan, table

RULE_SCHEMA = "host string, path string, verdict string"


def judged(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("key_bits", [64, 3])
def test_verdicts_match_brute_force_despite_hash_collisions(spark, key_bits):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/😀y"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = [
        None,
        "",
        "a.b/x",
        "://",
        "x://?a",
        "x://a.b/" + "x" * 100_000,
        "x://" + "a." * 50_000 + "b",
        "a?u=x://b/x",
    ]
    urls += [
        f"https://{generate_host().upper()}{generate_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(300)
    ]
    index = build_index(
        spark.createDataFrame(rules, RULE_SCHEMA), rules_per_file=25, key_bits=key_bits
    )
    assert len(index.files) > 1
    assert_rows(
        classify_urls(table(spark, url=urls), index),
        [judged(url, rules) for url in urls],
    )


def test_handles_edge_case_rules_and_column_name_collisions(spark):
    rules = [
        ("A.test", None, "block"),
        (None, "/", "block"),
        ("b.test", "/", None),
        ("b.test", "x", "block"),
    ]
    rules = spark.createDataFrame(rules, RULE_SCHEMA)
    pages_df = table(
        spark,
        url=["x://a.test", "x://b.test/x"],
        verdict=[1, 2],
        row=[3, 4],
        candidates=[5, 6],
    )
    assert_rows(
        classify_urls(pages_df, build_index(rules)).drop("url"),
        [
            (3, 5, "a.test", "", "a.test", "block"),
            (4, 6, "b.test", "/x", None, "allow"),
        ],
    )
    no_rules_df = classify_urls(pages_df, build_index(rules.limit(0)), "block")
    assert_rows(no_rules_df.select("rule", "verdict"), [(None, "block")] * 2)


def test_query_matches_reference_sql_without_shuffle(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(
        result
    ) and "html" not in get_executed_plan(result)
    assert_matches_sql(
        result, queries.get_expected_sql(queries.url_verdicts), medium_dir
    )
