"""Test the range join of URLs and rules against brute-force rule matching."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricepanel.llm.slices import KeySlices
from pricepanel.llm.url_filter import apply_url_rules
from tests.llm.corpus import table

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = table(spark, [(url,) for url in urls], "url string")
    result_df = apply_url_rules(pages_df, table(spark, rules, RULE_SCHEMA), **options)
    return Counter(tuple(row) for row in result_df.collect())


def brute_force_match_rules(url: str, rules) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_nested_rules_match_brute_force_across_key_ranges(spark):
    rng = random.Random(1)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars: int) -> str:
        return "/" + "".join(rng.choices("xy/.ü", k=rng.randint(0, max_chars)))

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [f"http://{generate_host(4)}{generate_path(5)}?q=/x" for _ in range(1500)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    assert run_url_filter(session, urls, rules) == Counter(
        brute_force_match_rules(url, rules) for url in urls
    )


def test_longest_rule_wins_with_ties_broken_by_host_then_verdict(spark):
    rules = [
        ("example.org", "/", "block"),
        ("org", "/a-long-folder/", "allow"),
        ("b.org", "/", "allow"),
        ("org", "/x/", "block"),
        ("c.org", "/", "allow"),
        ("c.org", "/", "block"),
    ]
    urls = ["http://example.org/a-long-folder/1", "http://b.org/x/", "http://c.org/"]
    assert {row[1]: row[3:] for row in run_url_filter(spark, urls, rules)} == {
        "example.org": ("org/a-long-folder/", "allow"),
        "b.org": ("b.org/", "allow"),
        "c.org": ("c.org/", "block"),
    }


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "net"
    rules = [
        ("NET", "/", "allow"),
        ("org", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("com", "/", None),
        ("com", "/?", "allow"),
    ]
    expected = [
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
        ("a.net/x", "", "", None, "block"),
        ("http://É.NET/A?b#c", "É.net", "/A", "net/", "allow"),
        ("http://a.net?x=/", "a.net", "", None, "block"),
        ("http://a.org", "a.org", "", "org", "allow"),
        ("http://internet/", "internet", "/", None, "block"),
        ("http://a.com/?", "a.com", "/", None, "block"),
        (f"://{long_host}/\n", long_host, "/\n", "net/", "allow"),
    ]
    assert run_url_filter(
        spark, [row[0] for row in expected], rules, default="block"
    ) == Counter(expected)


def test_handles_empty_tables_and_column_collisions(spark):
    assert not run_url_filter(spark, [], [])
    pages_df = table(spark, [("http://a.net/",)], "url string")
    extra_columns = dict.fromkeys(
        ["host", "verdict", "key", "slice", "listed_key"], lit(7)
    )
    (row,) = apply_url_rules(
        pages_df.withColumns(extra_columns), table(spark, [], RULE_SCHEMA)
    ).collect()
    assert (row.host, row.verdict) == ("a.net", "allow")
    assert row.key == row.slice == row.listed_key == 7
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, pages_df, default="maybe")


def test_splits_skewed_host_across_key_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20")
    keys_df = session.range(9000).selectExpr("concat(greatest(id, 6000), '/', id) AS k")
    sizes_df = keys_df.groupBy(KeySlices.balancing(keys_df).number_of(col("k"))).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 1500
