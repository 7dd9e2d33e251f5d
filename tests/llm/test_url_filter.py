"""Check URL rules against explicit cases and SQL, and host reputation against true rates. All hosts are synthetic."""

import re

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import collect_column_by_id, documents, generate_text
from tests.llm.statements import assert_matches_sql
from threadmart.llm import queries
from threadmart.llm.url_filter import (
    UrlRule,
    filter_urls,
    compute_host_reputation,
    is_junk_page,
)

OUTCOME_SCHEMA = "url string, bad boolean"


def record(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [(f"https://{host}/{i}", i < num_bad) for i in range(num_bad + num_good)]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?q=/en/": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "//x://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://a.b/xy": ("a.b", "/xy", "a.b/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("block", "a.b", "/"),
        UrlRule("allow", "b", "/xy"),
    ]
    result_df = filter_urls(
        create_df(spark, "url string", zip(cases)),
        create_df(spark, OUTCOME_SCHEMA, []),
        rules,
    )
    assert {
        url: tuple(rest)
        for url, *rest in collect_tuples(
            result_df, "url", "host", "path", "rule", "verdict"
        )
    } == cases


def test_verdict_uses_host_history_and_falls_back_to_parent_domains(spark):
    outcomes = [
        row
        for site in range(30)
        for sub in "ab"
        for row in record(f"{sub}.site{site}.co.uk", 2, 28)
    ]
    outcomes += [
        row
        for sub in "abcdefghijklmnopqrst"
        for row in record(f"{sub}.farm.co.uk", 28, 2)
    ]
    outcomes += [row for site in range(12) for row in record(f"site{site}.test", 29, 1)]
    outcomes += record("hacked.site1.co.uk", 300, 10) + record(
        "unlucky.site2.co.uk", 1, 0
    )
    blocked = [
        "a.farm.co.uk",
        "user@new.farm.co.uk.:8080",
        "new.test",
        "hacked.site1.co.uk",
    ]
    allowed = ["a.site1.co.uk", "unlucky.site2.co.uk", "new.co.uk", "192.0.2.1"]
    pages_df = create_df(
        spark, "url string", [(f"http://{host}/",) for host in blocked + allowed]
    )
    verdicts = dict(
        collect_tuples(
            filter_urls(pages_df, create_df(spark, OUTCOME_SCHEMA, outcomes)),
            "host",
            "verdict",
        )
    )
    assert verdicts == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(3, 6, 80)):
        rates |= {
            f"h{n}.d{domain}.example": rng.beta(20 * mean, 20 * (1 - mean))
            for n in range(8)
        }
    page_hosts = (host for host in rates for _ in range(rng.integers(1, 25)))
    outcomes = [(host, bool(rng.random() < rates[host])) for host in page_hosts]
    reputation_df = compute_host_reputation(
        create_df(spark, "host string, bad boolean", outcomes)
    )
    rows = collect_tuples(
        reputation_df, "host", "bad", "labelled", "bad_rate", "bad_rate_low"
    )
    true_rate, num_bad, num_labelled, mean, lower_bound = np.array(
        [(rates[host], *rest) for host, *rest in rows]
    ).T
    assert np.mean((mean - true_rate) ** 2) < 0.4 * np.mean(
        (num_bad / num_labelled - true_rate) ** 2
    )
    assert np.mean(lower_bound <= true_rate) == pytest.approx(0.95, abs=0.05)


def test_detects_junk_pages(spark):
    text = generate_text(1, 90)
    pages = [
        f"<script>{'{};' * 500}</script><p>{text}",
        f"<p>{text.replace(' ', ' &amp;$ ')}",
        "",
        None,
    ]
    result_df = documents(spark, pages).withColumn("junk", is_junk_page("text"))
    assert collect_column_by_id(result_df, "junk") == [False, True, True, None]


def test_handles_edge_case_rows(spark):
    long_url = "http://a.org/" + "x" * 2_000_000
    rows = [
        (None, True, "x", 1),
        ("", None, None, 2),
        (long_url, False, "x", 3),
        (long_url, False, "x", 3),
    ]
    input_df = create_df(spark, f"{OUTCOME_SCHEMA}, verdict string, row int", rows)
    actual = collect_tuples(
        filter_urls(input_df, input_df, queries.URL_RULES),
        "row",
        "bad",
        "host",
        "rule",
        "verdict",
    )
    expected = [(1, True, "", None, "allow"), (2, None, "", None, "allow")] + [
        (3, False, "a.org", "org/", "allow")
    ] * 2
    assert_same_rows(actual, expected)
    assert filter_urls(input_df.limit(0), input_df.limit(0)).collect() == []


def test_preserves_dotted_and_duplicate_column_names(spark):
    input_df = create_df(
        spark, "url string, a int, b int, c int, d int", [("http://a.org/", 1, 2, 3, 4)]
    )
    result_df = filter_urls(
        input_df.toDF("url", "crawl.depth", "n", "n", "RULE"),
        create_df(spark, OUTCOME_SCHEMA, []),
    )
    assert result_df.columns[:8] == [
        "url",
        "crawl.depth",
        "n",
        "n",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert result_df.first()[:8] == (
        "http://a.org/",
        1,
        2,
        3,
        "a.org",
        "/",
        None,
        "allow",
    )


def test_url_filter_query_matches_sql_without_python_udf(spark, data_dir):
    result_df = queries.url_filter(spark, data_dir)
    assert_matches_sql(result_df, "url_rules", data_dir)
    rule_verdicts = set(
        collect_tuples(result_df.dropna(subset="rule"), "rule", "verdict")
    )
    assert rule_verdicts == {(rule.name, rule.verdict) for rule in queries.URL_RULES}
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
