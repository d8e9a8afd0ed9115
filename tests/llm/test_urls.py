"""Tests for URL rules and path templates. All URLs are synthetic."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.support import create_corpus_df, generate_words, uses_python_udf
from tickerloom.llm.queries import URL_RULES, url_verdicts
from tickerloom.llm.urls import classify_urls, seed_labels

INPUT_SCHEMA = "url string, bad boolean"


def test_query_applies_rules_and_blocks_abusive_hosts(spark, sample_dir):
    # Only the larger sample gives the abusive hosts enough pages to outweigh the prior.
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    pages = pq.read_table(
        f"{data_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    result_df = url_verdicts(spark, data_dir)
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(pages) and not uses_python_udf(result_df)
    abusive_host_verdicts = []
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if host.endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule, row = (
            max(matching_rules, key=lambda rule: len(rule.name), default=None),
            rows_by_id[page["page_id"]],
        )
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        if not rule and re.search("bets|casino|pills|spam", host):
            abusive_host_verdicts.append(row.verdict)
        else:
            assert row.verdict == (rule.verdict if rule else "allow")
    assert abusive_host_verdicts.count("block") > 0.7 * len(abusive_host_verdicts)


def test_handles_edge_case_urls(spark):
    deep_path = "/x" * 2000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://internet/a", "internet", "/a", None, "allow"),
        (
            "x://É.Example.NET/en/?a=/#",
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://a.org#://b.net/", "a.org", "", None, "allow"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
    ]
    pages_df = create_corpus_df(
        spark, [(row[0], "stale") for row in expected], "url string, host string"
    )
    classified_df = classify_urls(pages_df, seed_labels(URL_RULES), URL_RULES)
    actual = map(
        tuple, classified_df.select("url", "host", "path", "rule", "verdict").collect()
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_labels_propagate_through_wildcards_and_merged_branches(spark, no_broadcasts):
    usernames = generate_words("names", 20)
    labeled_paths = [
        (f"/user/{name}/offers", True if i < 12 else None)
        for i, name in enumerate(usernames)
    ]
    labeled_paths += [
        (f"/user/{name}/posts", False if i < 12 else None)
        for i, name in enumerate(usernames)
    ]
    labeled_paths += [
        (f"/shop/{category}/{n}", n < 3 or None) for category in "abc" for n in range(5)
    ]
    labeled_paths += [(f"/shop/unseen/{n}", None) for n in range(5)] + [
        ("/once", True),
        ("/once", None),
    ]
    pages = [(f"http://one.test{path}", label) for path, label in labeled_paths]
    pages += [(f"http://other.test{path}", None) for path, _ in labeled_paths]
    classified_rows = classify_urls(
        create_corpus_df(spark, pages, INPUT_SCHEMA), col("bad")
    ).collect()
    assert {row.verdict for row in classified_rows if row.host == "other.test"} == {
        "allow"
    }
    assert {
        (row.template, row.verdict) for row in classified_rows if row.host == "one.test"
    } == {
        ("/user/*/offers", "block"),
        ("/user/*/posts", "allow"),
        ("/shop/{alike}/{n}", "block"),
        ("/shop/unseen/{n}", "allow"),
        ("/once", "allow"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(create_corpus_df(spark, [], INPUT_SCHEMA), col("bad")).collect()
        == []
    )
