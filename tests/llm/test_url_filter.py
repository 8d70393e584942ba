"""Tests for URL rules and path templates against hand-computed results. All URLs are made up."""

import pytest
from pyspark.sql import functions as F

from hourloom.llm.queries import URL_RULES
from hourloom.llm.url_filter import filter_urls, looks_like_spam
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "url string, spam boolean")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.com/en/x?y=/",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
        ),
        ("https://a.b.example.com/en/#/", "a.b.example.com", "/en/", "example.com/en/"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/"),
        ("https://example.com?to=/en/", "example.com", "", None),
        ("https://example.com:80/en/", "example.com:80", "/en/", None),
        ("x://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/"),
        ("http://Ü.net/fr", "Ü.net", "/fr", None),
        ("http://a.org/" + "b/" * 20_000, "a.org", "/" + "b/" * 20_000, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages_df = make_pages_df(spark, [(url, None) for url, *_ in expected])
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "template", "bad", "shape"
    )
    verdicts_df = filter_urls(pages_df, F.col("spam"), URL_RULES)
    assert collect_sorted_rows(
        verdicts_df.select("url", "host", "path", "rule")
    ) == collect_sorted_rows(expected)
    blocked_df = verdicts_df.filter(F.col("verdict") == "block").select(
        "rule", "bad", "shape"
    )
    assert collect_sorted_rows(blocked_df) == [
        (r, "theirs", "theirs") for r in ("example.com/en/", "net/es/")
    ]
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_merges_similar_branches_and_blocks_high_purity_spam_templates(
    spark, either_plan
):
    rows = [
        (f"http://a.org/{segment}/{i}", i == 0)
        for segment in ("news", "blog")
        for i in range(300)
    ]
    rows += [(f"http://a.org/ads/{i}.html", True) for i in range(8)]
    rows += [(f"http://b.org/ads/{i}.html", False) for i in range(8)]
    rows += [(f"http://c.org/{name}/login", True) for name in "abcdefghijkl"]
    rows += [(f"http://c.org/{name}/about", False) for name in "abcdefghijkl"]
    rows += [("http://d.org/0f8fad5b-d9cb-469f-a165-70867728950e", True)]
    expected_unlabelled = {
        "http://a.org/ads/999.html": ("/ads/*", 0.9, "block"),
        "http://a.org/blog/999": ("/*/*", 0.005, "allow"),
        "http://b.org/ads/999.html": ("/*/*", 0.1, "allow"),
        "http://c.org/newcomer/login": ("/*/login", 0.929, "block"),
        "http://c.org/newcomer/about": ("/*/about", 0.071, "allow"),
        "http://c.org/s/t/u/v/w/x/y/z/deeper/still": ("/*" * 10, 0.5, "allow"),
        "http://d.org/7c9e6679-7425-40de-944b-e07fc1f90ae7": ("/*", 0.667, "allow"),
    }
    verdicts_df = filter_urls(
        make_pages_df(spark, rows + [(url, None) for url in expected_unlabelled]),
        F.col("spam"),
    )
    actual_df = verdicts_df.filter("spam IS NULL").select(
        "url", "template", F.round("purity", 3), "verdict"
    )
    assert {
        url: tuple(rest) for url, *rest in actual_df.collect()
    } == expected_unlabelled


@pytest.mark.parametrize("depth", [8, 2_000])
def test_distinguishes_branches_at_any_depth(spark, depth):
    prefixes = [f"http://a.org{segment * depth}" for segment in ("/a", "/b")]
    rows = [(f"{prefix}/ads/{i}", True) for prefix in prefixes for i in range(9)]
    rows += [(f"{prefix}/news/{i}", False) for prefix in prefixes for i in range(9)]
    verdicts_df = filter_urls(make_pages_df(spark, rows), F.col("spam"))
    actual_df = verdicts_df.groupBy("spam", "template", "purity", "verdict").count()
    assert set(actual_df.collect()) == {
        (True, "/*" * depth + "/ads/*", 0.95, "block", 18),
        (False, "/*" * depth + "/news/*", 0.05, "allow", 18),
    }


def test_spam_heuristic_assigns_weak_labels(spark):
    rows = [
        ("http://big-casino.test/", None, True),
        (
            "http://alphabets.test/",
            "<p style='width: 100%'>Tea &amp; cake&#33;</p>",
            False,
        ),
        (None, "<b>win!!! $$$ now</b>", True),
        ("http://plain.test/", "<br>", None),
    ]
    labelled_df = spark.createDataFrame(
        rows, "url string, html string, expected boolean"
    )
    weak_label = looks_like_spam(F.col("url"), F.col("html"))
    assert labelled_df.filter(~weak_label.eqNullSafe(F.col("expected"))).isEmpty()


def test_handles_empty_input(spark):
    assert (
        filter_urls(make_pages_df(spark, []), F.col("spam"), URL_RULES)
        .select("verdict")
        .isEmpty()
    )
