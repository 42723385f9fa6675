"""Tests that explicit rules take precedence and URL templates with mostly bad pages are blocked. Sites are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallystar.llm.queries import URL_RULES
from tallystar.llm.url_filter import TreeSettings, classify_urls, is_likely_spam
from tests.comparison import rows
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.made_up import make_df


def pages(spark, records):
    df = make_df(spark, "page_id bigint, url string, is_bad int", records)
    return with_clashing_columns(df.withColumn("is_bad", col("is_bad") == 1))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://W.Example.ORG/en/12?a=/b",
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#x", "example.org", "/en/2", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        (
            "x://É.com/de/" + "a" * 50_000,
            "É.com",
            "/de/" + "a" * 50_000,
            "com/de/",
            "block",
        ),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [
        (None, *cases[0]),
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
    ]
    result_df = classify_urls(
        pages(spark, [(n, url, None) for n, url, *_ in cases_with_ids]), URL_RULES
    )
    actual = rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(n, *expected) for n, _, *expected in cases_with_ids]


def test_blocks_bad_branch_and_merges_similar_branches(spark, as_if_large):
    labelled_urls = []
    for n in range(30):
        slug = generate_text(n, 3).replace(" ", "-")
        labelled_urls += [
            (f"http://a.test/{section}/{slug}", int(n == 7))
            for section in ("news", "sport")
        ]
        labelled_urls += [
            (f"http://a.test/tag/{n}", int(n != 7)),
            (f"http://b.test/tag/{n}", 0),
        ]
    labelled_urls.append(("http://b.test/once/1", 1))
    expected_by_url = {
        "http://a.test/tag/999": ("/tag/{n}", "block"),
        "http://a.test/tag/5/page/2": ("/tag/{n}/**", "block"),
        "http://a.test/news/unseen": ("/{news..sport}/*", "allow"),
        "http://a.test/sport/unseen": ("/{news..sport}/*", "allow"),
        "http://b.test/once/2": ("/*/{n}", "allow"),
        "http://c.test/0123456789abcdef0123": ("/{id}", "allow"),
    }
    records = [(0, *labelled_url) for labelled_url in labelled_urls]
    records += [(n, url, None) for n, url in enumerate(expected_by_url, start=1)]
    result_df = classify_urls(
        pages(spark, records), settings=TreeSettings(max_depth=2)
    ).filter("page_id > 0")
    assert [row[1:] for row in rows(result_df, "page_id", "template", "verdict")] == [
        *expected_by_url.values()
    ]


def test_detects_deeply_nested_bad_branch(spark):
    prefix, suffix = "/a" * 8, "/z" * 2000
    records = [
        (0, f"http://a.test{prefix}/news", 0),
        (1, f"http://a.test{prefix}/tag", 1),
    ] * 10
    result_df = classify_urls(
        pages(spark, [*records, (2, f"http://a.test{prefix}/tag{suffix}", None)])
    )
    assert rows(result_df.distinct(), "page_id", "template", "verdict") == [
        (0, f"{prefix}/news", "allow"),
        (1, f"{prefix}/tag", "block"),
        (2, f"{prefix}/tag{suffix}", "block"),
    ]


def test_single_path_is_smoothed_once_for_host_and_once_per_segment(spark):
    records = [(0, "http://a.test" + "/a" * 12, 0), (1, "http://b.test/b", 1)]
    actual = dict(rows(classify_urls(pages(spark, records)), "page_id", "purity"))
    assert actual == pytest.approx({0: (5 / 6) ** 13 / 2, 1: 1 - (5 / 6) ** 2 / 2})


def test_spam_detection_uses_only_visible_text(spark):
    cases = {
        "<p>Best CASINO here</p>": True,
        "<p>buy!!! now$$$ ###</p>": True,
        '<script>casino("</p>")</script><a href="/poker">Alphabets &amp; more</a>': False,
        "": False,
        None: None,
    }
    html_df = make_df(spark, "html string", [(html,) for html in cases])
    assert dict(html_df.select("html", is_likely_spam(col("html"))).collect()) == cases


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, [])).collect() == []
