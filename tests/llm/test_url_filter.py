"""Tests for URL rule matching and verdict propagation to aliases."""

from pyspark.sql import functions as F

from flightmarts.llm.queries import URL_RULES
from flightmarts.llm.url_filter import extract_aliases, classify_urls
from flightmarts.operators.conform import create_small_df
from tests.support import collect_sorted_tuples


def pages(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        dict.fromkeys(("host", "path", "verdict", "target"), F.lit("theirs"))
    )


def make_rules_df(spark, rows=URL_RULES):
    return create_small_df(spark, rows, "host string, path string, verdict string")


def make_canonical_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    actual = collect_sorted_tuples(
        classify_urls(pages_df, make_rules_df(spark)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(page_id, *row) for page_id, row in enumerate(expected.values())]


def test_block_propagates_to_aliases_unless_a_rule_allows_one(spark):
    pages_df = pages(
        spark,
        [
            (1, "http://mirror.org/a", make_canonical_html("https://short.org/1#top")),
            (
                2,
                "http://moved.org/",
                "<META http-equiv=refresh content='0; URL=//mirror.org/a'>",
            ),
            (3, "http://both.org/", make_canonical_html("http://fine.com/")),
            (4, "http://fine.com/", make_canonical_html("http://bad.net/fr/x")),
            (5, "http://bad.net/fr/x", ""),
            (6, "http://alone.org/", make_canonical_html("/elsewhere")),
            (None, "https://mirror.org/a", None),
            (None, "https://mirror.org/a", None),
        ],
    )
    redirects = [
        ("http://short.org/1", "http://bad.net/es/1"),
        ("http://alone.org/", None),
    ]
    classified_df = classify_urls(
        pages_df,
        make_rules_df(spark),
        create_small_df(spark, redirects, "url string, target string"),
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict", "decided_by") == [
        (None, "block", "alias"),
        (None, "block", "alias"),
        (1, "block", "alias"),
        (2, "block", "alias"),
        (3, "allow", "alias"),
        (4, "allow", "rule"),
        (5, "block", "rule"),
        (6, "allow", "default"),
    ]


def test_extracts_aliases_only_from_valid_links_in_head(spark):
    html_docs = [
        make_canonical_html("../c?x=1&amp;y=2"),
        f"<!-- {make_canonical_html('/commented')} -->",
        f"<body>{make_canonical_html('/posted')}",
        make_canonical_html("http://[broken"),
    ]
    aliases_df = extract_aliases(
        pages(spark, [(1, "http://h.org/a/b/", html) for html in html_docs])
    )
    assert collect_sorted_tuples(aliases_df, "target") == [
        ("http://h.org/a/c?x=1&y=2",)
    ]


def test_tied_and_incomplete_rules(spark):
    rules = [("a.org", "/", "block"), ("A.org", "/", "allow"), ("b.org", None, "block")]
    rules += [(None, "/", "allow"), ("c.org", "/", None)]
    pages_df = pages(
        spark, [(1, "x://a.org/", ""), (2, "x://b.org", ""), (3, "x://c.org/", "")]
    )
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, rules), default="block"
    )
    assert collect_sorted_tuples(classified_df, "page_id", "rule", "verdict") == [
        (1, "a.org/", "allow"),
        (2, "b.org", "block"),
        (3, None, "block"),
    ]


def test_no_pages_and_no_rules(spark):
    assert classify_urls(pages(spark, []), make_rules_df(spark, [])).count() == 0
