"""Tests for URL rules against a pure-Python reference, and for block propagation via redirects. All sites are fictional."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from larder.llm import queries
from larder.llm.addresses import canonicalize_url, extract_alias_links
from larder.llm.components import connected_components
from larder.llm.urls import drop_blocked, filter_urls, create_rule_table
from tests.comparing import assert_rows_equal
from tests.llm.making import make_df, read_table_rows, with_conflicting_columns


def expected_rule_match(page_id: int | None, url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def canonical_link_html(target: str) -> str:
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def meta_refresh_html(target: str) -> str:
    return f"<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='{target}'\">"


def test_report_matches_brute_force(spark, corpus):
    report = queries.url_filter(spark, corpus)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    expected = [
        expected_rule_match(page_id, url)
        for page_id, url, _ in read_table_rows(corpus, "pages")
    ]
    assert_rows_equal(
        report.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert report.filter("verdict IN ('allow', 'block')").count() == len(expected)


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(spark):
    rules = [("block", "bad.test", "/"), ("allow", "bad.test", "/help/")]
    rules += [("block", "both.test", ""), ("allow", "Both.test", "")]
    pages = {
        (1, "http://www.bad.test/a", None): "block",
        (
            2,
            "http://mirror.test/a",
            canonical_link_html("https://bad.test/a/"),
        ): "block",
        (3, "http://short.test/x?utm_source=feed", None): "block",
        (4, "http://mirror.test/dir/old", meta_refresh_html("../a")): "block",
        (
            5,
            "http://mirror.test/other",
            f"<!-- {canonical_link_html('http://bad.test/')} -->",
        ): "allow",
        (6, "http://bad.test/b", canonical_link_html("/help/b")): "block",
        (7, "http://mirror.test/b", canonical_link_html("//bad.test/b")): "allow",
        (8, "http://user@bad.test:80", None): "block",
        (9, "http://notbad.test/", None): "allow",
        (10, "http://both.test", meta_refresh_html("http://bad.test/c")): "allow",
        (11, None, canonical_link_html("http://bad.test/a")): "allow",
    }
    hops = [
        "http://short.test/x",
        *(f"http://hop{i}.test/" for i in range(6)),
        "http://mirror.test/a#top",
    ]
    redirects = spark.createDataFrame(
        [*zip(hops, hops[1:]), (None, hops[0])], "url string, target string"
    )
    result_df = filter_urls(
        with_conflicting_columns(make_df(spark, pages, "pages")),
        create_rule_table(spark, rules),
        redirects,
    )
    assert_rows_equal(
        result_df.select("page_id", "verdict"),
        [(page[0], verdict) for page, verdict in pages.items()],
    )
    assert_rows_equal(
        result_df.filter("blocked_as = 'bad.test/'").select("page_id"),
        [(2,), (3,), (4,), (8,)],
    )


def test_drops_blocked_pages_with_duplicate_or_null_ids(spark):
    allowed = [(1, "http://good.test/", None)] * 2 + [
        (None, None, None),
        (2, "", "x" * 100_000),
    ]
    blocked = [(1, "http://bad.test/a", None)] * 2 + [
        (None, "http://mirror.test/a", canonical_link_html("http://bad.test/b"))
    ]
    pages = with_conflicting_columns(
        make_df(spark, allowed + blocked, "pages")
    ).withColumnRenamed("rule", "verdict")
    rules = create_rule_table(spark, [("block", "bad.test", "/")])
    assert_rows_equal(
        drop_blocked(pages, rules),
        with_conflicting_columns(make_df(spark, allowed, "pages")).collect(),
    )
    empty_df = drop_blocked(pages.limit(0), rules)
    assert empty_df.isEmpty() and empty_df.columns == pages.columns


def test_canonicalizes_urls_and_extracts_alias_links(spark):
    url_variants = [
        "HTTPS://WWW.Site.test:443/a/./b/../c/index.html?z=1&utm_x=2&b=3#top",
        "http://m.site.test//a/c?b=3&z=1",
    ]
    pages = make_df(
        spark,
        [
            (1, url, canonical_link_html("?p=1&amp;q=2") + meta_refresh_html("#"))
            for url in url_variants
        ],
        "pages",
    )
    assert_rows_equal(
        pages.select(canonicalize_url(col("url"))).distinct(),
        [("site.test/a/c?b=3&z=1",)],
    )
    assert pages.select(extract_alias_links(col("html"), col("url"))).tail(1)[0][0] == [
        "https://m.site.test//a/c?p=1&q=2"
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "x long, y long"))
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_rows_equal(sizes_df, [(0, 299, 300), (1000, 1399, 400), (2000, 2001, 2)])
