"""Tests for URL filtering. All hosts and pages are fictional."""

from __future__ import annotations

import random
import re
from dataclasses import astuple
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from touchledger.llm.queries import URL_RULES, url_verdicts
from touchledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_alias_links,
    classify_urls,
)
from touchledger.plans.literals import literal_table

RULES = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = literal_table(
        spark, rows_with_ids, "page_id bigint, url string, html string"
    )
    conflicting_columns = ("host", "path", "rule", "verdict", "node", "target", "tag")
    return pages_df.withColumns({name: lit(name) for name in conflicting_columns})


def make_rules_df(spark, rows):
    rules_df = literal_table(
        spark, list(rows), "verdict string, host string, path string"
    )
    return rules_df.withColumns(
        {name: lit(name) for name in ("domain", "prefix", "name", "cuts")}
    )


def canonical(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def collect_verdicts(pages_df, rules=RULES, redirects=None) -> list[str]:
    return [
        row.verdict
        for row in classify_urls(pages_df, rules, redirects)
        .orderBy("page_id")
        .collect()
    ]


def expected_row_without_redirects(page_id: int, url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        page_id,
        host,
        path,
        rule and rule.name,
        rule.verdict if rule else ALLOW,
        None,
    )


def test_classifies_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://ORG/",
            "http://notorg/",
        ),
        *(
            "HTTP://A.Example.ORG/es/x?q=/de/#f",
            "x://example.org/ES/",
            "a://example.org/en/10",
        ),
        *("a://example.org/en/2", "a://badexample.org/es/", "a://example.org:80/es/"),
        *(
            "a://É.com/de/\nx",
            "a://b.com?/de/",
            "a://b.net/?u=http://c.com/de/",
            "a://b.com/fr/",
        ),
        *("a://b.com/fr/", "a://b.com/de/" + "x" * 300_000),
    ]
    pages_df = pages(
        spark, [(url, "<!--" + "<link " * 50_000 if url else None) for url in urls]
    )
    expected = [expected_row_without_redirects(*row) for row in enumerate(urls)]
    for rules in (URL_RULES, make_rules_df(spark, map(astuple, URL_RULES))):
        assert_same_rows(
            classify_urls(pages_df.union(pages_df), rules).collect(), expected * 2
        )


def test_block_propagates_to_aliases_unless_explicitly_allowed(any_spark):
    rows = [
        ("http://a.test/1", canonical("https://b.test/2#top")),
        (
            "http://b.test/2",
            "<META content=\"0; URL='//www.bad.test/x'\" http-equiv=Refresh>",
        ),
        ("https://A.test/1#again", None),
        ("http://bad.test/mirror", canonical("http://c.test")),
        ("http://c.test/", ""),
        ("http://bad.test/copy", canonical("http://good.test/")),
        ("http://good.test/", ""),
        ("http://d.test/", canonical("http://good.test/")),
        ("http://a.test/1?other", ""),
        (None, canonical("http://bad.test/")),
    ]
    assert collect_verdicts(pages(any_spark, rows)) == [BLOCK] * 6 + [ALLOW] * 4


def test_block_propagates_through_long_redirect_chain_and_star_graph(spark):
    chain = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(300)]
    star = [(f"http://spoke{n}.test/", "http://hop.test/0") for n in range(300)]
    links = [*chain, *star, ("http://hop.test/300", "http://bad.test/"), (None, None)]
    redirects = literal_table(spark, links, "url string, target string")
    pages_df = pages(
        spark, [(url, None) for url, _ in chain + star] + [("http://hop.test/x", None)]
    )
    assert collect_verdicts(pages_df, redirects=redirects) == [BLOCK] * 600 + [ALLOW]


def test_relative_links_resolve_against_page_url(spark):
    targets = [
        "x",
        "./x",
        "../x",
        "../../../x",
        "/y/../x?a=1",
        "?q=2",
        "..",
        "z/.",
        "//h{}.test/w",
    ]
    base_urls = [f"http://h{index}.test/a/b/page?old" for index in range(len(targets))]
    targets = [target.format(index) for index, target in enumerate(targets)]
    redirect_rows = [
        (urljoin(*link), "http://bad.test/")
        for link in zip(base_urls, targets, strict=True)
    ]
    pages_df = pages(spark, zip(base_urls, map(canonical, targets), strict=True))
    redirects = literal_table(spark, redirect_rows, "url string, target string")
    assert collect_verdicts(pages_df, redirects=redirects) == [BLOCK] * len(targets)


def test_extracts_links_only_from_active_canonical_and_refresh_tags(spark):
    html = f"""<!-- {canonical("/comment")} --><script>'{canonical("/script")}'</script>
        <link rel=stylesheet href=/style><a rel=canonical href=/anchor>
        <meta http-equiv="refresh" content="30"><meta name=x content="0; url=/other">
        <LINK HREF='/one?a=1&amp;b=2' REL=Canonical>
        <meta http-equiv="refresh" content="5;url=/two">"""
    links = extract_alias_links(pages(spark, [("http://a.test/", html)])).collect()
    assert [link.target for link in links] == ["/one?a=1&b=2", "/two"]


def test_allows_url_when_rules_tie_or_are_empty(spark):
    pages_df = pages(spark, [("http://bad.test/", None)])
    assert (
        collect_verdicts(pages_df, [*RULES, UrlRule(ALLOW, "bad.test")])
        == collect_verdicts(pages_df, [])
        == [ALLOW]
    )


def test_rules_dataframe_and_rules_list_give_same_results(any_spark):
    rng = random.Random(0)

    def random_host_and_path(min_labels: int = 1) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 3))
        return ".".join(labels), "/" + "".join(rng.choices("xé/", k=rng.randint(0, 4)))

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(2)) for _ in range(60)
    ]
    rules += [
        rules[0],
        UrlRule(BLOCK, "b", ""),
        UrlRule(ALLOW, "a.a"),
        UrlRule(BLOCK, "a.a"),
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(400)]
    htmls = [*map(canonical, urls[-40:]), *[None] * 360]
    pages_df = pages(any_spark, zip(urls, htmls, strict=True))
    expected = classify_urls(pages_df, rules).collect()
    assert (
        any(row.alias_rule for row in expected)
        and len({row.rule for row in expected}) > 10
    )
    result = classify_urls(pages_df, make_rules_df(any_spark, map(astuple, rules)))
    assert_same_rows(result.collect(), expected)


def test_large_blocklist_skewed_to_one_host(spark):
    ids_df = spark.range(200_000)
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'a://w.big.test/' || id || '/x' AS url", "'' html"
    )
    rules_df = ids_df.where("id % 2 = 0").selectExpr(
        "'block' AS verdict", "'big.test' AS host", "'/' || id || '/' AS path"
    )
    counts_df = (
        classify_urls(pages_df, rules_df).groupBy(col("page_id") % 2, "verdict").count()
    )
    assert_same_rows(counts_df.collect(), [(0, BLOCK, 100_000), (1, ALLOW, 100_000)])


def test_rules_dataframe_edge_cases_and_validation(spark):
    pages_df = pages(spark, [("http://bad.test/x", None)])
    assert collect_verdicts(pages_df, make_rules_df(spark, [])) == [ALLOW]
    assert collect_verdicts(
        pages_df, make_rules_df(spark, [(BLOCK, "bad.test", None)])
    ) == [BLOCK]
    for invalid_rule in [
        (None, "a"),
        ("deny", "a"),
        (BLOCK, None),
        (BLOCK, ""),
        (BLOCK, "A.test"),
    ]:
        with pytest.raises(ValueError, match="A rule needs"):
            classify_urls(pages_df, make_rules_df(spark, [(*invalid_rule, "/")]))


def test_empty_input_returns_no_rows(spark):
    assert collect_verdicts(pages(spark, [])) == []


def test_query_classifies_realistic_crawl_without_python_udfs(spark, test_data):
    crawl = pq.read_table(test_data / "sf0.1" / "pages.parquet").to_pylist()
    result = url_verdicts(spark, str(test_data / "sf0.1"))
    assert_same_rows(
        result.collect(),
        [expected_row_without_redirects(p["page_id"], p["url"]) for p in crawl],
    )
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
