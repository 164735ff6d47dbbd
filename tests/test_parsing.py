"""Tests for parsing referrers, product lists and timestamps. The malformed inputs are synthetic."""

from __future__ import annotations

import ipaddress
import random
from datetime import date
from decimal import Decimal
from urllib.parse import parse_qsl

import pytest
from pyspark.sql.functions import col

from tests.support import make_hit, make_hits_df, search, collect_sorted_rows
from touchledger.functions import urls
from touchledger.functions.text import SPACE_PATTERN, WHITESPACE
from touchledger.operators import hits as operators
from touchledger.plans.literals import literal_table
from touchledger.rules import MAX_INLINE_ENGINES, PUBLIC_ENGINES, Rules

GOOGLE = "http://www.google.com/s?"
NO_TOUCH = (None, None)

TOUCH_CASES = {
    "http://www.google.com/search?q=Ipod": ("google.com", "ipod"),
    "http://search.yahoo.com/search?p=cd+player": ("yahoo.com", "cd player"),
    "http://www.bing.com/search?q=Zune&form=QBLH": ("bing.com", "zune"),
    "http://search.msn.com/results.aspx?q=Xbox": ("bing.com", "xbox"),
    "http://www.bing.com/search?q=&qs=n": ("bing.com", "n"),
    "http://u:p@WWW.Google.com:80/?q=a": ("google.com", "a"),
    "//www.google.com/?q=a": ("google.com", "a"),
    "\xa0http://www.goo\tgle.com?q=a\nb ": ("google.com", "ab"),
    GOOGLE + "p=b&q=a": ("google.com", "a"),
    GOOGLE + "q=&q=b": ("google.com", "b"),
    GOOGLE + "q=+&q=b&p=c": ("google.com", "c"),
    GOOGLE + "q=%C2%A0%1f&text=T": ("google.com", "t"),
    GOOGLE + "%71=a": ("google.com", "a"),
    GOOGLE + "q=c%2B%2B": ("google.com", "c++"),
    GOOGLE + "q=100%": ("google.com", "100%"),
    GOOGLE + "q=%2541": ("google.com", "%41"),
    GOOGLE + "q=a  b": ("google.com", "a  b"),
    GOOGLE + "q=a=b;p=c": ("google.com", "a=b;p=c"),
    GOOGLE + "q=a#b": ("google.com", "a"),
    GOOGLE + "q=ΟΔΟΣ+İ": ("google.com", "ΟΔΟΣ İ".lower()),
    GOOGLE + "x=y&" * 20_000 + "q=" + "+" * 20_000 + "far": ("google.com", "far"),
    GOOGLE + "p=b&q= ": ("google.com", "b"),
    GOOGLE + "Q=a": NO_TOUCH,
    GOOGLE + "aq=a&x=?q=b": NO_TOUCH,
    GOOGLE + "x=1#&q=a": NO_TOUCH,
    "http://www.google.com/": NO_TOUCH,
    "http://www.google.com/#q=a": NO_TOUCH,
    "www.google.com/?q=a": NO_TOUCH,
    "http://www.google.de/?q=a": NO_TOUCH,
    "http://www.google.com@evil.test/?q=a": NO_TOUCH,
    "http://[bad/?q=a": NO_TOUCH,
    "http://shop.test/cart?q=a": NO_TOUCH,
    "": NO_TOUCH,
    None: NO_TOUCH,
}

HOST_CASES = {
    "x+1.-://A.test:80:90/b": "a.test",
    "//a@b@c.test?d@e": "c.test",
    "//%41.test#f": "%41.test",
    "//[2001:DB8::1]:80/": "2001:db8::1",
    "//me@[::ffff:192.0.2.1]": "::ffff:192.0.2.1",
    "//a.test/[x]": "a.test",
    "\xa0 //a.test \x1f": "a.test",
    "//a.test /b": "a.test ",
    "//a.test :80 ": "a.test ",
    "//[::1] ": "::1",
    "// ": None,
    "//[a.test]/": None,
    "//[::1]x/": None,
    "//[me]@a.test/": None,
    "//a.test:[80]/": None,
    "//me@:80/": None,
    "1x://a.test": None,
    "http:///a": None,
    "http:/a.test": None,
}

REVENUE_CASES = {
    ("E;Zune;1;250;", "1"): "250",
    ("E;A;1;100;,E;B;1;50;", "1"): "150",
    ("E;Zune;1;250;", "2,12"): "0",
    ("", "1"): "0",
    (None, None): "0",
    (None, "1"): "0",
    ("E;Ipod;1;;", "1"): "0",
    ("bad", "1"): "0",
    ("E;A;3;100", "1"): "100",
    ("E;A;1;100;", "11,12,01,1.0,1 1"): "0",
    ("E;A;1;100;", "2, 1\xa0"): "100",
    ("E;A;1;100;", "1,1"): "100",
    ("E;A;1;100;,E;B;1;-130;", "1"): "-30",
    ("E;A;1;$5;,E;B;1; 1e2 ;", "1"): "100",
    ("E;A;1;1,299.00;", "1"): "1",
    ("E;A, B;1;100;", "1"): "0",
    ("E;A;1;nan;,E;B;1;5;", "1"): "5",
    ("E;A;1;999999999999.999999;," * 500, "1"): "499999999999999.9995",
}

AMOUNT_CASES = {
    "+5.": "5",
    ".5": "0.5",
    "0.0000005": "0.000001",
    "-0.0000005": "-0.000001",
    "1E-3": "0.001",
    "0e99": "0",
    "1e-999999999": "0",
    "0" * 60 + "1": "1",
    "999999999999.9999995": None,
    "1e12": None,
    "1e999999999": None,
    "1e99999999999": None,
    **dict.fromkeys(["", ".", "e5", "5d", "0x1p3", "inf", "1_000", "1 0", "--1", "５"]),
}

TIME_CASES = {
    "0": (0, date(1970, 1, 1)),
    "\t+0086399 ": (86399, date(1970, 1, 1)),
    "4102444799": (4102444799, date(2099, 12, 31)),
    "4102444800": (4102444800, None),
    "+000086400": (86400, date(1970, 1, 2)),
    "2025-01-06": (None, None),
    "1.000000e9": (None, None),
    "-1": (-1, None),
    str(-(2**63)): (-(2**63), None),
    **dict.fromkeys(
        [str(2**63), "17.5", "1e3", "", "soon", "１２", None], (None, None)
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def collect_results_by_case(cases, result_df, *columns) -> dict:
    rows = result_df.orderBy("hit_seq").select(*columns).collect()
    return {
        case: tuple(row) if row[1:] else row[0]
        for case, row in zip(cases, rows, strict=True)
    }


def random_texts(tokens: list[str], count: int, longest: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, longest))) for _ in range(count)
    ]


def test_parses_search_engine_and_keyword(session):
    hits = make_hits_df(session, [make_hit(referrer=url) for url in TOUCH_CASES])
    assert (
        collect_results_by_case(
            TOUCH_CASES, operators.enrich_hits(hits), "domain", "keyword"
        )
        == TOUCH_CASES
    )


def test_parses_referrer_hosts(session):
    hits = make_hits_df(session, [make_hit(referrer=url) for url in HOST_CASES])
    assert (
        collect_results_by_case(HOST_CASES, operators.referrer_hosts(hits), "host")
        == HOST_CASES
    )
    assert (
        collect_results_by_case(HOST_CASES, hits, urls.host(urls.origin("referrer")))
        == HOST_CASES
    )


def test_computes_hit_revenue(session):
    hits = make_hits_df(
        session, [make_hit(product_list=p, event_list=e) for p, e in REVENUE_CASES]
    )
    expected = {case: Decimal(amount) for case, amount in REVENUE_CASES.items()}
    assert (
        collect_results_by_case(REVENUE_CASES, operators.hit_revenue(hits), "revenue")
        == expected
    )


def test_parses_line_item_amounts(session):
    hits = make_hits_df(
        session, [make_hit(product_list=f"E;A;1;{text};") for text in AMOUNT_CASES]
    )
    expected = {
        text: amount and Decimal(amount) for text, amount in AMOUNT_CASES.items()
    }
    assert (
        collect_results_by_case(
            AMOUNT_CASES, operators.product_line_items(hits), "amount"
        )
        == expected
    )


def test_parses_hit_timestamps(session):
    hits = make_hits_df(session, [make_hit(hit_time_gmt=text) for text in TIME_CASES])
    assert (
        collect_results_by_case(
            TIME_CASES, operators.normalize_hits(hits), "hit_time", "hit_date"
        )
        == TIME_CASES
    )


def test_line_item_position_counts_blank_entries(spark):
    hits = make_hits_df(
        spark, [make_hit(product_list=" , Toys ;Kite;2147483648;3;x,,;")]
    )
    assert collect_sorted_rows(operators.product_line_items(hits)) == [
        (1, 1, "Toys", "Kite", None, 3),
        (1, 3, "", "", None, None),
    ]


def test_recognises_all_public_engine_hosts(spark):
    hits = make_hits_df(spark, [search("a", host=host) for host in PUBLIC_ENGINES])
    assert (
        collect_results_by_case(
            PUBLIC_ENGINES, operators.search_touches(hits), "domain"
        )
        == PUBLIC_ENGINES
    )


def test_joins_engine_list_above_inline_limit(spark):
    hosts = [(f"h{n}.test", f"engine {n % 7}") for n in range(MAX_INLINE_ENGINES + 50)]
    rules = Rules.from_engine_table(
        literal_table(spark, hosts, "host string, domain string")
    )
    hits = make_hits_df(
        spark, [search("a", host="h300.test"), search("b", host="x.test"), make_hit()]
    )
    assert collect_sorted_rows(
        operators.enrich_hits(hits, rules).select("hit_seq", "domain", "keyword")
    ) == [
        (1, "engine 6", "a"),
        (2, None, None),
        (3, None, None),
    ]


def test_whitespace_regex_matches_whitespace_constant(spark):
    characters = literal_table(
        spark, [[chr(code_point)] for code_point in range(1, 0xD800)], "c string"
    )
    assert {
        row.c for row in characters.where(col("c").rlike(SPACE_PATTERN)).collect()
    } == set(WHITESPACE)


def test_query_string_decoding_matches_urllib(spark):
    escapes = (
        "%20 %41 %25 %26 %3d %80 %A0 %bf %C0 %C3 %E0 %E2 %ED %F0 %F4 %90 %FF".split()
    )
    queries = random_texts(
        [*escapes, *"==&+%aé4 ?", "🎁", "%-1"], count=5000, longest=10
    )
    hits = make_hits_df(spark, [make_hit(referrer=f"?{query}#") for query in queries])
    expected = [
        (hit_seq, position, name, value)
        for hit_seq, query in enumerate(queries, 1)
        for position, (name, value) in enumerate(parse_qsl(query))
    ]
    assert collect_sorted_rows(operators.referrer_query_params(hits)) == expected


def test_keyword_uses_highest_priority_non_blank_parameter(spark):
    rules = Rules(keyword_params=("q", "a b", "%", "", "é&"))
    param_prefixes = (
        "&q= &%71= &Q= &a+b= &a%20b= &%= &%25= &= &é%26= &%c3%A9%26=".split()
    )
    queries = random_texts(
        [*param_prefixes, *"+xY&=", "%09", "%E2%80%83", "%E2"], count=5000, longest=8
    )
    hits = make_hits_df(
        spark, [make_hit(referrer=f"?{query[1:]}") for query in queries]
    )

    params = operators.referrer_query_params(hits).toPandas().sort_values("position")
    params = params.drop_duplicates(["hit_seq", "name"]).assign(
        keyword=lambda df: df.value.str.strip().str.lower(),
        priority=lambda df: df.name.map(
            {n: i for i, n in enumerate(rules.keyword_params)}
        ),
    )
    selected_params = (
        params[params.keyword != ""]
        .dropna()
        .sort_values("priority")
        .drop_duplicates("hit_seq")
    )
    expected = sorted(
        selected_params[["hit_seq", "name", "keyword"]].itertuples(
            index=False, name=None
        )
    )
    assert collect_sorted_rows(operators.search_keywords(hits, rules)) == expected


def test_bracketed_hosts_must_be_valid_ipv6(spark):
    def get_expected_host(text: str) -> str | None:
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return None
        return text

    tokens = [
        "1:",
        "abcd:",
        "0:",
        "f:",
        ":",
        "::",
        "2",
        "12345",
        "192.0.2.1",
        "256.0.0.1",
    ]
    candidates = sorted(set(random_texts(tokens, count=20_000, longest=9)))
    hits = make_hits_df(
        spark, [make_hit(referrer=f"//[{text}]/") for text in candidates]
    )
    actual = collect_results_by_case(candidates, operators.referrer_hosts(hits), "host")
    assert actual == {text: get_expected_host(text) for text in candidates}
