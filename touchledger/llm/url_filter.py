"""URL allow and block rules, propagated across redirects and canonical links.

URLs connected by redirects or canonical links are aliases of the same page. Blocking one therefore
blocks the rest, unless a rule explicitly allows one of them. This module uses only built-in
DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from touchledger.plans.components import connected_components
from touchledger.plans.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Given ``host`` and ``path``, adds ``fitting``: the best matching rule's ``verdict`` and ``name``.
_Matcher = Callable[[DataFrame], DataFrame]

_INVALID_RULE_MESSAGE = f"A rule needs {ALLOW} or {BLOCK} and a lower-case host"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host`` and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"{_INVALID_RULE_MESSAGE}: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``. The longest
    matching rule applies, and allow wins ties. An unmatched page inherits the verdict of
    ``alias_rule``, a rule matching one of its aliases, with allow taking precedence over block.
    Otherwise it is allowed. Aliases need not have been crawled; they come from the pages' HTML
    and from ``redirects`` (``url``, ``target``), such as a crawler's log of 3xx responses.

    A null URL or one without ``://`` has an empty host and path and no aliases, and is allowed.
    Null HTML has no links. Duplicate rows are preserved, and other columns are ignored.

    A list of rules compiles to one expression, which suits up to several hundred rules. Pass larger
    sets as a DataFrame of ``verdict``, ``host`` and ``path``, which is joined and can be any size.
    In that form a null path defaults to ``/``, duplicates are allowed, and invalid rules raise.
    """
    matcher = (
        _build_table_matcher(rules)
        if isinstance(rules, DataFrame)
        else _build_list_matcher(rules)
    )
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    inherited_rules = materialize_result(
        pages.sparkSession, lambda: _propagate_alias_rules(links, matcher)
    )
    url = col("url").cast("string")
    parsed_urls = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
        _normalize_url(url).alias("node"),
    )
    return (
        matcher(parsed_urls)
        .join(inherited_rules, "node", "left")
        .select(
            "page_id",
            "host",
            "path",
            col("fitting.name").alias("rule"),
            coalesce("fitting.verdict", "inherited.verdict", lit(ALLOW)).alias(
                "verdict"
            ),
            when(col("fitting").isNull(), col("inherited.name")).alias("alias_rule"),
        )
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a (``url``, ``target``) row for each canonical link and meta refresh in the HTML."""
    tag = col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)\bcanonical\b"
    )
    target = when(is_canonical, _extract_attribute(tag, "href")).when(
        lower(_extract_attribute(tag, "http-equiv")) == "refresh",
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
    )
    tags = regexp_extract_all(col("html").cast("string"), lit(_LINK_OR_META_TAG), 1)
    return (
        pages.select(
            col("url").cast("string"), explode(array_remove(tags, "")).alias("tag")
        )
        .select("url", replace(trim(target), lit("&amp;"), lit("&")).alias("target"))
        .where(col("target") != "")
    )


def _propagate_alias_rules(links: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return each linked URL (``node``) with the rule ``inherited`` from its connected component."""
    resolved = materialize(
        links.select("url", _resolve_url(col("url"), col("target")).alias("to"))
    )
    edges = resolved.select(
        _normalize_url(col("url")).alias("a"), _normalize_url(col("to")).alias("b")
    )
    members = materialize(connected_components(edges))
    matched = matcher(
        members.withColumns(
            {"host": _extract_host(col("node")), "path": _extract_path(col("node"))}
        )
    )
    # The verdict is the first struct field, and "allow" sorts before "block".
    component_rules = (
        matched.groupBy("component").agg(F.min("fitting").alias("inherited")).dropna()
    )
    return members.join(materialize(component_rules), "component").select(
        "node", "inherited"
    )


def _build_list_matcher(rules: Sequence[UrlRule]) -> _Matcher:
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        verdict = lit(rule.verdict).alias("verdict")
        name = lit(rule.name).alias("name")
        return when(is_match, struct(verdict, name))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict, rule.name)
    )
    null_rule = lit(None).cast("struct<verdict: string, name: string>")
    return lambda df: df.withColumn(
        "fitting", coalesce(*map(match_rule, sorted_rules), null_rule)
    )


def _build_table_matcher(rules_df: DataFrame) -> _Matcher:
    """Build a matcher that joins URLs to rules on parent domain and path prefix.

    Every join is an equi-join against a materialized table with unique keys. This avoids a cross
    product of a site's pages and rules, and lets adaptive query execution split skewed sites.
    """
    rules = _validate_and_deduplicate_rules(rules_df)
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parent_domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("cuts"))
    )
    name = concat("domain", "prefix").alias("name")
    best_rule = min_by(
        struct("verdict", name), struct(-F.length(name), "verdict", name)
    )

    def match_rules(df: DataFrame) -> DataFrame:
        matches = (
            df.select(
                "host", "path", explode(array_distinct(parent_domains)).alias("domain")
            )
            .join(prefix_lengths, "domain")
            .withColumn(
                "cut",
                explode(F.filter("cuts", lambda length: length <= F.length("path"))),
            )
            .withColumn("prefix", left("path", col("cut")))
            .join(rules, ["domain", "prefix"])
            .groupBy("host", "path")
            .agg(best_rule.alias("fitting"))
        )
        return df.join(materialize(matches), ["host", "path"], "left")

    return match_rules


def _validate_and_deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Validate rules and keep one ``verdict`` per ``domain`` and ``prefix``, preferring allow."""
    verdict, host, path = (
        col(name).cast("string") for name in ("verdict", "host", "path")
    )
    is_valid = verdict.isin(ALLOW, BLOCK) & (host != "") & (host == lower(host))
    if (
        invalid_row := rules_df.where(~is_valid.eqNullSafe(True))
        .select(verdict, host, path)
        .first()
    ):
        raise ValueError(f"{_INVALID_RULE_MESSAGE}: {invalid_row}")
    grouped = rules_df.groupBy(
        host.alias("domain"), coalesce(path, lit("/")).alias("prefix")
    )
    return materialize(grouped.agg(F.min(verdict).alias("verdict")))


def _extract_host(url: Column) -> Column:
    raw_host = regexp_extract(url, _HOST_PATH_QUERY, 1)
    lowercased = translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(lowercased, lit(""))


def _extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, 2), lit(""))


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify a page. Return null without a host."""
    path = when(_extract_path(url) == "", "/").otherwise(_extract_path(url))
    query = regexp_extract(url, _HOST_PATH_QUERY, 3)
    return when(
        _extract_host(url) != "", concat(lit("://"), _extract_host(url), path, query)
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against the ``base`` URL. The result may omit the scheme."""
    origin = concat(lit("://"), _extract_host(base))
    base_dir = concat(regexp_replace(_extract_path(base), "/[^/]*$", ""), lit("/"))
    path, suffix = (
        regexp_extract(target, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    absolute_path = when(path.startswith("/"), path).otherwise(concat(base_dir, path))
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("#") | (target == ""), base)
        .when(path == "", concat(origin, _extract_path(base), suffix))
        .otherwise(concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(raw_value, r"""(?s)^(["'])(.*)\1$""", "$2")
