"""URL allowlist and blocklist filtering, propagated through redirects and canonical links.

A blocked site stays reachable through mirrors, short links and moved pages. URLs linked in either
direction and over any number of hops form a connected component and can inherit its verdict.
"""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.components import connected_components
from flightmarts.llm.native_text import ascii_lower
from flightmarts.llm.tasks import Columns, decode_texts, map_partitions, materialize
from flightmarts.operators.joins import broadcast_if_small, join_aggregate

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENTS_AND_BODY = r"(?is)<!--.*?(?:-->|\z)|<body[\s>].*"
_CANONICAL_TAG = r"""(?i)<link(?=\s)[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TAG = r"""(?i)<meta(?=\s)[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by`` per page.

    ``rules`` has columns (``host``, ``path``, ``verdict``). A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence, and ties resolve to allow. A URL
    with no matching rule inherits from its aliases: allow if a rule allows any of them, else block
    if a rule blocks any, else ``default``. Aliases come from ``extract_aliases`` and the crawler's
    ``redirects`` (``url``, ``target``), and need not appear in ``pages``.

    A null URL or one without ``://`` has an empty host and path, and no rule or alias. Duplicate
    rows are preserved and ids are passed through. Rules with no host or an invalid verdict are
    ignored, and a rule with no path matches every path.
    """
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(
        links.select(_place("url").alias("one"), _place("target").alias("other"))
    )
    page_urls = pages.select("page_id", _place("url").alias("place")).select(
        "page_id", "place.*"
    )
    linked_urls = links.select(F.inline(F.array("one", "other"))).distinct()
    all_urls = (
        page_urls.select("host", "path")
        .union(linked_urls.select("host", "path"))
        .distinct()
    )
    rule_matches = materialize(_match_longest_rules(all_urls, rules))

    components = connected_components(
        links.select(F.col("one.node").alias("one"), "other.node")
    )
    aliases = linked_urls.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    # "allow" sorts before "block", so min() gives precedence to an explicit allow.
    component_verdicts = (
        aliases.join(rule_matches, ["host", "path"])
        .groupBy("component")
        .agg(F.min("verdict").alias("inherited"))
    )
    inherited_verdicts = join_aggregate(
        aliases.select("node", "component").distinct(),
        component_verdicts,
        ["component"],
    )

    page_verdicts = page_urls.join(rule_matches, ["host", "path"], "left").join(
        inherited_verdicts, "node", "left"
    )
    decided_by = (
        F.when(F.col("verdict").isNotNull(), "rule")
        .when(F.col("inherited").isNotNull(), "alias")
        .otherwise("default")
    )
    verdict = F.coalesce("verdict", "inherited", F.lit(default))
    return page_verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        decided_by.alias("decided_by"),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract (``url``, ``target``) from the canonical link and meta refresh in each page's head.

    Relative targets are resolved against the page URL. Null pages and unparseable targets are
    skipped.
    """

    def resolve_targets(batch: pa.RecordBatch) -> Columns:
        targets = map(
            _resolve_url, decode_texts(batch["url"]), decode_texts(batch["target"])
        )
        return {"url": batch["url"], "target": list(targets)}

    html_heads = pages.select(
        "url", F.regexp_replace("html", _COMMENTS_AND_BODY, "").alias("head")
    )
    targets = [
        F.regexp_extract(F.regexp_extract("head", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    links = html_heads.select("url", F.explode(F.array(*targets)).alias("target"))
    links = links.where("url IS NOT NULL AND target != ''")
    schema = "url string, target string"
    return map_partitions(
        links, lambda batches: map(resolve_targets, batches), schema
    ).dropna()


def _resolve_url(url: str, target: str) -> str | None:
    try:
        return urljoin(url, html.unescape(target) if ";" in target else target)
    except ValueError:
        return None


def _place(url: str) -> Column:
    """Parse a URL into host, path and a graph ``node`` key that ignores scheme and fragment."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    node = F.when(
        host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query)
    )
    return F.struct(host.alias("host"), path.alias("path"), node.alias("node"))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` for each matched (``host``, ``path``)."""
    rules = rules.select(
        ascii_lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    ).where((F.col("domain") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = broadcast_if_small(rules.distinct())
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(-F.length(rule), "verdict", rule.alias("rule"))
    return (
        urls.withColumn("domain", F.explode(F.array_distinct(domains)))
        .join(rules, "domain")
        .where(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
