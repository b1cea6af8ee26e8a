"""URL filtering with allow and block rules that propagate across redirects and canonical links."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
)

from reelspark.llm.frames import broadcast_if_small, stage
from reelspark.operators.graph import connected_components
from reelspark.operators.joins import skew_join

RULES_SCHEMA = "host string, path string, action string"

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


def apply_url_rules(
    urls: DataFrame, rules: DataFrame, links: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` columns based on ``url``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, then the longer host, then ``allow``. A matched URL gets that
    rule's action.

    ``links`` holds the ``source`` and ``target`` URLs of redirects and canonical links. URLs are
    aliases if they are linked or equal after ``normalize_url``; aliasing is symmetric and
    transitive. An unmatched URL inherits its aliases' action, with ``allow`` overriding ``block``,
    and ``alias_rule`` names the inherited rule. All other URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path and gets the default. Rules and
    links containing nulls are ignored, as are unknown actions. All input rows are preserved,
    including duplicates. Existing columns are kept unless one of the five added ones replaces them.
    """
    rules = _RuleMatcher(rules)
    edges = links.select("source", "target")
    edges = stage(
        edges.filter(
            normalize_url("source").isNotNull() & normalize_url("target").isNotNull()
        )
    )
    roots = connected_components(
        edges.select(
            normalize_url("source").alias("a"), normalize_url("target").alias("b")
        )
    )

    all_urls = urls.select("url").union(
        edges.select(explode(array("source", "target")))
    )
    all_urls = stage(all_urls.filter(normalize_url("url").isNotNull()).distinct())
    all_urls = all_urls.join(rules.best(all_urls), "url", "left").withColumn(
        "node", normalize_url("url")
    )
    all_urls = skew_join(all_urls, roots, "node", "left")
    all_urls = stage(
        all_urls.select("url", "own", coalesce("root", "node").alias("root"))
    )

    # Structs compare by their first field, and "allow" sorts before "block".
    component_rules = (
        all_urls.filter("own IS NOT NULL")
        .groupBy("root")
        .agg(F.min("own").alias("passed_on"))
    )
    verdicts = skew_join(all_urls, component_rules, "root", "left")
    rows = urls.select("url", struct("*").alias("row"))
    added_cols = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": col("own.rule"),
        "verdict": coalesce("own.action", "passed_on.action", lit(default)),
        "alias_rule": when(isnull("own"), col("passed_on.rule")),
    }
    input_cols = {
        name: col("row")[name]
        for name in urls.columns
        if name.lower() not in added_cols
    }
    joined = skew_join(rows, verdicts, "url", "left")
    return joined.select(
        *(column.alias(name) for name, column in (input_cols | added_cols).items())
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract each page's canonical link and meta refresh target from ``html`` as absolute URLs."""
    markup = regexp_replace(
        "html", r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)", ""
    )
    pages = pages.filter(col("html").rlike("(?i)canonical|refresh"))
    pages = pages.select(col("url").alias("source"), markup.alias("markup"))
    canonical = _extract_attribute("link", "rel", "canonical", "href")
    refresh = _extract_attribute("meta", "http-equiv", "refresh", "content")
    refresh = regexp_extract(refresh, r"""(?i)[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1)
    links = pages.select("source", explode(array(canonical, refresh)).alias("target"))
    links = links.withColumn("target", trim(replace("target", lit("&amp;"), lit("&"))))
    return links.filter("target <> ''").withColumn(
        "target", _resolve_url("target", "source")
    )


def url_host(url: str) -> Column:
    return translate(_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: str) -> Column:
    return _url_part(url, 2)


def normalize_url(url: str) -> Column:
    """Normalize a URL so common redirect variants compare equal. Return null if it has no host.

    Strips the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(url_host(url), r"^www\.|\.?(:80|:443)?$", "")
    path = regexp_replace(url_path(url), "/$", "")
    query_params = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = concat(host, path, lit("?"), array_join(query_params, "&"))
    return when(_url_part(url, 1) != "", normalized)


def _url_part(url: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _extract_attribute(tag: str, key: str, value: str, attribute: str) -> Column:
    """Extract ``attribute`` from the first ``tag`` in ``markup`` with ``key`` set to ``value``."""
    tag_pattern = rf"""(?i)<{tag}(?=\s)(?=[^<>]*?\s{key}\s*=\s*["']?{value}\b)[^<>]*+"""
    attribute_pattern = rf"""(?i)\s{attribute}\s*=\s*("[^"]*+"|'[^']*+'|\S++)"""
    raw_value = regexp_extract(
        regexp_extract("markup", tag_pattern, 0), attribute_pattern, 1
    )
    return regexp_replace(raw_value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _resolve_url(reference: str, base: str) -> Column:
    target = col(reference)
    scheme = regexp_extract(base, "^[^:]*:", 0)
    origin = concat(scheme, lit("//"), url_host(base))
    dir_segments = F.slice(
        split(url_path(base), "/"), 1, regexp_count(url_path(base), lit("/"))
    )
    dot_segments = regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    depth = greatest(
        size(dir_segments) - regexp_count(dot_segments, lit(r"\.\./")), lit(1)
    )
    suffix = substr(target, length(dot_segments) + 1)
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(scheme, target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.rlike("^[?#]"), concat(origin, url_path(base), target))
        .otherwise(
            concat(
                origin,
                array_join(F.slice(dir_segments, 1, depth), "/"),
                lit("/"),
                suffix,
            )
        )
    )


class _RuleMatcher:
    """Matches URLs to rules using equi-joins, which scales to any number of rules per host."""

    def __init__(self, rules: DataFrame):
        host = translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias(
            "domain"
        )
        rules = rules.filter(
            "host <> '' AND path IS NOT NULL AND action IN ('allow', 'block')"
        )
        rules = rules.groupBy(host, col("path").alias("prefix"))
        self.rules = stage(rules.agg(F.min("action").alias("action")))
        n_labels = F.max(size(split("domain", r"\.")))
        self.n_rules, self.n_labels = self.rules.agg(count("*"), n_labels).first()

    def best(self, urls: DataFrame) -> DataFrame:
        """Return each matched ``url`` with its most specific rule's action and name as ``own``."""
        host = col("host")
        label_counts = sequence(lit(1), lit(self.n_labels or 1))
        host_suffix = partial(call_function, "substring_index", host, lit("."))
        domains = transform(label_counts, lambda n: host_suffix(-n))
        candidates = urls.select(
            "url", url_host("url").alias("host"), url_path("url").alias("path")
        )
        candidates = candidates.withColumn("domain", explode(array_distinct(domains)))
        prefix_lengths = self.rules.select(
            "domain", length("prefix").alias("length")
        ).distinct()
        candidates = skew_join(
            candidates, broadcast_if_small(prefix_lengths, self.n_rules), "domain"
        )
        candidates = candidates.filter(length("path") >= col("length"))
        candidates = candidates.withColumn("prefix", left("path", "length"))
        matches = skew_join(
            candidates,
            broadcast_if_small(self.rules, self.n_rules),
            ["domain", "prefix"],
        )
        matched_rule = struct("action", concat("domain", "prefix").alias("rule"))
        specificity = struct(length("domain") + col("length"), length("domain"))
        return matches.groupBy("url").agg(
            max_by(matched_rule, specificity).alias("own")
        )
