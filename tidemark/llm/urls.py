"""URL filtering: rules by host and path, carried to aliases of a page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A-Z lower-cased; empty without it."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*", 0), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #``; empty for a url without ``://``."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*([^?#]*)", 1)


def with_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``found``, the longest fitting rule as ``struct<rule, verdict>`` or null, by ``host`` and ``path``.

    Every host is spelled out with the domains above it and meets the rules of
    each by a join, so there may be as many rules as pages. Each different page
    address is looked up once.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = rows.where("host <> ''").select("host", "path").distinct()
    known = rules.select("verdict", F.col("host").alias("domain"), F.col("path").alias("begin"))
    fitting = pages.withColumn("domain", F.explode(above)).join(known, "domain").where(F.col("path").startswith(F.col("begin")))
    rule = F.concat("domain", "begin")
    found = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), F.length("domain").alias("of_host"), rule.alias("rule"), "verdict")).alias("found")
    )
    found = found.select("host", "path", F.struct("found.rule", "found.verdict").alias("found"))
    return rows.join(found, ["host", "path"], "left")


def _address(url: Column) -> Column:
    """Host, path without a last ``/``, and query: the same for http and https and any fragment."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path_of(url), r"/+$", ""), query)


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    ends_in_dots = path.rlike(r"/\.\.?$")
    return F.concat(F.array_join(steps, "/"), F.when(ends_in_dots, "/").otherwise(""))


def _absolute(target: Column, url: Column) -> Column:
    """A link's target as a url, seen from the page that holds it."""
    site, page = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    folder = F.when(page == "", "/").otherwise(F.regexp_replace(page, r"[^/]*$", ""))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("#"), F.concat(site, page, F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)))
        .when(target.startswith("?"), F.concat(site, page, target))
        .when(target.startswith("/"), F.concat(site, _without_dots(path), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def judge(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Allows or blocks every page: ``(page_id, host, path, rule, verdict)``, one row per row.

    The longest fitting rule decides; of equally long ones, that of the longer
    host. ``rules`` may be a table of ``verdict, host, path``. A page without a rule takes the decision of its aliases:
    pages are aliases if their urls differ only in scheme, fragment or a last
    ``/``, or if redirects (meta refresh) or canonical links connect them. An
    explicit allow among aliases goes before a block; without either, the page
    is allowed. A null url, or one without ``://``, has empty host and path,
    no rule and no aliases. A null html has no links.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")
    url = F.col("url")
    known = F.locate("://", url) > 0
    seen = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                        F.when(known, F.md5(_address(url))).alias("alias"))
    seen = with_rule(seen, rules)

    targets = F.array(F.regexp_extract(F.col("html"), CANONICAL, 1), F.regexp_extract(F.col("html"), REFRESH, 1))
    linked = pages.where(known & F.col("html").isNotNull()).select("url", F.explode(targets).alias("target"))
    linked = linked.where(F.col("target") != "").withColumn("target", _absolute(F.col("target"), url))
    classes = connected_components(linked.select(F.md5(_address(url)), F.md5(_address(F.col("target")))))

    explicit = seen.where(F.col("found").isNotNull()).select("alias", F.col("found.verdict").alias("verdict"))
    target = F.col("target")
    pointed = linked.select(F.md5(_address(target)).alias("alias"), host_of(target).alias("host"), path_of(target).alias("path"))
    pointed = with_rule(pointed, rules).select("alias", "found.verdict")
    by_alias = explicit.union(pointed.where(F.col("verdict").isNotNull())).groupBy("alias").agg(F.min("verdict").alias("verdict"))
    by_class = (
        by_alias.join(classes.withColumnRenamed("node", "alias"), "alias", "left")
        .groupBy(F.coalesce("root", "alias").alias("root"))
        .agg(F.min("verdict").alias("inherited"))
    )
    open_pages = seen.where(F.col("found").isNull())
    inherited = (
        open_pages.where(F.col("alias").isNotNull()).select("alias").distinct()
        .join(classes.withColumnRenamed("node", "alias"), "alias", "left")
        .select("alias", F.coalesce("root", "alias").alias("root"))
        .join(by_class, "root")
        .select("alias", "inherited")
    )
    return seen.join(inherited, "alias", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
