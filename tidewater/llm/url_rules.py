"""URL allow and block rules that follow redirects and canonical links.

A rule names a host and a path prefix; it fits the host's subdomains too and the
longest fitting rule decides. A page that no rule names takes over the decision
made for its aliases: pages linked by redirects, canonical links or a common
canonical form are one component, and an explicit allow in it outweighs a block.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.components import connected_components
from tidewater.llm.staging import stage


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str  # allow or block


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

#: Query parameters that say where a visitor came from, not which page is meant.
_TRACKING = r"(?i)(^|&)(utm_[a-z]*|ref|fbclid|gclid)=[^&]*"
_CANONICAL = r"""(?is)<link\b[^>]*\brel=["']?canonical["']?[^>]*\bhref=["']([^"'>]+)"""
_CANONICAL_LATE = r"""(?is)<link\b[^>]*\bhref=["']([^"'>]+)["'][^>]*\brel=["']?canonical"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh["']?[^>]*\burl\s*=\s*["']?([^"'>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path as written after the first ``://``; both empty without one."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def canonical_form(url: Column) -> Column:
    """Host, path and meaningful query: equal for addresses that lead to one page."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&", "")
    form = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", form)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _resolve(url: str | None, target: str | None) -> str | None:
    try:
        return urljoin(url or "", target or "")
    except ValueError:
        return None


@F.pandas_udf(StringType())
def resolved(url: pd.Series, target: pd.Series) -> pd.Series:
    """The address that a page at ``url`` means by ``target``, which may be relative; null if malformed."""
    return pd.Series([_resolve(u, t) for u, t in zip(url, target, strict=True)], dtype=object)


def redirect_links(redirects: DataFrame) -> DataFrame:
    """Links (a, b) between canonical forms for redirects from ``url`` to ``target``."""
    return (redirects.filter("url is not null and target is not null")
            .select(canonical_form(F.col("url")).alias("a"),
                    canonical_form(resolved("url", F.trim("target"))).alias("b"))
            .filter("a is not null and b is not null"))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between canonical forms: where a page's markup names another address."""
    target = [F.regexp_extract("html", p, 1) for p in (_CANONICAL, _CANONICAL_LATE, _REFRESH)]
    named = (pages.filter(F.col("html").rlike("(?i)canonical|http-equiv"))
            .select("url", F.explode(F.array(*target)).alias("target")).filter("trim(target) != ''"))
    return redirect_links(named)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rule`` is null where none fits. Pages without aliases that a rule names are
    allowed, and so are null or malformed addresses. Repeated rows all return.
    ``redirects`` has the HTTP redirects met (url, target).
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"),
                           canonical_form(F.col("url")).alias("form"))
              .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirect_links(redirects))
    component = connected_components(links, "a", "b")
    slim = stage(judged, "urls")
    # One row per address first, so a much-copied address joins as one.
    named = (slim.filter("form is not null and found is not null").groupBy("form")
             .agg(F.min("found.verdict").alias("verdict")))
    decided = (named.join(component, named["form"] == component["node"], "left")
               .groupBy(F.coalesce("component", "form").alias("alias"))
               .agg(F.min("verdict").alias("inherited")))  # allow sorts before block
    open_forms = slim.filter("form is not null and found is null").select("form").distinct()
    inherited = (open_forms.join(component, open_forms["form"] == component["node"], "left")
                 .select("form", F.coalesce("component", "form").alias("alias"))
                 .join(decided, "alias").select("form", "inherited"))
    return slim.join(inherited, "form", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
