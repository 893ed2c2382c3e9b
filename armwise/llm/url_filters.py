"""Judge web addresses by host and path rules, and carry blocks over to their aliases.

Redirects and canonical links say that two addresses are one page.  A page that
a rule blocks would come back under its other addresses, so a block holds for
all addresses of its connected component, except where a rule allows one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwise.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case, or an empty string for an address without `://` and for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses of the canonical links and refresh redirects that pages state with full addresses."""
    canonical = F.regexp_extract(html, r"""(?i)<link[^>]+rel=["']?canonical["']?[^>]+href=["']([^"']+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta[^>]+http-equiv=["']?refresh["']?[^>]+url=([^"'>]+)""", 1)
    return pages.select(F.col(url).alias("source"), F.explode(F.array(canonical, refresh)).alias("target")).where(
        F.col("target").contains("://"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule and its verdict for each `url` that has one.

    `rules` has host, path and verdict.  A rule fits its host and all subdomains where the path starts with the
    rule's; of equally long ones the last in alphabetical order wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("at"))
    fit = named.select("url", "at", F.explode(suffixes).alias("host")).join(rules, "host").where(
        F.col("at").startswith(F.col("path")))
    text = F.concat("host", "path")
    best = F.max(F.struct(F.length(text).alias("size"), text.alias("rule"), "verdict"))
    return fit.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], aliases: DataFrame, id_column: str = "page_id",
          url: str = "url") -> DataFrame:
    """Host, path, rule and verdict of every page.

    `rules` are (host, path, allow or block); `aliases` has source and target addresses.  A rule's verdict holds for
    the addresses that it fits.  Any other address is blocked if a rule blocks one of its aliases, and allowed else.
    Every row gives one row; a null address fits no rule and has no aliases.
    """
    table = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    urls = pages.select(F.col(url).alias("url")).union(aliases.select("source")).union(
        aliases.select("target")).where("url is not null").distinct()
    direct = matching_rules(urls, table)
    groups = connected_components(aliases, "source", "target")
    blocked = groups.join(direct.where("verdict = 'block'").select(F.col("url").alias("node")), "node").select(
        "component").distinct()
    alias_of_blocked = groups.join(blocked, "component").select(F.col("node").alias("url"), F.lit(True).alias("alias"))
    named = pages.select(id_column, F.col(url).alias("url"))
    return named.join(direct, "url", "left").join(alias_of_blocked, "url", "left").select(
        id_column, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.when(F.col("alias"), "block"), F.lit("allow")).alias("verdict"), "url")
