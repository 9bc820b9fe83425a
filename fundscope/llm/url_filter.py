"""Judge page addresses by host and path rules, and carry blocks over to aliases.

A page that redirects to another, or names it as its canonical address, is the
same page under another name.  Such links join addresses into components.
Addresses that no rule fits take over the decision of their component: an
explicit allow there outweighs any block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved, table
from fundscope.llm.components import components
from fundscope.operators.broadcast import broadcast_if_at_most

# (verdict, host, path prefix)
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def address_of(url: Column) -> Column:
    """Host, path and query: what names a page whatever its scheme or fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(host_of(url), rest)


def resolved(link: Column, url: Column) -> Column:
    """The full address of a link found on the page ``url``; null without one."""
    link = F.when(link != "", link)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1)
    return (F.when(link.rlike(r"^[A-Za-z][\w+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(F.regexp_replace(folder, r"(?<!/)$", "/"), link)))


def ruled(places: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The longest rule that fits each (host, path): host, path, verdict, rule.

    A host is looked up with each of its parent domains, up to the depth that
    the rules reach.  Places without a rule are left out.
    """
    deepest = max([1, *(host.count(".") + 1 for _, host, _ in rules)])
    listed = F.array(*[F.struct(F.lit(v), F.lit(h), F.lit(p)) for v, h, p in rules]).cast(
        "array<struct<verdict: string, _rh: string, _rp: string>>")
    known = broadcast_if_at_most(places.sparkSession.range(1).select(F.inline(listed)), len(rules))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fits = (places.select("host", "path", F.explode(domains).alias("_domain"))
            .join(known, (F.col("_domain") == F.col("_rh")) & F.col("path").startswith(F.col("_rp"))))
    rule = F.concat("_rh", "_rp")
    # Of rules of the same length, which can only be the same rule, allow wins.
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"),
                          "verdict")).alias("_best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "_best.verdict", "_best.rule")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    The verdict is the rule's; without a rule, the one of the page's aliases:
    allow if a rule allows one of them, else block if a rule blocks one, else
    allow.  Null addresses and those without ``://`` have an empty host and path,
    and no aliases.  Rows that repeat an address are judged alike.
    """
    html = F.coalesce("html", F.lit(""))
    links = F.array(*[resolved(F.regexp_extract(html, p, 1), F.col("url")) for p in (CANONICAL, REFRESH)])
    seen = saved(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                              address_of(F.col("url")).alias("address"), F.array_compact(links).alias("links")), "pages")
    linked = seen.where("address <> ''").select("address", "host", "path", F.explode("links").alias("link"))
    targets = linked.select("address", F.col("link"), host_of(F.col("link")).alias("_th"), path_of(F.col("link")).alias("_tp"),
                            address_of(F.col("link")).alias("_target"))
    places = seen.select("host", "path").unionByName(targets.select(F.col("_th").alias("host"), F.col("_tp").alias("path")))
    fits = saved(ruled(places.distinct(), rules), "rules")
    roots = components(targets.select(F.col("address").alias("a"), F.col("_target").alias("b")))
    members = (linked.select("address", "host", "path")
               .unionByName(targets.select(F.col("_target").alias("address"), F.col("_th").alias("host"), F.col("_tp").alias("path")))
               .distinct())
    rooted = members.join(roots, members["address"] == roots["node"], "left").withColumn("root", F.coalesce("root", "address"))
    decided = (rooted.join(fits, ["host", "path"]).groupBy("root")
               .agg(F.max(F.col("verdict") == "allow").alias("_allowed")))
    aliases = (rooted.select("address", "root").distinct().join(decided, "root")
               .select("address", F.when(F.col("_allowed"), "allow").otherwise("block").alias("_shared")))
    return (seen.join(fits, ["host", "path"], "left").join(aliases, "address", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "_shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow or block, aliases included."""
    return judged(table(spark, data_dir, "pages"))
