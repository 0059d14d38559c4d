"""Judge web addresses by host and path rules, and block what redirects or points to a blocked address.

The longest rule that fits an address decides on it. Addresses that redirect to each other, or name each other as
canonical, are one page under several names: a block of one holds for all, except where a rule allows a name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.components import connected_components
from shelfsort.llm.tables import broadcast_if_small, stored

_ATTRIBUTE = r"""(?is)\s{}\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_key(url: Column) -> Column:
    """64 bits for host, path and query. Scheme and fragment make no other address."""
    return F.xxhash64(host_of(url), path_of(url), F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1))


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, _ATTRIBUTE.format(name), 1)
    return F.replace(F.regexp_replace(value, "^[\"']|[\"']$", ""), F.lit("&amp;"), F.lit("&"))


def absolute(link: str, host: str, path: str) -> Column:
    """The column ``link`` as seen from the page at ``host`` and ``path``; null if it leads to no other web page."""
    site, to = F.concat(F.lit("http://"), host), F.col(link)
    folder = F.coalesce(F.nullif(F.regexp_replace(path, "[^/]*$", ""), F.lit("")), F.lit("/"))
    return (
        F.when(to.rlike(r"(?i)^https?://"), to)
        .when(to.rlike(r"(?i)^($|#|[a-z][a-z0-9+.-]*:)"), None)
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?"), F.concat(site, path, to))
        .otherwise(F.concat(site, folder, to))
    )


def page_aliases(pages: DataFrame) -> DataFrame:
    """Other addresses that pages give for themselves: canonical links and redirects in their heads.

    ``pages`` has ``url`` and ``html``. Returns ``url`` and ``alias``, both absolute.
    """
    head = F.regexp_replace(F.get(F.split("html", r"(?i)<body\b", 2), F.lit(0)), r"(?s)<!--.*?-->", "")
    tags = F.regexp_extract_all(head, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    wanted = F.filter(tags, lambda tag: tag.rlike(r"(?i)^<link.*\bcanonical\b|^<meta.*\brefresh\b"))
    found = pages.where("url like '%://%'").select("url", F.explode(wanted).alias("tag"))
    tag = F.col("tag")
    canonical = F.when(F.lower(_attribute(tag, "rel")).rlike(r"(^|\s)canonical(\s|$)"), _attribute(tag, "href"))
    redirect = F.when(F.lower(_attribute(tag, "http-equiv")) == "refresh",
                      F.regexp_extract(_attribute(tag, "content"), r"(?i)url\s*=\s*[\"']?([^\"']*)", 1))
    links = found.select("url", F.trim(F.coalesce(canonical, redirect)).alias("link"))
    links = links.select("url", "link", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return links.select("url", absolute("link", "host", "path").alias("alias")).where("alias is not null")


def fitting_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``found``, the longest rule that fits ``host`` and ``path``: a struct with ``rule`` and ``allow``, or null.

    Every host is looked up by its last one, two, three and more labels, as many as any rule has; of equally long
    rules, the one with the longer host wins, then the one that allows.
    """
    labels = F.size(F.split("_host", r"\."))
    one = F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.col("allow"), F.concat("host", "path").alias("rule"), F.col("path"),
    )
    by_host = stored(
        rules.where("host is not null and path is not null and allow is not null")
        .groupBy(F.col("host").alias("_host")).agg(F.collect_set(one).alias("_rules")).withColumn("_labels", labels)
    )
    lists = []
    for n in sorted(r["_labels"] for r in by_host.select("_labels").distinct().collect()):
        some = by_host.where(F.col("_labels") == n).select(F.col("_host").alias(f"_host{n}"), F.col("_rules").alias(f"_rules{n}"))
        addresses = addresses.join(broadcast_if_small(some, 200), F.substring_index("host", ".", -n) == F.col(f"_host{n}"), "left")
        lists.append(F.coalesce(f"_rules{n}", F.array().cast(some.schema[1].dataType)))
    if not lists:
        return addresses.withColumn("found", F.lit(None).cast("struct<allow:boolean,rule:string>"))
    fits = F.filter(F.concat(*lists), lambda rule: F.startswith("path", rule["path"]))
    extra = [c for c in addresses.columns if c.startswith(("_host", "_rules"))]
    return addresses.withColumn("found", F.array_max(fits)).drop(*extra)


def judge_addresses(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, columns: tuple = ("*",)) -> DataFrame:
    """Whether each page may be used, by its address.

    ``pages`` has ``url`` and ``html``; ``rules`` has ``host``, ``path`` and ``allow``. A rule fits its host and
    all subdomains where the address's path starts with the rule's. ``redirects`` adds pairs of ``url`` and
    ``alias``, for example from a crawl's log, to those the pages name themselves. Returns one row per page:
    ``row`` (a struct of its ``columns``), ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``:
    ``allow`` or ``block``, as the rule says; without one, ``block`` if any alias is blocked by a rule, else
    ``allow``. Null addresses and those without a host have no aliases, and only rules for an empty host fit.
    """
    aliases = page_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "alias").where("url like '%://%' and alias like '%://%'"))
    links = stored(stored(aliases).withColumns({"a": address_key(F.col("url")), "b": address_key(F.col("alias"))}).where("a != b"))
    names = links.select(F.col("a").alias("node"), F.col("url")).union(links.select("b", "alias"))
    names = names.select("node", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).distinct()
    blocked = fitting_rule(names, rules).where("not found.allow").select("node")
    groups = stored(connected_components(links.select("a", "b")))
    bad = groups.join(blocked, "node").select("component").distinct()
    inherited = stored(groups.join(bad, "component").select(F.col("node").alias("key")))

    rows = pages.select(F.struct(*columns).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        address_key(F.col("url")).alias("key"))
    judged = fitting_rule(rows, rules).join(broadcast_if_small(inherited.withColumn("alias_blocked", F.lit(True)), 24), "key", "left")
    allow = F.coalesce("found.allow", F.col("alias_blocked").isNull())
    return judged.select("row", "host", "path", F.col("found.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))
