"""Allows or blocks pages by their url: by rules where one fits, else by how
their host is linked.

A rule names a host (its subdomains count) and the start of a path; of all
rules that fit, the longest wins. Pages under a rule make their host a seed of
trust or of distrust, in proportion to their number. Personalised PageRank
spreads trust along the links between hosts, and distrust against them: to
hosts that link to blocked ones. A host with twice as much distrust as trust
is blocked.

Null urls and urls without ``://`` have an empty host and path, fit no rule
and are allowed. Hosts that no seed reaches are allowed too. Repeated pages
count again as seeds and links, null ids stay null, and an empty table gives an
empty result. Links are read from whole pages in one pass.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

#: Scheme, host and path; the rest of the url counts for nothing.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""

DAMPING = 0.85
#: Share of trust that may still be on its way when spreading stops.
TOLERANCE = 0.01
STEPS_PER_TABLE = 5
#: A host is blocked if its distrust exceeds its trust so many times.
LEAST_DISTRUST = 2.0


def host_of(url: Column | str) -> Column:
    host = F.regexp_extract(url, URL, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` for every link of a page to a full url."""
    links = F.filter(F.regexp_extract_all("html", F.lit(HREF), F.lit(1)), lambda x: x.contains("://"))
    return pages.select("url", F.explode(links).alias("target"))


def rule_table(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as ``("allow", "example.org/es/")``, as a table."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    table = pages.sparkSession.createDataFrame(rows, "verdict string, host string, path string")
    return table.select("verdict", "host", F.concat(F.lit("/"), "path").alias("path"))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host the rules on it or on a domain above it, longest first."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    found = hosts.select("host", F.explode(domains).alias("domain")).join(
        rules.withColumnRenamed("host", "domain"), "domain"
    )
    rule = F.struct(
        (-F.length("domain") - F.length("path")).alias("order"),
        F.concat("domain", "path").alias("rule"),
        "path",
        "verdict",
    )
    return found.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))


def spread(seeds: DataFrame, steps: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``seeds`` (kind, host, mass) sum to 1 in each kind; ``steps`` (kind, host,
    next, share) say where a host's rank goes. Returns kind, host and rank,
    at most ``tolerance`` away from the full sum.
    """
    start = seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("rank"))
    ranks = seeds.withColumnRenamed("mass", "rank")
    for step in range(1, 1 + math.ceil(math.log(tolerance) / math.log(damping))):
        moved = ranks.join(steps, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")
        )
        ranks = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_TABLE == 0:
            ranks = checkpointed(ranks)
    return ranks


def shares(edges: DataFrame, kind: str, host: str, following: str) -> DataFrame:
    """Each host's links in one direction, as shares of all of them."""
    total = edges.groupBy(host).agg(F.sum("links").alias("total"))
    return edges.join(total, host).select(
        F.lit(kind).alias("kind"),
        F.col(host).alias("host"),
        F.col(following).alias("next"),
        (F.col("links") / F.col("total")).alias("share"),
    )


def linked_verdicts(
    seeds: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    least_distrust: float = LEAST_DISTRUST,
) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``linked_verdict`` of every host that a seed reaches.

    ``seeds`` has host, allowed and blocked (numbers of pages), ``links`` has
    the urls of a page (``url``) and of what it links to (``target``).
    """
    edges = checkpointed(
        links.select(host_of("url").alias("source"), host_of("target").alias("target"))
        .filter("source <> '' AND target <> '' AND source <> target")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    steps = checkpointed(
        shares(edges, "trust", "source", "target").unionByName(shares(edges, "distrust", "target", "source"))
    )
    kinds = F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")
    pages = seeds.select("host", F.explode(kinds).alias("kind", "pages")).filter("pages > 0")
    total = pages.groupBy("kind").agg(F.sum("pages").alias("total"))
    mass = checkpointed(pages.join(total, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("mass")))
    ranks = spread(mass, steps, damping, tolerance)
    scores = [
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
        for kind in ("trust", "distrust")
    ]
    verdict = F.when(F.col("distrust") > F.col("trust") * least_distrust, "block").otherwise("allow")
    return ranks.groupBy("host").agg(*scores).withColumn("linked_verdict", verdict)


def judge(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Per page its host, path, the rule that decided (null if none did) and
    the verdict, with the trust and distrust of its host."""
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    per_path = checkpointed(host_rules(parts.select("host").distinct(), rules))

    def ruled(table: DataFrame) -> DataFrame:
        fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
        return table.join(per_path, "host", "left").withColumn("found", F.get(fitting, F.lit(0))).drop("rules")

    verdict = F.col("found.verdict")
    per_verdict = [F.count_if(verdict == v).alias(c) for v, c in [("allow", "allowed"), ("block", "blocked")]]
    seeds = ruled(parts).groupBy("host").agg(*per_verdict)
    hosts = checkpointed(linked_verdicts(seeds, links))
    return ruled(parts).join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(verdict, "linked_verdict", F.lit("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
