"""URL filtering: rules for hosts and paths, and trust that spreads over links between hosts for the rest.

Trust starts at the hosts of pages that a rule allows and follows their links
(personalised PageRank). Distrust starts at hosts of which the rules block
half the pages or more, and runs against the links, to whoever links there. A host with more
distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.sqltext import lower_ascii
from wakeline.sources.stage import materialize

DAMPING = 0.85
ROUNDS = 20
#: Rounds after which the scores are written to the shared folder.
STORE_EVERY = 5
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    UrlRule("net", "/", False),
    UrlRule("example.net", "/en/", True),
    UrlRule("example.com", "/de/", False),
    UrlRule("org", "/fr/", True),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://`` or for null."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The name of the longest rule that fits; null if none does."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*(F.when(fits(r), r.name) for r in ordered), F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts; a host's links weigh 1 together."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target"))).where("source != target and source != ''")
    counts = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    return counts.join(counts.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(host, score): where a walk over ``links`` from ``seeds`` (host, score) is found that returns to them with probability 0.15 at each step."""
    start = seeds.select("host", (F.col("score") * (1 - DAMPING)).alias("score"))
    now = start
    for done in range(1, rounds + 1):
        moved = now.join(links, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("weight")).alias("score"))
        now = start.union(moved).groupBy("host").agg(F.sum("score").alias("score"))
        if done % STORE_EVERY == 0:
            now = materialize(seeds.sparkSession, now, "scores")
    return now


def judge_urls(pages: DataFrame, rules: list[UrlRule] = RULES, threshold: float = 1.0) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` (allow or block) to pages with ``url`` and ``html``.

    A rule decides for the pages it fits; other pages follow their host, which is
    blocked if its distrust is above ``threshold`` times its trust. A host that
    neither reaches, and a page without a host, is allowed. Each seed host counts by the share of
    its pages that the rules allow or block. One with more other pages than blocked ones
    starts no distrust, so a rule for one path doesn't condemn a mostly clean host. Rows are
    kept one for one; existing columns of those names are replaced.
    """
    spark = pages.sparkSession
    names = ("host", "path", "rule", "trust", "distrust", "verdict")
    placed = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in names), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    placed = placed.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    allowed, blocked = ([r.name for r in rules if r.allow is allow] for allow in (True, False))
    links = materialize(spark, host_links(placed), "host-links")
    back = links.groupBy("target").agg(F.sum("weight").alias("all")).join(links, "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("all")).alias("weight")
    )
    share = lambda names: F.avg(F.coalesce(F.col("rule").isin(names), F.lit(False)).cast("double"))
    seeds = materialize(spark, placed.where("host != ''").groupBy("host").agg(share(allowed).alias("good"), share(blocked).alias("bad")), "seeds")
    trust = spread(seeds.where("good > 0").select("host", F.col("good").alias("score")), links)
    distrust = spread(seeds.where("bad >= 0.5").select("host", F.col("bad").alias("score")), back)
    scores = trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
    scores = scores.union(distrust.select("host", F.lit(0.0), "score")).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    judged = placed.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.withColumn("verdict", F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isin(blocked), "block").otherwise(by_host))
