"""URL verdicts from host and path rules, and from the link graph where no rule fits.

Trust starts at hosts with allowed pages and follows links (personalised
PageRank).  Distrust starts at hosts with blocked pages and follows links
backwards: who links to a blocked host is suspect.  A host that no rule
settles is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, then a path from its ``/`` on; subdomains of the host count too."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


SITE_RULES = (UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
              UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (pattern, verdict), or null."""
    found = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and the number of pages that hold one."""
    links = F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?(https?://[^"'\s>]+)"""), 1), url_host))
    return (pages.select(url_host(F.col("url")).alias("source"), F.explode(links).alias("target"))
            .where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("pages")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Trust and distrust of each host: (host, trust, distrust), adding up to 1 at most.

    ``seeds`` has host, allowed and blocked, the pages that rules settled.
    Both walks run side by side over one edge table, so a step costs one join
    and one sum by host, combined before its shuffle.
    """
    forward = links.select(F.lit("trust").alias("walk"), F.col("source").alias("host"), F.col("target").alias("to"), "pages")
    backward = links.select(F.lit("distrust").alias("walk"), F.col("target").alias("host"), F.col("source").alias("to"), "pages")
    edges = forward.unionByName(backward)
    out = edges.groupBy("walk", "host").agg(F.sum("pages").alias("all"))
    edges = stored(edges.join(out, ["walk", "host"]).select("walk", "host", "to", (F.col("pages") / F.col("all")).alias("share")),
                   "host-links")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked"))
                         .alias("walk", "weight")).where("weight > 0")
    total = start.agg(F.sum("weight")).first()[0] or 1  # one unit for both walks, so that their scores compare
    start = stored(start.select("walk", "host", (F.col("weight") / F.lit(total)).alias("score")), "host-seeds")
    score = start
    if not edges.isEmpty():  # without links nothing moves
        for step in range(1, steps + 1):
            moved = edges.join(score, ["walk", "host"]).select(
                "walk", F.col("to").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
            score = (moved.unionByName(start.withColumn("score", F.col("score") * (1 - damping)))
                     .groupBy("walk", "host").agg(F.sum("score").alias("score")))
            if step % 5 == 0:
                score = stored(score, "host-scores")
    return score.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("walk") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("walk") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, margin: float = 1.0,
               damping: float = 0.85, steps: int = 20) -> DataFrame:
    """page_id, host, path, rule, verdict, and the host's trust and distrust.

    The longest fitting rule decides.  Elsewhere a host is blocked when its
    distrust is over ``margin`` times its trust; a host that no seed reaches is
    allowed.  A null url, or one without ``://``, has an empty host and path
    and is allowed.  A null html has no links.  Repeated rows are judged each;
    an empty table gives an empty result; other columns are ignored.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("fit is not null").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    scores = propagate(host_links(pages), seeds, damping, steps)
    method = F.when(F.col("distrust") > margin * F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.pattern").alias("rule"),
        F.coalesce("fit.verdict", method).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of the pages table, by the site rules and the link graph."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
