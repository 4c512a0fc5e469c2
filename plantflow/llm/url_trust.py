"""URL verdicts from rules and from trust that spreads over the host graph.

Rules judge the pages they fit.  For all other pages the host decides: trust
starts at hosts with allowed pages and follows links (personalised PageRank);
distrust starts at hosts with blocked pages and follows the links backwards,
because who links to a bad host is suspect.  A host starts with the share of its
pages that the rules allow or block.  It is blocked when its distrust outweighs
its trust and reaches a third of what a wholly blocked host has by itself; being
a distant neighbour of one is not enough.  Host edges are the absolute links in
the pages' HTML and the tie between a host and the last two labels of its name.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed, as is a host that neither trust nor distrust
reaches; of equally long rules the blocking one wins; repeated rows are judged
alike; URLs, names and pages of any length are read in full; an empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.membership import stored

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/"'?#>\s]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, and from there the path."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _domain(labels: Column, count: Column | int) -> Column:
    """The last ``count`` labels of a name."""
    count = F.least(F.lit(count) if isinstance(count, int) else count, F.size(labels))
    return F.array_join(F.slice(labels, -count, count), ".")


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every host with the rules (host, path, verdict) for it and its parent domains."""
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    domains = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(max(longest, 1))),
                                           lambda k: _domain(F.split("host", r"\."), k)))
    found = (hosts.select("host", F.explode(domains).alias("domain"))
             .join(rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict"), "domain")
             .groupBy("host").agg(F.collect_set(F.struct(
                 (F.length("domain") + F.length("start")).alias("size"), "verdict", "domain", "start")).alias("rules")))
    return hosts.join(found, "host", "left")


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted edges (source, target, weight) between different hosts."""
    source, _ = host_and_path(F.col("url"))
    links = (pages.select(source.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
                          .alias("target"))
             .select("source", F.translate("target", UPPER, LOWER).alias("target")))
    ties = hosts.select(F.col("host").alias("source"), _domain(F.split("host", r"\."), 2).alias("target"))
    ties = ties.where("source <> target").distinct()
    ties = ties.unionByName(ties.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (links.unionByName(ties).where("source <> target AND source <> '' AND target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, moving: float = 1e-3) -> DataFrame:
    """Trust and distrust (kind, host, score) once they have settled.

    ``seeds`` holds (kind, host, score) with kinds ``trust`` and ``distrust``;
    both spread in the same joins, distrust over reversed edges.  A round passes
    on ``damping`` of what the one before it moved, which tells how many leave
    less than the share ``moving`` of the seeds in motion.
    """
    rounds = math.ceil(math.log(moving) / math.log(damping))
    ways = (edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "weight")
            .unionByName(edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                      F.col("source").alias("target"), "weight")))
    out = ways.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    ways = stored(ways.join(out, ["kind", "host"])
                  .select("kind", "host", "target", (F.col("weight") / F.col("total")).alias("share")), "host_edges")
    start = stored(seeds, "host_seeds")
    scores = start
    for k in range(1, rounds + 1):
        moved = (scores.join(ways, ["kind", "host"])
                 .select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
        scores = (moved.unionByName(start.withColumn("score", F.col("score") * (1 - damping)))
                  .groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if k % 4 == 0:
            scores = stored(scores, "host_scores")
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.5, damping: float = 0.85) -> DataFrame:
    """Host, path, fitting rule and verdict of every page (page_id, url, html).

    ``threshold``: the share of distrust in a host's total score above which
    pages without a rule are blocked.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = stored(fitting_rules(urls.select("host").distinct(), rules), "host_rules")
    fits = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    ruled = (urls.join(hosts, "host", "left").withColumn("fit", fits)
             .select("page_id", "host", "path", F.concat("fit.domain", F.lit(""), "fit.start").alias("rule"),
                     F.col("fit.verdict").alias("ruling")))
    votes = ruled.where("ruling IS NOT NULL").groupBy("ruling", "host").agg(F.count("*").alias("pages"))
    totals = ruled.groupBy("host").agg(F.count("*").alias("all"))
    seeds = votes.join(totals, "host").select(
        F.when(F.col("ruling") == "allow", "trust").otherwise("distrust").alias("kind"), "host",
        (F.col("pages") / F.col("all")).alias("score"))
    scores = (spread(host_edges(pages, hosts.select("host")), seeds, damping=damping).groupBy("host")
              .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                     for k in ("trust", "distrust")]))
    suspect = ((F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")))
               & (F.col("distrust") >= (1 - damping) / 3))
    return (ruled.join(scores, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruling", F.when(suspect, "block"), F.lit("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def url_trust_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their URL and their host's neighbourhood."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
