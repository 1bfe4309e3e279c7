"""Judges page urls by rules, and hosts that no rule covers by their place in the link graph.

A host's distrust is the chance that a surfer who starts there, follows links and stops at random ends on a page that a rule
blocks.  Its trust is the chance to end on an allowed page by following links backwards.  Both are personalised PageRanks
between 0 and 1, and neither is less than the share of the host's own pages that rules judge so.  A host is blocked if its
distrust exceeds both its trust and DISTRUSTED, so a few blocked pages don't condemn the others.  Hosts also link to the host
they are a subdomain of, and back: they have one owner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import lower_ascii
from shelfwise.session import ensure_checkpoint_dir

FOLLOWED = 0.85
#: The least distrust that blocks a host, where 1 is that of a host with only blocked pages.  If such a host and one without
#: ruled pages link only to each other, the other has 0.46.
DISTRUSTED = 0.4
#: A small graph takes few tasks a step, so that many steps don't leave many small files.
ROWS_PER_TASK = 100_000


class Rule(NamedTuple):
    """Judges urls of a host and its subdomains whose path starts with the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z in lower case; empty without ://."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], give: str) -> Column:
    """`text` or `verdict` of the longest rule that fits a row's host and path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host) & F.col("path").startswith(rule.path)
        found = F.when(fits, getattr(rule, give)).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts, each source's weights adding up to 1."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.select("source", lower_ascii(F.regexp_replace("target", r"^.*@|:\d*$", "")).alias("target"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = hosts.select(F.col("host").alias("source"), parent.alias("target")).where("target != ''")
    both = links.unionByName(owned).unionByName(owned.select(F.col("target").alias("source"), F.col("source").alias("target")))
    counted = both.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    total = counted.groupBy("source").agg(F.sum("n").alias("total"))
    return counted.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def seed_shares(ruled: DataFrame) -> DataFrame:
    """(host, kind, score): the share of each host's paths that rules allow (trust) or block (distrust), where there are any."""
    paths = ruled.select("host", "path", "ruling").distinct()
    share = lambda kind, ruling: F.struct(F.lit(kind).alias("kind"), F.avg(F.coalesce((F.col("ruling") == ruling).cast("double"), F.lit(0.0))).alias("score"))
    hosts = paths.groupBy("host").agg(F.array(share("trust", "allow"), share("distrust", "block")).alias("shares"))
    return hosts.select("host", F.inline("shares")).where("score > 0")


def host_scores(spark: SparkSession, edges: DataFrame, seeds: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """(host, trust, distrust) from `seeds` (host, kind, score).

    A host takes its distrust from those it links to and its trust from those that link to it, each by its part of the links;
    one join a step spreads both.  One with nobody to take from keeps its seed.  Every four steps the scores are compared with
    those before, until none has changed by `tolerance`.  What they would still change after that is about as much.
    """
    ensure_checkpoint_dir(spark)
    seeds = seeds.checkpoint()
    back = edges.groupBy("target").agg(F.sum("weight").alias("total"))
    forward = edges.join(back, "target").select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), (F.col("weight") / F.col("total")).alias("weight"))
    reverse = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")
    spread = forward.unionByName(reverse).checkpoint()
    takers = spread.select("kind", F.col("to").alias("host"), F.lit(1 - FOLLOWED).alias("own")).distinct()
    start = seeds.join(takers, ["kind", "host"], "left").select("kind", "host", (F.col("score") * F.coalesce("own", F.lit(1.0))).alias("score")).checkpoint()
    parts = 1 + (spread.count() + start.count()) // ROWS_PER_TASK
    spread, start = spread.coalesce(parts), start.coalesce(parts)
    ranks, change = seeds.coalesce(parts), tolerance
    while change >= tolerance:
        before = ranks
        for _ in range(4):
            passed = ranks.join(spread, ["kind", "host"]).select("kind", F.col("to").alias("host"), (FOLLOWED * F.col("score") * F.col("weight")).alias("score"))
            ranks = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        ranks = ranks.coalesce(parts).checkpoint()
        both = ranks.unionByName(before.select("kind", "host", (-F.col("score")).alias("score"))).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("change"))
        change = both.agg(F.max("change")).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return ranks.unionByName(seeds.select("kind", "host", "score")).groupBy(F.col("host").alias("host")).agg(of("trust"), of("distrust"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of each page of `pages` (page_id, url, html).

    A null url has an empty host and path; no rule fits it and it is allowed, as is a host that neither trust nor distrust
    reaches.  Repeated pages are judged alike, a null html has no links.  Other columns are not read.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = parsed.withColumn("rule", longest_rule(rules, "text")).withColumn("ruling", longest_rule(rules, "verdict"))
    scores = host_scores(spark, host_edges(parsed), seed_shares(ruled))
    condemned = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > DISTRUSTED)
    verdict = F.coalesce("ruling", F.when(condemned, "block"), F.lit("allow"))
    return ruled.drop("html").join(scores, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"))
