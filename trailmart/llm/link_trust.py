"""URL filtering: explicit host rules, and trust that spreads over links between hosts.

Where no rule fits a page, its host is judged by the company it keeps. Trust
starts at hosts whose pages are allowed and follows their links; distrust starts
at blocked hosts and runs against the links, to the hosts that point to them.
Both are personalised PageRank, computed in Spark over aggregated host edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.session import materialize

# Share of a host's weight that follows its links in a round; the rest returns to the seeds.
DAMPING = 0.85
# Weights are final once a few rounds change them by less than this in all and reach no further host.
TOLERANCE = 1e-6
STORED_ROUNDS = 5
# A host is blocked if its distrust is more than this many times its trust.
DISTRUST_FACTOR = 1.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host names in a page: in links, or as plain text.
HOST_NAME = r"((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"


@dataclass(frozen=True)
class UrlRule:
    """A verdict (``allow`` or ``block``) for a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct with ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.name).alias("rule"),
                                                       F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def whole_host_verdict(host: Column, rules: Sequence[UrlRule]) -> Column:
    """The verdict of the longest rule that fits every page of a host, or null."""
    return apply_rules(host, F.lit("/"), [rule for rule in rules if rule.path in ("", "/")])["verdict"]


def host_edges(pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
    """``source, target, links, verdict``: pages of one host that name another; ``pages`` has ``host`` and ``html``.

    The other host has pages too, and ``verdict`` is null, or it has none and a rule for whole hosts gives its verdict.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(HOST_NAME), 1), F.lower))
    edges = (pages.where(F.col("host") != "")
             .select(F.col("host").alias("source"),
                     F.explode(F.filter(named, lambda h: h != F.col("host"))).alias("target"))
             .groupBy("source", "target").agg(F.count("*").alias("links")))
    # Words with dots in them look like host names too.
    known = pages.where(F.col("host") != "").select(F.col("host").alias("target")).distinct().withColumn("known", F.lit(True))
    verdict = F.when(F.col("known").isNull(), whole_host_verdict(F.col("target"), rules))
    return (edges.join(known, "target", "left").withColumn("verdict", verdict)
            .where(F.col("known") | F.col("verdict").isNotNull()).select("source", "target", "links", "verdict"))


def _settled(before: DataFrame, after: DataFrame) -> bool:
    """Whether no host is new in ``after`` and all weights together changed by less than ``TOLERANCE``."""
    change = (after.unionByName(before.withColumn("weight", -F.col("weight"))).groupBy("kind", "host")
              .agg(F.sum("weight").alias("weight"), F.count("*").alias("times"))
              .agg(F.sum(F.abs("weight")).alias("total"), F.count_if(F.col("times") == 1).alias("new")).first())
    return not change.new and (change.total or 0) < TOLERANCE


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int | None = None, damping: float = DAMPING) -> DataFrame:
    """``host, trust, distrust`` of every host that is a seed or gets some of either.

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, weights that are 0 or
    more. Weight follows links in proportion to their number; a host without
    links passes nothing on. Without seeds of a kind its weights are all 0.
    Unless ``rounds`` are given, weight is passed on until it no longer changes.
    """
    flows = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links") \
        .unionByName(edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                  F.col("source").alias("to"), "links"))
    totals = flows.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    flows = materialize(flows.join(totals, ["kind", "host"])
                        .select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")), "flows")
    sums = seeds.agg(F.sum("trusted").alias("trusted"), F.sum("blocked").alias("blocked")).first()
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted") / float(sums.trusted or 1),
        F.lit("distrust"), F.col("blocked") / float(sums.blocked or 1))).alias("kind", "weight")).where("weight > 0")
    start = materialize(start, "seeds")
    state = stored = start
    for done in count(1) if rounds is None else range(1, rounds + 1):
        passed = (state.join(flows, ["kind", "host"])
                  .select("kind", F.col("to").alias("host"), (F.col("weight") * F.col("share") * damping).alias("weight")))
        state = (passed.unionByName(start.withColumn("weight", F.col("weight") * (1 - damping)).select(passed.columns))
                 .groupBy("kind", "host").agg(F.sum("weight").alias("weight")))
        if done % STORED_ROUNDS == 0:
            state = materialize(state, "trust")
            if rounds is None and _settled(stored, state):
                break
            stored = state
    weight = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("weight"))), F.lit(0.0)).alias(kind)
    return state.groupBy("host").agg(weight("trust"), weight("distrust"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], distrust_factor: float = DISTRUST_FACTOR) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each page with ``page_id, url, html``.

    The longest fitting rule decides; elsewhere a host is blocked if its
    distrust exceeds ``distrust_factor`` times its trust. Linked hosts without
    pages count like one page if a rule fits them as a whole. Pages without a
    host (null, empty or relative urls) are allowed, and so are unlinked hosts.
    """
    pages = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    pages = pages.withColumn("found", apply_rules(F.col("host"), F.col("path"), rules))
    seeds = pages.where(F.col("host") != "").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("trusted"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    edges = materialize(host_edges(pages, rules), "links")
    named = edges.where("verdict IS NOT NULL").select(F.col("target").alias("host"), "verdict").distinct()
    seeds = seeds.unionByName(named.select("host", (F.col("verdict") == "allow").cast("long").alias("trusted"),
                                           (F.col("verdict") == "block").cast("long").alias("blocked")))
    judged = spread_trust(edges, seeds)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_links = F.when(distrust > trust * distrust_factor, "block").otherwise("allow")
    return pages.drop("html").join(judged, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_links).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
