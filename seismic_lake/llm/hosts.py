"""Allow or block pages by their URL: rules first, then what the link graph says of the host.

Hosts whose pages the rules mostly allow are trusted seeds, those they mostly
block are blocked seeds.  Trust flows along links by personalised PageRank;
distrust flows against them, so a host that links to blocked hosts gets some.
Everything is DataFrame code; only host-level rows take part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_lake.sources.tables import materialize

_SALTS = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, ``?`` or ``#``, with A-Z as a-z; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _with_host_rows(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join on ``host``, each host's row copied so that a hot host's pages spread over many tasks."""
    copies = hosts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return pages.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(_SALTS))).join(copies, ["host", "salt"], "left").drop("salt")


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` to pages that have ``page_id``, ``host`` and ``path``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the page's path starts with the rule's.  The longest one
    wins, of equally long ones the one with the longer host, then ``block``.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = pages.select("host").distinct()
    fitting = (hosts.select("host", F.explode(parents).alias("parent"))
               .join(rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "verdict").distinct(), "parent")
               .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
                   (F.length("parent") + F.length("start")).alias("size"), F.length("parent").alias("host_size"),
                   "verdict", F.concat("parent", "start").alias("rule"), "start")), asc=False).alias("rules")))
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    return (_with_host_rows(pages, fitting).withColumn("best", best)
            .select(*pages.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict")))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as ``source``, ``target`` and their number, from pages' ``host`` and ``html``."""
    return (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
            .withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def _shares(links: DataFrame, kind: str, start: str, end: str) -> DataFrame:
    """What part of a host's score goes to each neighbour."""
    totals = links.groupBy(start).agg(F.sum("links").alias("all_links"))
    return links.join(totals, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"),
                                            (F.col("links") / F.col("all_links")).alias("share"))


def host_scores(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-6, damping: float = 0.85) -> DataFrame:
    """``trust`` and ``distrust`` of every host they reach.

    ``seeds`` has ``host`` and ``kind``, either ``trust`` or ``distrust``; the
    seeds of a kind share a score of one.  Scores move along the links until a
    round changes them by no more than ``tolerance`` in total.
    """
    sizes = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    start = materialize(seeds.join(sizes, "kind").select("kind", "host", (1 / F.col("n")).alias("score")), "seeds")
    scores = start
    edges = materialize(_shares(links, "trust", "source", "target").unionByName(_shares(links, "distrust", "target", "source")), "edges")
    if not edges.isEmpty():
        change = 1.0
        while change > tolerance:
            moved = (scores.join(edges, ["kind", "host"])
                     .select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
            new = materialize(moved.unionByName(start.withColumn("score", (1 - damping) * F.col("score")))
                              .groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
            apart = new.unionByName(scores.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("by"))
            change, scores = apart.agg(F.coalesce(F.sum("by"), F.lit(0.0))).first()[0], new
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], distrust_ratio: float = 1.0) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are ignored.
    ``rules`` lists (host, path, verdict).  A page that no rule fits is blocked
    if its host's distrust is over ``distrust_ratio`` times its trust, and
    allowed otherwise, so hosts without any evidence are allowed.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``trust`` and ``distrust``.  A null URL, or one without ``://``, has an empty
    host and path.
    """
    spark = pages.sparkSession
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    judged = materialize(apply_rules(parts.drop("html"), table), "judged")
    share = lambda verdict: F.avg((F.coalesce("rule_verdict", F.lit("")) == verdict).cast("double"))
    seeds = (judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")).where("host <> ''")
             .select("host", F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust").alias("kind"))
             .where("kind is not null"))
    scores = host_scores(host_links(parts), seeds)
    found = F.when(F.col("distrust") > distrust_ratio * F.col("trust"), "block").otherwise("allow")
    return _with_host_rows(judged, scores).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", found).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
