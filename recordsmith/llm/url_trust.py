"""URL filters: explicit rules first, then trust that spreads over links between hosts.

Hosts whose pages the rules allow are trusted, hosts whose pages they block are
not. Trust follows links (who is linked by good hosts is good); distrust goes
against them (who links to bad hosts is bad). Both are personalised PageRanks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.small import broadcast_if_small
from recordsmith.llm.text import lower_ascii
from recordsmith.session import cut_lineage

LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
FOLLOW = 0.85
SETTLED = 1e-3  # change of a host's score, relative to the score


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + F.lit(3), F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule(rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``; null without one."""
    found = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.lit(value(verdict, host, path))).otherwise(found)
    return found


def _spread(edges: DataFrame, scores: DataFrame, start: str, end: str, score: str) -> DataFrame:
    """One step of a score along weighted edges."""
    moved = edges.join(scores.select(F.col("host").alias(start), score), start)
    return moved.groupBy(F.col(end).alias("host")).agg(F.sum(F.col(score) * F.col(f"{score}_share")).alias(f"{score}_in"))


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that is a seed or linked with one.

    ``seeds``: ``host``, ``trusted``, ``blocked`` (0 or 1). ``links``: ``source``,
    ``target``, ``n_links`` with one row per pair of hosts. Scores spread until
    no host is newly reached and none changes noticeably for its own size, so a
    host's scores do not depend on seeds it has no connection with.
    """
    out_sum = links.groupBy("source").agg(F.sum("n_links").alias("n_out"))
    in_sum = links.groupBy("target").agg(F.sum("n_links").alias("n_in"))
    edges = cut_lineage(links.join(out_sum, "source").join(in_sum, "target").select(
        "source", "target", (F.col("n_links") / F.col("n_out")).alias("trust_share"), (F.col("n_links") / F.col("n_in")).alias("distrust_share")))
    hosts = seeds.select("host").union(edges.select("source")).union(edges.select("target")).distinct()
    base = hosts.join(seeds, "host", "left").na.fill(0, ["trusted", "blocked"])
    scores = cut_lineage(base.withColumn("trust", F.col("trusted").cast("double")).withColumn("distrust", F.col("blocked").cast("double")))
    if edges.isEmpty():
        return scores.select("host", "trust", "distrust")
    moves = lambda score: F.abs(F.col(f"new_{score}") - F.col(score)) > SETTLED * F.col(f"new_{score}")
    settled = False
    while not settled:
        step = (
            scores.join(_spread(edges, scores, "source", "target", "trust"), "host", "left")
            .join(_spread(edges, scores, "target", "source", "distrust"), "host", "left").na.fill(0.0, ["trust_in", "distrust_in"])
            .withColumn("new_trust", (1 - FOLLOW) * F.col("trusted") + FOLLOW * F.col("trust_in"))
            .withColumn("new_distrust", (1 - FOLLOW) * F.col("blocked") + FOLLOW * F.col("distrust_in"))
            .withColumn("moves", moves("trust") | moves("distrust"))
            .select("host", "trusted", "blocked", F.col("new_trust").alias("trust"), F.col("new_distrust").alias("distrust"), "moves")
        )
        step = cut_lineage(step)
        settled = step.filter("moves").isEmpty()
        scores = step.drop("moves")
    return scores.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """Allow or block every page address.

    ``rules`` are a few (verdict, host, path prefix); the longest that fits
    decides. Where none does, a host is blocked if it is distrusted more than
    trusted. Returns ``key``, ``host``, ``path``, ``rule`` (null without one),
    ``verdict``, ``trust`` and ``distrust``, one row per input row. A null
    address, or one without ``://``, has empty host and path and is allowed; a
    null page has no links. A page takes time in proportion to its length. Other
    columns are not read.
    """
    host, path = host_and_path(pages[url].cast("string"))
    placed = pages.select(pages[key].alias("key"), host.alias("host"), path.alias("path"), pages[html].cast("string").alias("html"))
    judged = placed.withColumn("rule", _rule(rules, lambda _, h, p: h + p)).withColumn("ruled", _rule(rules, lambda v, *_: v))
    links = (
        judged.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
        .withColumn("target", lower_ascii(F.col("target"))).filter("source <> target and source <> ''")
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n_links"))
    )
    allowed, blocked = F.count_if(F.col("ruled") == "allow"), F.count_if(F.col("ruled") == "block")
    seeds = (
        judged.filter("host <> ''").groupBy("host").agg(allowed.alias("a"), blocked.alias("b"), F.count(F.lit(1)).alias("n"))
        .select("host", (F.col("a") > F.col("b")).cast("int").alias("trusted"),
                ((F.col("b") > F.col("a")) & (2 * F.col("b") >= F.col("n"))).cast("int").alias("blocked"))
    )
    scores = host_trust(seeds, cut_lineage(links))
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.drop("html").join(broadcast_if_small(scores), "host", "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
