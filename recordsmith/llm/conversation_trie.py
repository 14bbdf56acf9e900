"""The prefix tree of a set of conversations: which beginnings they share, and what sharing saves.

A node is a sequence of first turns; its members are the conversations that
start with it. Totals over a node's subtree are summed in bands of a fixed
number of levels: a node adds to its ancestors in its own band only. Then the
totals of the nodes at the top of each band move up, one band a round, and are
added to the nodes of the band above. So a deep tree takes few rounds, and a
node has few rows.

A conversation may have any number of turns: turns are sorted over all
partitions, and what they add up to is carried over the borders.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.ordering import sorted_parts
from recordsmith.session import cut_lineage, workspace_dir

BAND = 16
HEAD = 100  # characters of a text that order turns of one number
CHUNK_BITS = 10  # keys whose other bits agree are joined before they are sorted


class Trie(NamedTuple):
    """``nodes`` and ``ends`` (``key`` and ``node``, where each conversation ends)."""

    nodes: DataFrame
    ends: DataFrame


def _node(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


ROOT = (0, 0)


def _so_far(turns: DataFrame, total, join, **values: Column) -> DataFrame:
    """``turns`` with running totals of ``values`` over each conversation.

    Where a conversation goes on in a further partition, the totals of the
    earlier ones are added. Only one conversation can enter a partition so.
    """
    inside = Window.partitionBy("part", "key").orderBy("at")
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("part", "key").agg(*[total(v).alias(n) for n, v in values.items()])
    carried = parts.select("part", "key", *[total(n).over(earlier).alias(f"{n}_before") for n in values]).filter(F.col(f"{next(iter(values))}_before").isNotNull())
    return (
        turns.withColumns({n: total(v).over(inside) for n, v in values.items()}).join(F.broadcast(carried), ["part", "key"], "left")
        .withColumns({n: join(F.col(n), F.coalesce(f"{n}_before", F.lit(0))) for n in values}).drop(*[f"{n}_before" for n in values])
    )


def _prefixes(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """``key``, ``depth``, ``node`` and ``chars`` (of its last text) for every turn, stored."""
    said = turns.select(
        turns[key].alias("key"), turns[order].alias("turn"), F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text].cast("string"), F.lit("")).alias("text"),
    ).filter("key is not null")
    lines = said.select(
        "key", "turn", "role", F.left("text", F.lit(HEAD)).alias("head"), F.char_length("text").cast("long").alias("chars"),
        F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256).alias("digest"),
    )
    placed = sorted_parts(lines, F.col("key"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("digest"))
    placed = placed.select("part", "at", "key", "chars", "digest")
    counted = _so_far(placed, F.sum, lambda a, b: a + b, depth=F.lit(1).cast("long"))
    # Each turn has its own number in what is combined, so order counts although the combination does not.
    hashed = _so_far(counted, F.bit_xor, lambda a, b: a.bitwiseXOR(b), high=F.xxhash64("digest", "depth"), low=F.xxhash64("depth", "digest"))
    return cut_lineage(hashed.select("key", "depth", _node(F.col("high"), F.col("low")).alias("node"), "chars"))


def _band_top(depth: Column, band: int) -> Column:
    return depth - (depth - 1) % band


def _subtree_totals(nodes: DataFrame, prefixes: DataFrame, band: int) -> tuple[DataFrame, DataFrame]:
    """``node``, ``n_children``, ``n_leaves`` and ``saved`` over subtrees; and ``node`` with ``parent`` below the first level."""
    top, depth = _band_top(F.col("depth"), band), F.col("depth")
    from_band_above = (depth == top) & (depth > 1)
    up = nodes.select(
        "node", "depth", "leaf", "saved", "conv_id", from_band_above.alias("is_top"),
        F.explode(F.sequence(F.when(from_band_above, top - band).otherwise(top), depth)).alias("level"),
    )
    reached = prefixes.select(F.col("key").alias("conv_id"), F.col("depth").alias("level"), F.col("node").alias("above"))
    links = cut_lineage(up.join(reached, ["conv_id", "level"]).drop("conv_id"))
    own = ~F.col("is_top") | (F.col("level") == depth)
    inside = links.groupBy("above").agg(
        F.count_if(F.col("level") == depth - 1).alias("n_children"),
        F.sum(F.when(own, F.col("leaf")).otherwise(0)).alias("n_leaves"), F.sum(F.when(own, F.col("saved")).otherwise(0)).alias("saved"),
    ).withColumnRenamed("above", "node")
    parents = links.filter(F.col("level") == depth - 1).select("node", F.col("above").alias("parent"))
    deepest = links.filter("is_top").agg(F.max("depth")).first()[0]
    if deepest is None:
        return inside, parents

    inside = cut_lineage(inside)
    between = links.filter("is_top").filter(F.col("level") < depth)
    tops = cut_lineage(between.filter(F.col("level") == depth - band).select("node", "depth", F.col("above").alias("top_above")).join(inside.drop("n_children"), "node"))
    spark, folder = nodes.sparkSession, f"{workspace_dir(nodes.sparkSession)}/conversation-trie-{uuid.uuid4().hex}"
    sums = [F.sum(c).alias(f"{c}_below") for c in ("n_leaves", "saved")]
    done = None
    for level in range(deepest, 1, -band):
        complete = tops.filter(F.col("depth") == level)
        if done is not None:
            below = done.groupBy(F.col("top_above").alias("node")).agg(*sums)
            complete = complete.join(below, "node", "left").withColumns(
                {c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in ("n_leaves", "saved")}).drop("n_leaves_below", "saved_below")
        complete.write.parquet(f"{folder}/level={level}")
        done = spark.read.parquet(f"{folder}/level={level}")
    totals = spark.read.parquet(folder).select("node", "n_leaves", "saved")
    below = between.select("node", "above").join(totals, "node").groupBy(F.col("above").alias("node")).agg(*sums)
    return inside.join(below, "node", "left").select(
        "node", "n_children", *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("n_leaves", "saved")]), parents


def prefix_trie(turns: DataFrame, keys: DataFrame | None = None, key: str = "conv_id", order: str = "turn", role: str = "role",
                text: str = "text", band: int = BAND) -> Trie:
    """Build the prefix tree of all conversations.

    ``turns`` has a row for each turn; ``keys`` may name all conversations, so
    that those without turns count, too. Turns follow ``order``, null first,
    then the role and the text. Null roles and texts count as empty; rows
    without a key are left out; repeated rows are repeated turns. Keys must be
    whole numbers. Returns for each node ``node`` (its id), ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: for all
    nodes of the subtree, the characters of the last text times the members but
    one. Without conversations there are no nodes.
    """
    prefixes = _prefixes(turns, key, order, role, text)
    last = prefixes.groupBy("key").agg(F.max("depth").alias("depth"))
    ends = cut_lineage(prefixes.join(last, ["key", "depth"]).select("key", "node"))
    root = _node(*[F.lit(x).cast("long") for x in ROOT])
    if keys is not None:
        silent = keys.select(keys[key].alias("key")).filter("key is not null").distinct().join(ends, "key", "left_anti")
        ends = cut_lineage(ends.unionByName(silent.withColumn("node", root)))
    met = prefixes.groupBy("node").agg(
        F.min("key").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"), F.min("chars").alias("chars"))
    ended = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_ended"))
    nodes = cut_lineage(met.join(ended, "node", "left").select(
        "node", "conv_id", "depth", "n_convs", (F.coalesce("n_ended", F.lit(0)) == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    totals, parents = _subtree_totals(nodes, prefixes, band)
    first, n_convs = ends.agg(F.min("key"), F.count(F.lit(1))).first()
    above = parents.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("parent")
    first_key = F.lit(first).cast("long")
    below_root = nodes.drop("saved").join(totals, "node").join(above, "node", "left").select(
        "node", F.col("conv_id").cast("long"), "depth", F.coalesce(F.col("parent_conv_id").cast("long"), first_key).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    whole = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    top = whole.filter(F.lit(n_convs > 0)).select(
        root.alias("node"), first_key.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(n_convs).cast("long").alias("n_convs"), "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"))
    return Trie(below_root.unionByName(top), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the keys that end there, ascending, joined by commas.

    Keys are joined in small ranges first. A task reads those of a node in order
    and holds one at a time.
    """
    ranges = ends.groupBy("node", F.shiftright("key", CHUNK_BITS).alias("chunk")).agg(F.array_sort(F.collect_list("key")).alias("keys"))
    ordered = (
        ranges.select("node.high", "node.low", "chunk", F.array_join(F.col("keys").cast("array<string>"), ",").alias("keys"))
        .repartition("high", "low").sortWithinPartitions("high", "low", "chunk")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, sha = ["high", "low", "ends_sha256"], None, None
        for batch in batches:
            done = []
            for high, low, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                if (high, low) == node:
                    sha.update(b"," + keys.as_py().encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (high, low), hashlib.sha256(keys.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, sha.hexdigest())], names=names)

    digests = ordered.mapInArrow(digest, "high long, low long, ends_sha256 string")
    return digests.select(_node(F.col("high"), F.col("low")).alias("node"), "ends_sha256")
