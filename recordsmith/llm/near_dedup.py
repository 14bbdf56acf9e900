"""Near-duplicate texts by an LSH forest of MinHash signatures.

Texts with equal shingle sets are one node from the start, however many there
are. Every tree of the forest sorts all nodes by its own run of MinHash values;
neighbours in that order that share a long enough prefix are candidates. Where
few nodes share a prefix all of them meet; in a dense region the window holds
those with the longest common prefix, so depth adapts to the region. Candidates
whose sketches are alike are confirmed on their full shingle sets: for each node
a few of its nearest first, then those that are still in different components.

Runs of equal prefixes that are longer than the window are finished afterwards:
every two of their nodes that are not in one component yet are compared by a
sketch, and on their full sets if the sketches are alike. First the
best linked node of each large component meets its whole run, so that an
original gathers its variants before the remaining nodes meet all others.

A pair at the similarity limit of 0.75 shares the first three values of a tree
with probability 0.42, and of at least one of 16 trees with 0.9998.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.llm.small import broadcast_if_small
from recordsmith.llm.token_cache import hand_back_memory, key_array, keyed, keyed_batches
from recordsmith.operators.components import connected_components
from recordsmith.session import cut_lineage

SHINGLE = 5
SIMILAR = 75  # percent
TREES = 16
DEPTH = 8
LEAST_DEPTH = 3
WINDOW = 8
NEAREST = 4  # candidates of a node that are confirmed first
CELL = 2000  # nodes on either side of one comparison
CELL_SHINGLES = 1_000_000
ALIKE = 70  # of 128 sketch bytes; a pair at the similarity limit has fewer with a probability of about 1e-7
WORDS_KEPT = 50_000
BROADCAST_KEYS = 200_000

_RANDOM = np.random.default_rng(20_240_229)
PLACES = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _RANDOM.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
FLIPS = _RANDOM.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@functools.cache
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.zeros(0, np.uint64)
    known = _word_hashes()
    if len(known) > WORDS_KEPT:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += _mix(hashes[i : len(words) - size + 1 + i] * PLACES[i])
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a set, big-endian, tree after tree."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(TREES * DEPTH, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, ((short[at : at + 1024] ^ FLIPS) * FACTORS).min(axis=0), out=least)
    return least.astype(">u4").tobytes()


def _describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` (digest of the set; null if empty), ``signature`` and ``sketch`` (its lowest bytes)."""
    rows, key_field = keyed(docs, key, text)
    schema = T.StructType([key_field, T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()),
                           T.StructField("signature", T.BinaryType()), T.StructField("sketch", T.BinaryType())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in keyed_batches(batches):
            sets = list(map(shingle_set, texts))
            signatures = [signature(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                key_array(keys, key_field), pa.array(list(map(len, sets)), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(signatures, pa.binary()), pa.array([s and s[3::4] for s in signatures], pa.binary()),
            ], names=schema.names)
        hand_back_memory()

    return rows.mapInArrow(describe, schema)


def _by_tree(nodes: DataFrame, *others: str) -> DataFrame:
    """``tree``, ``hashes`` (its part of the signature), ``run`` (their shortest prefix) and ``node``, a row for each tree."""
    width = 4 * DEPTH
    part = lambda size: F.substring(F.col("signature"), F.col("tree") * width + 1, F.lit(size))
    return (
        nodes.select("node", "signature", *others, F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("tree", part(width).alias("hashes"), part(4 * LEAST_DEPTH).alias("run"), "node", *others)
    )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that stand close in the order of some tree, and runs (``tree``, ``run``) to finish.

    Trees are sorted over all partitions. A run is left to finish if it is longer
    than the window or may go on beyond a partition's border.
    """
    ordered = (
        _by_tree(nodes).select("tree", "hashes", "node")
        .repartitionByRange("tree", "hashes", "node").sortWithinPartitions("tree", "hashes", "node")
    )
    names_out = ["a", "b", "tree", "run"]

    def rows(pairs: list[tuple[bytes, bytes]], runs: set[tuple[int, bytes]]) -> pa.RecordBatch:
        no_runs, no_pairs = [None] * len(pairs), [None] * len(runs)
        return pa.RecordBatch.from_arrays([
            *(pa.array([p[i] for p in pairs] + no_pairs, pa.binary()) for i in (0, 1)),
            pa.array(no_runs + [r[0] for r in runs], pa.int32()), pa.array(no_runs + [r[1] for r in runs], pa.binary()),
        ], names=names_out)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, prefixes, names = np.zeros(0, np.int32), np.zeros((0, LEAST_DEPTH), ">u4"), np.zeros(0, object)
        run_at = lambda i: (int(trees[i]), prefixes[i].astype(">u4").tobytes())
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(trees)
            hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, DEPTH)
            trees = np.concatenate([trees, batch.column(0).to_numpy()])
            prefixes = np.concatenate([prefixes, hashes[:, :LEAST_DEPTH]])
            names = np.concatenate([names, np.array([*batch.column(2).to_pylist(), None], object)[:-1]])
            first, second, runs = [], [], set() if old else {run_at(0)}
            for apart in range(1, min(WINDOW + 1, len(trees) - 1) + 1):
                close = (trees[apart:] == trees[:-apart]) & (prefixes[apart:] == prefixes[:-apart]).all(axis=1)
                at = np.flatnonzero(close)
                at = at[at + apart >= old]
                if apart > WINDOW:
                    runs |= set(map(run_at, at))
                else:
                    first += names[at].tolist()
                    second += names[at + apart].tolist()
            yield rows([(min(p), max(p)) for p in zip(first, second)], runs)
            trees, prefixes, names = trees[-WINDOW - 1 :], prefixes[-WINDOW - 1 :], names[-WINDOW - 1 :]
        if len(trees):
            yield rows([], {run_at(-1)})

    return ordered.mapInArrow(neighbours, "a binary, b binary, tree int, run binary").distinct()


def _similar_across(some: DataFrame, members: DataFrame, full: DataFrame) -> DataFrame:
    """Similar pairs of one of ``some`` and one of ``members`` of the same run, in different components.

    A run is dealt out in cells, so that no task gets all of a long one. Full sets
    (``full``) travel with the nodes of a cell, not with each pair.
    """
    run = ["tree", "run"]
    n_cells = lambda name: F.ceil(F.greatest(F.count(F.lit(1)) / CELL, F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias(name)
    cells = cut_lineage(some.groupBy(run).agg(n_cells("n_some")).join(members.groupBy(run).agg(n_cells("n_all")), run))
    cells = broadcast_if_small(cells)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["node", "root", "sketch"]
    dealt = (
        some.join(cells, run).select(*run, own("n_some").alias("i"), every("n_all").alias("j"), F.lit(True).alias("first"), *columns)
        .union(members.join(cells, run).select(*run, every("n_some").alias("i"), own("n_all").alias("j"), F.lit(False).alias("first"), *columns))
    )

    def compare(cell: pa.Table) -> pa.Table:
        left, right = cell.filter(cell["first"]), cell.filter(pc.invert(cell["first"]))
        sketches = [np.frombuffer(b"".join(x["sketch"].to_pylist()), np.uint8).reshape(-1, TREES * DEPTH) for x in (left, right)]
        sets = [[np.frombuffer(y.as_py(), np.uint64) for y in x["shingles"]] for x in (left, right)]
        sizes = np.array(list(map(len, sets[1])), np.int64)
        codes: dict[bytes, int] = {}
        own, roots = (np.array([codes.setdefault(r, len(codes)) for r in x["root"].to_pylist()], np.int64) for x in (left, right))
        names, pairs = right["node"].to_pylist(), []
        for node, root, sketch, shingles in zip(left["node"].to_pylist(), own, sketches[0], sets[0]):
            near = np.flatnonzero((np.count_nonzero(sketches[1] == sketch, axis=1) >= ALIKE) & (roots != root)) if names else ()
            if len(near):
                others = np.concatenate([sets[1][i] for i in near])
                shared = shingles[np.minimum(np.searchsorted(shingles, others), len(shingles) - 1)] == others
                common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
                similar = near[100 * common >= SIMILAR * (len(shingles) + sizes[near] - common)]
                pairs += [(node, names[i]) for i in similar]
        return pa.table([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return dealt.join(full, "node").groupBy(*run, "i", "j").applyInArrow(compare, "a binary, b binary").distinct()


def _full_sets(named: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """``node`` and ``shingles`` (its full set) of the nodes in ``named``."""
    wanted = cut_lineage(classes.join(named, "node").select("node", F.col("first_key").alias("wanted")))
    rows, _ = keyed(docs, key, text)
    texts = rows.join(broadcast_if_small(wanted.select("wanted").distinct(), BROADCAST_KEYS), F.col(key).eqNullSafe(F.col("wanted"))).select("text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in (batch.column(0).slice(i, 128) for i in range(0, batch.num_rows, 128)):
                found = [shingle_set(t.as_py() or "") for t in column]
                yield pa.RecordBatch.from_arrays([
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary()),
                ], names=["node", "shingles"])
        hand_back_memory()

    return texts.mapInArrow(sets, "node binary, shingles binary")


def _alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sketches are alike, with ``likeness`` (equal bytes), stored."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH) for i in (2, 3))
            likeness = pa.array(np.count_nonzero(left == right, axis=1), pa.int32())
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), likeness], names=["a", "b", "likeness"])
            yield found.filter(pc.greater_equal(likeness, ALIKE))

    sketch = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"of_{name}"))
    lists = pairs.groupBy("a").agg(F.collect_list("b").alias("others"))  # at most 2 * WINDOW * TREES each
    left = lists.join(sketch("a"), "a").select("a", "of_a", F.explode("others").alias("b"))
    both = left.join(sketch("b"), "b").select("a", "b", "of_a", "of_b")
    return cut_lineage(both.mapInArrow(compare, "a binary, b binary, likeness int"))


def _confirmed(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, stored."""
    full = sets_of(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= SIMILAR * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))
        hand_back_memory()

    both = (
        pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    )
    return cut_lineage(both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a binary, b binary"))


def _joined(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root`` of the components that the similar ones among ``pairs`` make."""
    both = pairs.select("a", "b", "likeness").union(pairs.select("b", "a", "likeness"))
    nearest = both.groupBy("a", F.pmod(F.xxhash64("b"), F.lit(NEAREST)).alias("part")).agg(F.max(F.struct("likeness", "b")).alias("best"))
    first = cut_lineage(nearest.select(F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct())
    roots = connected_components(_confirmed(first, sets_of))
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    apart = (
        pairs.join(first, ["a", "b"], "left_anti").join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
        .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    )
    apart = cut_lineage(apart)
    if apart.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_confirmed(apart, sets_of)))


def _linked(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root`` for every node with similar ones that is not the root of its component."""
    found = cut_lineage(_candidates(nodes))
    pairs = _alike(found.filter("a is not null").select("a", "b"), nodes)
    roots = _joined(pairs, sets_of)
    close = pairs.filter(F.col("likeness") >= SIMILAR * TREES * DEPTH // 100)
    n_links = cut_lineage(close.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links")))
    run = ["tree", "run"]
    runs = broadcast_if_small(found.filter("run is not null").select(run).distinct())
    in_runs = cut_lineage(_by_tree(nodes).join(runs, run).select(*run, "node"))
    for hubs in (True, False):
        placed = in_runs.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        parts = placed.join(n_links, "node", "left").groupBy(*run, "root").agg(
            F.count(F.lit(1)).alias("n"), F.max_by("node", F.struct(F.coalesce("n_links", F.lit(0)), "node")).alias("hub"))
        parts = cut_lineage(parts)
        unfinished = parts.groupBy(run).agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("n_parts"),
                                               F.count_if(F.col("n") > WINDOW).alias("n_hubs")).filter("n_parts > 1")
        members = cut_lineage(placed.join(broadcast_if_small(cut_lineage(unfinished.select(*run, "main", "n_hubs"))), run).join(nodes.select("node", "sketch", "n_shingles"), "node"))
        if members.isEmpty():
            break
        if hubs:
            some = members.join(parts.filter(F.col("n") > WINDOW).select(*run, F.col("hub").alias("node")), [*run, "node"], "left_semi")
            members = members.filter("n_hubs > 1 or root <> main")  # an only hub has nothing to find in its own component
        else:
            some = members.filter("root <> main")
        more = _similar_across(some, members, sets_of(members.select("node").union(some.select("node")).distinct()))
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    return roots


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose sets of five-word shingles are at least 75% alike, and group them.

    One row per input row: ``key``, ``n_shingles``, ``component_id`` (the
    smallest key that links lead to, itself included) and ``kept`` (whether that
    is the row's own). Null, empty and blank texts are linked with nothing.
    Other columns are not read.
    """
    described = cut_lineage(_describe(docs, key, text))
    classes = cut_lineage(described.filter("node is not null").groupBy("node").agg(F.min(key).alias("first_key")))
    one_each = described.join(classes, (described.node == classes.node) & described[key].eqNullSafe(classes.first_key), "left_semi")
    roots = _linked(one_each, lambda named: _full_sets(named, classes, docs, key, text))
    rooted = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    placed = rooted.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col(key)).otherwise(F.col("component_id"))
    return described.join(placed, "node", "left").select(
        key, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(key)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_near_duplicates`` keeps."""
    dropped = cut_lineage(find_near_duplicates(docs, key, text).filter("not kept").select(F.col(key).alias("dropped")))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[key].alias("key"))
    return whole.join(broadcast_if_small(dropped, BROADCAST_KEYS), F.col("key") == F.col("dropped"), "left_anti").select("doc.*")
