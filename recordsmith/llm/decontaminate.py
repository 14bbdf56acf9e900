"""Benchmark passages in training texts, found by suffix arrays of the training texts.

Every task sorts the suffixes of its texts, shard by shard, and searches them
for every suffix of the benchmark items by bisection, a word at a time. The
range that is left after the last word of a window holds all places of that
window; the union of neighbouring windows is the longest verbatim match.

The texts are never shuffled. The benchmark is sent to the tasks in blocks of
bounded size, and each block goes over all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.llm.text import letter_words
from recordsmith.llm.token_cache import in_small_batches

WINDOW = 10
SHARD_CHARS = 4_000_000
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16_000_000  # of benchmark text that tasks hold at once

MATCHES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ARROW_MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all known words, sorted by the ``depth`` words from there on.

    ``words`` are numbers from 1; 0 stands for a word that no benchmark has and
    for the end of a text. Order beyond a 0 does not matter, as no match goes
    over it. Each pass packs the ranks of several stretches into one number, so
    the sorted depth multiplies.
    """
    places = np.flatnonzero(words)
    rank, reach = words.astype(np.int64), 1
    order = places
    while len(places):
        bits = max(1, int(rank.max()).bit_length())
        stretches = min(63 // bits, math.ceil(depth / reach))
        padded = np.append(rank, np.zeros(reach * stretches, np.int64))
        packed = np.zeros(len(places), np.int64)
        for i in range(stretches):
            packed = packed << bits | padded[places + i * reach]
        by_value = np.argsort(packed)
        order, packed, reach = places[by_value], packed[by_value], reach * stretches
        if reach >= depth:
            break
        rank[order] = np.cumsum(np.append(True, packed[1:] != packed[:-1]))
    return order


def _bisect(column: np.ndarray, order: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted word, the first place from ``low`` to ``high`` that holds it or a later one (``after``: a later one)."""
    low, high = low.copy(), high.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        found = column[order[middle]]
        up = found <= wanted[todo] if after else found < wanted[todo]
        low[todo[up]] = middle[up] + 1
        high[todo[~up]] = middle[~up]
        todo = todo[low[todo] < high[todo]]
    return low


@dataclass
class Found:
    n_words: int
    matches: list[tuple[int, int]]  # ranges of words
    items: list[str]


@dataclass
class Benchmark:
    """Windows of benchmark items, each distinct one once."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray  # word numbers; shorter items end in zeros
    lengths: np.ndarray
    first_item: np.ndarray  # where the items of a window start in ``items``
    items: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]], window: int = WINDOW) -> Benchmark:
        vocabulary: dict[bytes, int] = {}
        names = sorted({name or "" for name, _ in rows})
        number = {name: i for i, name in enumerate(names)}
        windows, owners = [np.zeros((0, window), np.int32)], [np.zeros(0, np.int64)]
        for name, text in rows:
            words = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for some in letter_words(text or "") for w in some], np.int32)
            if len(words):
                words = np.append(words, np.zeros(max(0, window - len(words)), np.int32))
                windows.append(np.lib.stride_tricks.sliding_window_view(words, window))
                owners.append(np.full(len(windows[-1]), number[name or ""]))
        distinct, own = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([own.reshape(-1), np.concatenate(owners)], axis=1), axis=0)
        return cls(vocabulary, distinct, np.count_nonzero(distinct, axis=1), np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1], names)

    def word_numbers(self, text: str) -> np.ndarray:
        number = self.vocabulary.get
        parts = [np.fromiter(map(number, words, repeat(0)), np.int32, len(words)) for words in letter_words(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window number of every occurrence in one shard."""
        depth = self.windows.shape[1]
        order = suffix_order(words, depth)
        padded = np.append(words, np.zeros(depth, words.dtype))
        low, high = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(order))
        for i in range(depth):
            going = np.flatnonzero((low < high) & (self.lengths > i))
            wanted, column = self.windows[going, i], padded[i:]
            start = _bisect(column, order, wanted, low[going], high[going], after=False)
            high[going] = _bisect(column, order, wanted, start, high[going], after=True)
            low[going] = start
        counts = high - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(low, counts) + within], np.repeat(np.arange(len(counts)), counts)

    def search(self, texts: list[str]) -> list[Found]:
        """What each text has of the benchmark."""
        numbers = [self.word_numbers(t) for t in texts]
        sizes = np.array([len(n) for n in numbers], np.int64)
        firsts = np.cumsum(sizes + 1) - sizes - 1  # a zero parts two texts
        words = np.zeros(int(sizes.sum()) + len(texts), np.int32)
        for first, own in zip(firsts, numbers):
            words[first : first + len(own)] = own
        edges, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for at in range(0, len(words), SHARD_WORDS):  # shards overlap by a window less a word
            start, window = self.places(words[at : at + SHARD_WORDS + self.windows.shape[1] - 1])
            edges += np.bincount(start + at, minlength=len(edges)) - np.bincount(start + at + self.lengths[window], minlength=len(edges))
            text = np.searchsorted(firsts, start + at, side="right") - 1
            seen = np.unique(np.stack([text, window], axis=1), axis=0)
            counts = self.first_item[seen[:, 1] + 1] - self.first_item[seen[:, 1]]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(np.stack([np.repeat(seen[:, 0], counts), self.items[np.repeat(self.first_item[seen[:, 1]], counts) + within]], axis=1))
        found = [Found(int(n), [], []) for n in sizes]
        turns = np.flatnonzero(np.diff(np.append(0, np.cumsum(edges) > 0)))
        for start, end in turns.reshape(-1, 2):
            text = int(np.searchsorted(firsts, start, side="right")) - 1
            found[text].matches.append((int(start - firsts[text]), int(end - firsts[text])))
        for text, item in np.unique(np.concatenate(pairs), axis=0):
            found[text].items.append(self.names[item])
        return found


def _merged(one: list[tuple[int, int]], other: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of both lists; those that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(one + other):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW,
                     block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``block_bytes`` of text; the driver holds one at a time."""
    rows = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[text].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    for i in range(blocks):
        some = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        yield Benchmark.of([tuple(r) for r in some.collect()], window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages of the benchmark in every whole text.

    A passage is ``window`` words of an item in a row, or all words of a shorter
    item. Words are runs of letters, digits and other non-ASCII characters, A-Z
    lower-cased. Returns ``key``, ``n_words``, ``matches`` (longest verbatim
    matches as ranges of words, end exclusive) and ``items`` (items with a
    passage in the text, sorted as strings), one row per input row. Null and
    empty texts have no words; a null item name counts as an empty one; items
    of one name count once. Other columns are not read.
    """
    found = docs.select(
        docs[key].alias("key"), docs[text].cast("string").alias("text"), F.lit(None).cast("long").alias("n_words"),
        F.array().cast(MATCHES).alias("matches"), F.array().cast("array<string>").alias("items"),
    )
    last = T.StructType([found.schema["key"], *[T.StructField(n, t) for n, t in (
        ("n_words", T.LongType()), ("matches", MATCHES), ("items", T.ArrayType(T.StringType())))]])

    def search(rows: DataFrame, block: Benchmark, schema: T.StructType) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for _, texts in in_small_batches(repeat(None), (t.as_py() for t in batch.column(1)), SHARD_CHARS):
                    own, new = batch.slice(at, len(texts)), sent.value.search(texts)
                    at += len(texts)
                    matches = [_merged([(m["start"], m["end"]) for m in old.as_py()], f.matches) for old, f in zip(own.column(3), new)]
                    columns = {
                        "key": own.column(0), "text": own.column(1), "n_words": pa.array([f.n_words for f in new], pa.int64()),
                        "matches": pa.array([[{"start": a, "end": b} for a, b in m] for m in matches], ARROW_MATCHES),
                        "items": pa.array([sorted({*old.as_py(), *f.items}) for old, f in zip(own.column(4), new)], pa.list_(pa.string())),
                    }
                    yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)

        return rows.mapInArrow(scan, schema)

    before = Benchmark.of([], window)  # an empty benchmark still counts words
    for i, block in enumerate(benchmark_blocks(benchmark, item, item_text, window, block_bytes)):
        if i:
            found = search(found, before, found.schema)
        before = block
    return search(found, before, last).withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                      window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of the benchmark."""
    columns, place = docs.columns, docs.columns.index(text)
    kept = docs.select(*[docs[c].alias(f"column{i}") for i, c in enumerate(columns)])
    inner = kept.schema

    def without(rows: DataFrame, block: Benchmark) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean: list[bool] = []
                for _, texts in in_small_batches(repeat(None), (t.as_py() for t in batch.column(place)), SHARD_CHARS):
                    clean += [not f.items for f in sent.value.search(texts)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(scan, inner)

    for block in benchmark_blocks(benchmark, item, item_text, window, block_bytes):
        kept = without(kept, block)
    return kept.toDF(*columns)
