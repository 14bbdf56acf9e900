"""Importance resampling: draw the documents that look most like a target collection.

Documents and target are counted as bags of hashed features, runs of a few
words. A feature's gain is the log ratio of its share in the target and in the
corpus; a document's weight is the sum of its gains. Noise of a fixed seed on
top turns the highest scores into a draw without replacement.

Words are read by an Aho-Corasick automaton of words between delimiters, each
of which carries its CRC and length. Those of neighbouring words combine to the
CRC of a longer run, so no run is ever put together as text.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.llm.ordering import numbered
from recordsmith.llm.text import LETTERS
from recordsmith.llm.token_cache import key_array, keyed, keyed_batches
from recordsmith.session import cut_lineage

BUCKETS = 10_000
LEAST_WORDS = 20
KNOWN_WORDS = 150_000  # in a worker's automaton; others are hashed as they come
LONGEST_KNOWN = 40
RUN = re.compile(rb"[^ ]+")
CRC_POLYNOMIAL = 0xEDB88320
SPACE = zlib.crc32(b" ")


@functools.cache
def _zeros(power: int) -> np.ndarray:
    """Tables that carry a CRC over 2**power further bytes: one for each of its own bytes."""
    if not power:
        step = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            step = np.where(step & 1, step >> 1 ^ CRC_POLYNOMIAL, step >> 1).astype(np.uint32)
        own = np.arange(256, dtype=np.uint32)
        return np.stack([step, own, own << 8, own << 16])
    half = _zeros(power - 1)
    return np.stack([_carried(half, table) for table in half])


def _carried(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from that of each and the length of the second."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        some = (length >> power & 1).astype(bool)
        first[some] = _carried(_zeros(power), first[some])
    return first ^ second


class WordScanner:
    """Finds all words of a text with their CRC and length."""

    def __init__(self, known: int = KNOWN_WORDS):
        self._most = known
        self._automaton = ahocorasick.Automaton()
        self._new: dict[bytes, int] = {}

    def _learn(self) -> None:
        """Take new words into the automaton once there are enough of them to pay for building it."""
        if len(self._new) >= max(1000, len(self._automaton) // 4) or len(self._automaton) + len(self._new) >= self._most:
            for word, payload in self._new.items():
                self._automaton.add_word(f" {word.decode('latin-1')} ", payload)
            self._new = {}
            self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC and length of each word of ``text``, which has lower-case words between spaces, also at its ends."""
        found = np.zeros((0, 2), np.int64)
        if self._automaton.kind == ahocorasick.AHOCORASICK:
            found = np.fromiter(chain.from_iterable(self._automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
        ends, payloads = found[:, 0], found[:, 1]
        starts = ends - (payloads >> 32)
        letters = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) != 32, dtype=np.int64))
        gap_from, gap_to = np.append(0, ends), np.append(starts, len(text))
        missed, hashes = [], []
        for i in np.flatnonzero(letters[gap_to] > letters[gap_from]).tolist():
            for word in RUN.finditer(text, gap_from[i], gap_to[i]):
                own = self._new.get(word[0])
                if own is None:
                    own = zlib.crc32(word[0]) | len(word[0]) << 32
                    if len(word[0]) <= LONGEST_KNOWN and len(self._automaton) + len(self._new) < self._most:
                        self._new[word[0]] = own
                missed.append(word.start())
                hashes.append(own)
        self._learn()
        if missed:
            starts, payloads = np.append(starts, missed), np.append(payloads, np.array(hashes, np.int64))
            order = np.argsort(starts, kind="stable")
            starts, payloads = starts[order], payloads[order]
        return starts, (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32

    def features(self, texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of words of each text, and the buckets of all its runs of 1 to ``longest`` words."""
        plain = [t.encode("utf-8", "surrogatepass").translate(LETTERS) for t in texts]
        starts, crcs, lengths = self.scan(b"".join(b" " + p for p in plain) + b" ")
        borders = np.cumsum([0, *(len(p) + 1 for p in plain)])
        edges = np.searchsorted(starts, borders)
        runs, sizes = crcs, [crcs % np.uint32(buckets)]
        text = np.repeat(np.arange(len(texts)), np.diff(edges))
        for more in range(1, longest):
            runs = joined_crc(joined_crc(runs[:-1], np.full(max(0, len(runs) - 1), SPACE, np.uint32), np.ones(max(0, len(runs) - 1), np.int64)), crcs[more:], lengths[more:])
            sizes.append(runs % np.uint32(buckets))
        inside = [text[more:] == text[: len(text) - more] for more in range(1, longest)]
        return np.diff(edges), [
            np.concatenate([sizes[0][a:b], *(s[a : max(a, b - more)][i[a : max(a, b - more)]] for more, (s, i) in enumerate(zip(sizes[1:], inside), 1))])
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


@functools.lru_cache(maxsize=1)
def _scanner() -> WordScanner:
    return WordScanner()


def _features(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """``key``, ``n_words`` and ``buckets`` (packed, 32-bit) of every row, stored."""
    rows, key_field = keyed(docs, key, text)
    schema = T.StructType([key_field, T.StructField("n_words", T.LongType()), T.StructField("buckets", T.BinaryType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in keyed_batches(batches):
            n_words, found = _scanner().features(texts, longest, buckets)
            yield pa.RecordBatch.from_arrays(
                [key_array(keys, key_field), pa.array(n_words, pa.int64()), pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())],
                names=schema.names)

    return cut_lineage(rows.mapInArrow(scan, schema))


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket. The driver gets a row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], names=["bucket", "n"])

    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log(float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, key: object) -> int:
    """Thousandfold Gumbel noise of a key, rounded down."""
    place = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((place + 0.5) / 2**32)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = BUCKETS,
              least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those of the highest scores.

    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1;
    null for those not drawn), one row per input row. Only documents of at least
    ``least_words`` words can be drawn; ties go to the smaller key. Words are
    runs of letters, digits and other non-ASCII characters, A-Z lower-cased. A
    null or empty text has no features and weighs 0; an empty target makes
    common words weigh least. Rows with equal keys have the same noise. Other
    columns are not read.
    """
    corpus = _features(docs, key, text, longest, buckets)
    wanted = _features(target.select(F.lit(0).alias("key"), target[target_text].alias("text")), "key", "text", longest, buckets)
    gain = gains(_counts(corpus, buckets), _counts(wanted, buckets))
    key_field = corpus.schema[key]
    schema = T.StructType([key_field, *[T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight", "score")]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), "<u4") for packed in batch.column(2)]
            weights = [int(gain[f].sum()) for f in found]
            scores = [w + noise(seed, k.as_py()) for w, k in zip(weights, batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in (list(map(len, found)), weights, scores))], names=schema.names)

    scored = cut_lineage(corpus.mapInArrow(weigh, schema)).withColumn("drawable", F.col("n_words") >= least_words)
    drawn = scored.filter("drawable").count() * percent // 100
    ranked = numbered(scored, "rank", F.col("drawable").desc(), F.col("score").desc(), F.col(key).asc())
    return ranked.select(key, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
