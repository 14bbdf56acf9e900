"""Quality classifier by co-training two views of a document.

One classifier reads the words and their shapes, the other the metadata and the
layout. Each labels the unlabelled documents it is sure of for the other, over a
few rounds. On held-back labels their scores are then calibrated and combined
into one probability, which every document gets.

Both are logistic regressions fitted on bounded samples; scoring reads
every text in full.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.llm.token_cache import hand_back_memory

LABELLED = 4000  # labelled documents that the models see at most, unless told otherwise
UNLABELLED = 4000  # further documents that they may label for each other
HELD_BACK = 4  # every so many labelled documents are kept for calibration
ROUNDS = 3
SURE = 0.95

WORD_BUCKETS, SHAPE_BUCKETS, NAME_BUCKETS = 1024, 512, 32
CONTENT = WORD_BUCKETS + SHAPE_BUCKETS + 1
LAYOUT = 10
WORDS_KEPT = 50_000
RUNS = re.compile(r"[^\W\d_]+|\d+")


class _Buckets(dict):
    """Feature numbers of a word: one for its lower-cased letters, one for its shape."""

    def __missing__(self, word: str) -> tuple[int, int]:
        shape = RUNS.sub(lambda m: "0" if m[0][0].isdigit() else "a", word)
        places = (
            xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "replace")) % WORD_BUCKETS,
            WORD_BUCKETS + xxhash.xxh3_64_intdigest(shape.encode("utf-8", "replace")) % SHAPE_BUCKETS,
        )
        self[word] = places
        return places


@functools.cache
def _buckets() -> _Buckets:
    return _Buckets()


def features(text: str, names: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of both views: the content, then metadata values and layout."""
    known = _buckets()
    if len(known) > WORDS_KEPT:
        known.clear()
    words = text.split()
    n = max(1, len(words))
    places = np.array([known[w] for w in words], np.int64).reshape(-1)
    content = np.sqrt(np.bincount(places, minlength=CONTENT) / n)
    repeats = sum(map(str.__eq__, words, words[1:]))
    content[-1] = repeats / n

    lines = text.split("\n")
    letters = sum(map(len, words)) or 1
    layout = np.zeros(LAYOUT + NAME_BUCKETS * len(names))
    layout[:LAYOUT] = [
        1, np.log1p(len(text)), np.log1p(len(lines)), np.log1p(len(text) / len(lines)), letters / n / 10, len(set(words)) / n,
        len(set(lines)) / len(lines), sum(map(text.count, ".,")) / n, sum(map(text.count, "|#$%&*<>{}=_~^\\")) / letters,
        sum(map(text.count, "0123456789")) / letters,
    ]
    for i, name in enumerate(names):
        layout[LAYOUT + i * NAME_BUCKETS + xxhash.xxh3_64_intdigest(str(name).encode()) % NAME_BUCKETS] = 1
    return content.astype(np.float32), layout.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient descent; the last is the constant."""

    def combine(weights: np.ndarray) -> np.ndarray:
        return x @ weights[:-1] + weights[-1]

    def gather(errors: np.ndarray) -> np.ndarray:
        return np.append(errors @ x, errors.sum())

    top = np.ones(x.shape[1] + 1, x.dtype)
    for _ in range(30):  # the largest curvature, by power iteration
        top = gather(combine(top / np.linalg.norm(top)))
    reach = 0.26 * np.linalg.norm(top) / len(x) + penalty
    y = y.astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1] + 1, x.dtype)
    for step in range(1, steps + 1):
        new = ahead - (gather(_sigmoid(combine(ahead)) - y) / len(x) + penalty * ahead) / reach
        ahead = (new + (step - 1) / (step + 2) * (new - weights)).astype(x.dtype)
        weights = new.astype(x.dtype)
    return weights


@dataclass
class View:
    """A linear model of standardised features."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> View:
        """Fit on ``x``, which is standardised in place."""
        middle = x.mean(axis=0)
        x -= middle
        scale = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + np.float32(0.01)
        x /= scale
        return cls(middle, scale, fit_logistic(x, y, penalty=1e-2))

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.scale @ self.weights[:-1] + self.weights[-1], -15, 15)


@dataclass
class QualityModel:
    content: View
    layout: View
    combined: np.ndarray  # weights of both scores and the constant

    def judge(self, content: np.ndarray, layout: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of both views, and the probability of good quality."""
        a, b = self.content.score(content), self.layout.score(layout)
        return a, b, _sigmoid(a * self.combined[0] + b * self.combined[1] + self.combined[2])


def co_train(content: np.ndarray, layout: np.ndarray, labels: np.ndarray) -> QualityModel | None:
    """Fit both views. ``labels`` are 0, 1 or NaN (unlabelled); None unless both labels occur."""
    known = np.flatnonzero(~np.isnan(labels))
    held = known[::HELD_BACK]
    fitted = np.setdiff1d(known, held)
    if len(np.unique(labels[fitted])) < 2:
        return None
    free = np.flatnonzero(np.isnan(labels))
    data, taught = [content, layout], [np.full(len(free), np.nan) for _ in range(2)]
    views: list[View] = []
    for _ in range(ROUNDS):
        views = []
        for x, extra in zip(data, taught):
            sure = ~np.isnan(extra)
            views.append(View.fit(x[np.concatenate([fitted, free[sure]])], np.concatenate([labels[fitted], extra[sure]])))
        for view, x, other in zip(views, data, taught[::-1]):
            chance = _sigmoid(view.score(x[free])) if len(free) else np.zeros(0)
            other[:] = np.where(chance >= SURE, 1, np.where(chance <= 1 - SURE, 0, np.nan))
    scores = np.stack([v.score(x[held]) for v, x in zip(views, data)], axis=1)
    return QualityModel(*views, fit_logistic(scores, labels[held], penalty=1e-3, steps=1000))


def _rows(docs: DataFrame, key: str, text: str, names: Sequence[str]) -> DataFrame:
    return docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"), F.array(*[docs[n].cast("string") for n in names]).alias("names"))


def _features_of(texts: pa.Array, all_names: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i, (text, names) in enumerate(zip(texts, all_names)):
        yield i, *features(text.as_py() or "", names.as_py())


def _in_order(seen: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content, layout and labels of measured rows, in the same order in every run."""
    content, layout = ([np.frombuffer(x.as_buffer(), np.float32) for x in seen[c]] for c in ("content", "layout"))
    steps = np.arange(CONTENT, dtype=np.float32)
    place = np.lexsort(([x[1] for x in layout], [x @ steps for x in content]))
    return np.stack([content[i] for i in place]), np.stack([layout[i] for i in place]), seen["label"].to_numpy().astype(float)[place]


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                names: Sequence[str] = ("lang", "source"), most_labelled: int = LABELLED, most_others: int = UNLABELLED) -> QualityModel | None:
    """Fit on at most ``most_labelled`` labelled and ``most_others`` other documents, chosen by the hash of their key.

    Of rows with equal keys one is used. Null keys, and labels other than 0 and
    1, take no part. None if either label is missing among those chosen.
    """
    order = [F.xxhash64("key"), F.col("key")]
    known = labels.select(labels[key].alias("key"), labels[label].cast("double").alias("label")).filter("key is not null and label in (0, 1)")
    known = known.groupBy("key").agg(F.min("label").alias("label"))
    some = known.orderBy(*order).limit(most_labelled)
    others = docs.select(docs[key].alias("key")).filter("key is not null").join(known, "key", "left_anti").distinct()
    sample = some.union(others.orderBy(*order).limit(most_others).withColumn("label", F.lit(None).cast("double")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a.tobytes(), b.tobytes()) for _, a, b in _features_of(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), *[pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)]], names=["label", "content", "layout"])

    chosen = _rows(docs, key, text, names).join(F.broadcast(sample), "key")
    chosen = chosen.groupBy("key").agg(F.min(F.struct("text", "names", "label")).alias("row")).select("key", "row.*")
    seen = chosen.mapInArrow(measure, "label double, content binary, layout binary").toArrow()
    if not seen.num_rows:
        return None
    rows = _in_order(seen)
    del seen  # the fit needs the memory
    pa.default_memory_pool().release_unused()
    return co_train(*rows)


def score_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text",
                  names: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Judge every document.

    One row per input row: ``key``, ``content_score`` and ``layout_score`` (log
    odds of each view), ``quality`` (probability) and ``kept`` (0.5 or more).
    Without a model, as when labels are missing or all the same, scores are null
    and all rows are kept. Null texts and metadata are judged like any other
    value. Other columns are not read.
    """
    if model is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("content_score", "layout_score", "quality")]
        return docs.select(docs[key].alias(key), *nothing, F.lit(True).alias("kept"))
    rows = _rows(docs, key, text, names)
    key_field = T.StructField(key, rows.schema["key"].dataType)
    schema = T.StructType([key_field, *[T.StructField(c, T.DoubleType()) for c in ("content_score", "layout_score", "quality")]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((3, batch.num_rows))
            for i, content, layout in _features_of(batch.column(1), batch.column(2)):
                scores[:, i : i + 1] = model.judge(content[None], layout[None])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores)], names=schema.names)
        hand_back_memory()

    return rows.mapInArrow(judge, schema).withColumn("kept", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text",
              names: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` keeps.

    Without a model all rows stay. Null and empty texts are judged like others,
    and repeated rows alike. Only the text and the metadata go to the workers.
    """
    if model is None:
        return docs

    @F.arrow_udf("boolean")
    def good(texts: pa.Array, all_names: pa.Array) -> pa.Array:
        return pa.array([bool(model.judge(a[None], b[None])[2][0] >= 0.5) for _, a, b in _features_of(texts, all_names)], pa.bool_())

    return docs.filter(good(docs[text].cast("string"), F.array(*[docs[n].cast("string") for n in names])))
