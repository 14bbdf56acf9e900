"""Encoding of whole texts through a bounded cache of their white-space-free chunks.

A word-level tokenizer never looks across a space or a line break, so the ids
of a text are the ids of its chunks in order. Chunks repeat a lot, so each
worker encodes a chunk once and joins cached ids. Where the tokenizer parts
letters from a following full stop or comma, a word that ends a clause costs
nothing new either.
"""

from __future__ import annotations

import ctypes
import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CACHED_CHUNKS = 300_000
BATCH_CHARS = 1_000_000
LETTERS = frozenset(string.ascii_letters)


def hand_back_memory() -> None:
    """Return free memory to the system at the end of a task, as the worker process stays for others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_chunks`` maps a list of distinct chunks to the packed ids of each.
    ``parted`` tells that a letter and a full stop or comma after it never share a token.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], cached: int = CACHED_CHUNKS, parted: bool = False):
        self._encode_chunks = encode_chunks
        self._cached = cached
        self._parted = parted
        self._ids: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        ids = self._ids
        if len(ids) > self._cached:
            ids = self._ids = {"": b""}
        new = set().union(*split).difference(ids)
        ended = [c for c in new if c[-1] in ".," and c[-2:-1] in LETTERS] if self._parted else []
        new.difference_update(ended)
        new.update(part for c in ended for part in (c[:-1], c[-1]) if part not in ids)
        whole = list(new)
        ids.update(zip(whole, self._encode_chunks(whole)))
        ids.update((c, ids[c[:-1]] + ids[c[-1]]) for c in ended)
        return [b"".join(map(ids.__getitem__, chunks)) for chunks in split]

    def forget(self) -> None:
        """Empty the cache and hand free memory back, as the worker process goes on to other tasks."""
        self._ids = {"": b""}
        hand_back_memory()


def in_small_batches(keys: Iterable, texts: Iterable[str | None], chars: int = BATCH_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Group rows so that a group holds about ``chars`` characters; null texts become empty."""
    some_keys, some_texts, size = [], [], 0
    for key, text in zip(keys, texts):
        some_keys.append(key)
        some_texts.append(text or "")
        size += len(text or "") + 1
        if size >= chars:
            yield some_keys, some_texts
            some_keys, some_texts, size = [], [], 0
    if some_keys:
        yield some_keys, some_texts


def keyed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """(keys, texts) of two-column Arrow batches, in groups of bounded size."""
    for batch in batches:
        keys, texts = batch.columns
        yield from in_small_batches((k.as_py() for k in keys), (t.as_py() for t in texts))


def key_array(keys: list, field: T.StructField) -> pa.Array:
    return pa.array(keys, to_arrow_type(field.dataType))


def keyed(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, T.StructField]:
    """Only the key and the text of ``docs``, and the key's field for output schemas."""
    two = docs.select(docs[key].alias(key), docs[text].cast("string").alias("text"))
    return two, T.StructField(key, two.schema[0].dataType, True)
