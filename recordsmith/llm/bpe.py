"""Byte-pair encoding by speculation and verification, and decoding.

Greedy longest match proposes tokens for every new word. A proposal is the
true encoding exactly when each token is the encoding of its own characters
and no merge could ever cross the border between two neighbours, so all
neighbouring pairs are tested at once with array operations. Only words that
fail the test are merged step by step.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from recordsmith.llm.token_cache import TextEncoder, key_array, keyed, keyed_batches

NEVER = np.int64(1) << 40
ENDED = 512  # added to the code of a word's last character; byte-level characters lie below it
LONG = 64  # characters from which exact merging keeps a queue

ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


class BytePairModel:
    """A word-level BPE vocabulary with an end-of-word suffix, from a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        library = Tokenizer.from_str(definition)
        self._normalize = library.normalizer.normalize_str
        self._split_words = library.pre_tokenizer.pre_tokenize_str
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        size = max([*model["vocab"].values(), *special.values()]) + 1
        self.tokens = np.full(size, "", dtype=object)
        for token, i in [*model["vocab"].items(), *special.items()]:
            self.tokens[i] = token
        self._grow_trie(model["vocab"], suffix)
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([ids[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([ids[b] for _, b in pairs], dtype=np.int64)
        made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        rank = np.arange(len(pairs), dtype=np.int64)
        self._size = size
        self._left, self._right = np.full(size, -1), np.full(size, -1)
        self._rank = np.full(size, -1)
        self._left[made], self._right[made], self._rank[made] = left, right, rank
        order = np.argsort(left * size + right)
        self._pair_keys = (left * size + right)[order]
        self._pair_ranks = rank[order]
        self._made = made
        self._merges = {(a, b): (r, m) for a, b, r, m in zip(left.tolist(), right.tolist(), rank.tolist(), made.tolist())}
        self._whole = self._rank < 0
        self._whole[made] = self._stay_apart(self._left[made], self._right[made], 2 * self._rank[made])
        for i in made[np.argsort(self._rank[made])]:  # a token is whole only if its parts are
            self._whole[i] &= self._whole[self._left[i]] and self._whole[self._right[i]]

    def _grow_trie(self, vocab: dict[str, int], suffix: str) -> None:
        edges: dict[int, int] = {}
        ends = {0: -1}
        self._single = np.full(2 * ENDED, -1)
        for token, i in vocab.items():
            codes = [ord(c) for c in token.removesuffix(suffix)]
            if not codes or max(codes) >= ENDED:
                continue
            codes[-1] += ENDED * token.endswith(suffix)
            node = 0
            for code in codes:
                node = edges.setdefault(node * 2 * ENDED + code, len(edges) + 1)
            ends[node] = i
            if len(codes) == 1:
                self._single[codes[0]] = i
        self._edges = np.array(sorted(edges), dtype=np.int64)
        self._children = np.array([edges[e] for e in self._edges.tolist()], dtype=np.int64)
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(ends)] = list(ends.values())

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], NEVER)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the end of ``left`` to the start of ``right``.

        Takes both tokens apart again, latest merge first. The two pieces at the
        border stood side by side until ``before``, the time of the merge just
        undone; a merge of the two that ranks earlier would have happened. Of
        equal merges the one further left comes first, hence times are twice the
        rank, plus one for merges inside the right token.
        """
        if not len(self._pair_keys):
            return np.ones(len(left), dtype=bool)
        apart = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        before = np.full(len(left), 2 * NEVER) if before is None else before
        while len(at):
            crossed = 2 * self._pair_rank(left, right) < before
            apart[at[crossed]] = False
            time_left, time_right = 2 * self._rank[left], 2 * self._rank[right] + 1
            on = ~crossed & (np.maximum(time_left, time_right) >= 0)
            undo_left = time_left > time_right
            before = np.maximum(time_left, time_right)[on]
            left, right = np.where(undo_left, self._right[left], left)[on], np.where(undo_left, right, self._left[right])[on]
            at = at[on]
        return apart

    def _propose(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Longest-match tokens of each row of characters, padded with -1; a row without a match starts with -1.

        All words walk the trie of tokens together, a character a step.
        """
        out = np.full(codes.shape, -1)
        row = np.arange(len(codes))
        node, at, stop, token, count = (np.zeros(len(codes), dtype=np.int64) for _ in range(5))
        token -= 1
        while len(row):
            edge = node * 2 * ENDED + codes[row, np.minimum(at, lengths[row] - 1)]
            found = np.minimum(np.searchsorted(self._edges, edge), len(self._edges) - 1)
            on = (self._edges[found] == edge) & (at < lengths[row])
            node = np.where(on, self._children[found], 0)
            at = np.where(on, at + 1, stop)
            ended = self._token_at[node]
            longer = on & (ended >= 0)
            emit = ~on & (token >= 0)
            out[row[emit], count[emit]] = token[emit]
            count += emit
            lost = ~on & (token < 0)
            out[row[lost], 0] = -1
            stop, token = np.where(longer, at, stop), np.where(longer, ended, np.where(on, token, -1))
            left = ~lost & (on | (stop < lengths[row]))
            row, node, at, stop, token, count = (x[left] for x in (row, node, at, stop, token, count))
        return out

    def _merge(self, codes: np.ndarray) -> np.ndarray:
        """Exact merging of each row: always the earliest-ranked pair, the leftmost of equals."""
        ids = np.where(codes >= 0, self._single[codes], -1)
        ids = np.take_along_axis(ids, np.argsort(ids < 0, axis=1, kind="stable"), axis=1)  # unknown characters go
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        out = np.full(codes.shape, -1)
        row = np.arange(len(ids))
        columns = np.arange(ids.shape[1] - 1)
        ranks = self._pair_rank(ids[:, :-1], ids[:, 1:])
        while len(row):
            best = ranks.argmin(axis=1)
            every = np.arange(len(row))
            rank = ranks[every, best]
            done = rank == NEVER
            out[row[done]] = ids[done, :-1]
            row, ids, ranks, best, rank = (x[~done] for x in (row, ids, ranks, best, rank))
            every = every[: len(row)]
            ids[every, best] = self._made[rank]
            later = columns > best[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            for first in (np.maximum(best - 1, 0), best):
                ranks[every, first] = self._pair_rank(ids[every, first], ids[every, first + 1])
        return out

    def _merge_long(self, codes: np.ndarray) -> list[int]:
        """The same for one long word, with a queue of the pairs that can merge."""
        ids = [i for i in self._single[codes].tolist() if i >= 0]
        after = list(range(1, len(ids) + 1))
        ahead = list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(ids) and (found := self._merges.get((ids[i], ids[j]))):
                heapq.heappush(queue, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                ahead[after[i]] = i
            offer(ahead[i], i)
            offer(i, after[i])
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of byte-level words."""
        packed = [b""] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        sizes = np.ceil(np.log2(np.maximum(lengths, 8)))  # words of like length share a table
        for size in np.unique(sizes):
            at = np.flatnonzero((sizes == size) & (lengths > 0))
            if not len(at):
                continue
            width = int(lengths[at].max())
            codes = np.array([words[i] for i in at], dtype=f"U{width}").view(np.uint32).reshape(len(at), width).astype(np.int64)
            codes[np.arange(width) >= lengths[at, None]] = -1
            codes[np.arange(len(at)), lengths[at] - 1] += ENDED
            ids = self._propose(codes, lengths[at])
            good = ids[:, 0] >= 0
            row, column = np.nonzero(ids >= 0)
            flat = ids[row, column]
            good[row[~self._whole[flat]]] = False
            inside = np.flatnonzero(row[1:] == row[:-1])
            good[row[inside[~self._stay_apart(flat[inside], flat[inside + 1])]]] = False
            failed = np.flatnonzero(~good)
            if width <= LONG:
                ids[failed] = self._merge(codes[failed])
            else:
                for i in failed:
                    exact = self._merge_long(codes[i, : lengths[at[i]]])
                    ids[i] = -1
                    ids[i, : len(exact)] = exact
            ends = 4 * np.cumsum((ids >= 0).sum(axis=1))
            flat_bytes = ids[ids >= 0].astype("<u4").tobytes()
            for i, start, end in zip(at.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                packed[i] = flat_bytes[start:end]
        return packed

    def _words(self, chunk: str) -> list[str | int]:
        """Byte-level words of a chunk; special tokens appear as their id."""
        if self._special_pattern and self._special_pattern.search(chunk):
            parts = self._special_pattern.split(chunk)
            return [w for p in parts if p for w in ([self._special[p]] if p in self._special else self._words(p))]
        return [w for w, _ in self._split_words(self._normalize(chunk))]

    def _words_together(self, chunks: list[str]) -> list[list[str]]:
        """The same for chunks without white space or special tokens, in one call to the library."""
        joined = self._normalize(" ".join(chunks))
        starts = np.cumsum([0, *(len(c) + 1 for c in joined.split(" "))])
        found = self._split_words(joined)
        chunk = np.searchsorted(starts, [span[0] for _, span in found], side="right") - 1
        out: list[list[str]] = [[] for _ in chunks]
        for i, (word, _) in zip(chunk.tolist(), found):
            out[i].append(word)
        return out

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of chunks without spaces or line breaks."""
        split: list[list] = [[]] * len(chunks)
        together = []
        special = self._special_pattern
        for i, chunk in enumerate(chunks):
            if special and special.search(chunk) or len(chunk.split()) != 1 or chunk[0].isspace() or chunk[-1].isspace():
                split[i] = self._words(chunk)
            elif chunk.isascii() and chunk.isprintable():
                split[i] = ASCII_WORDS.findall(chunk.lower())
            else:
                together.append(i)
        if together:
            for i, words in zip(together, self._words_together([chunks[i] for i in together])):
                split[i] = words
        words = list({w for ws in split for w in ws if isinstance(w, str)})
        packed: dict[str | int, bytes] = dict(zip(words, self.encode_words(words)))
        packed |= {i: np.array([i], dtype="<u4").tobytes() for i in self._special.values()}
        return [b"".join([packed[w] for w in ws]) for ws in split]

    def decode(self, ids: bytes) -> str:
        """Tokens of packed ids, joined by spaces; ids outside the vocabulary are skipped."""
        numbers = np.frombuffer(ids, dtype="<u4")
        if len(numbers) and numbers.max() >= len(self.tokens):
            numbers = numbers[numbers < len(self.tokens)]
        return " ".join(self.tokens[numbers].tolist())


@functools.lru_cache(maxsize=1)
def _loaded(definition: str) -> tuple[BytePairModel, TextEncoder]:
    """One model and chunk cache per worker process."""
    model = BytePairModel(definition)
    return model, TextEncoder(model.encode_chunks)


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``key``, ``token_ids`` (binary: little-endian unsigned 32-bit ids)
    and ``decoded_text``, one row per input row. A null text counts as empty
    and gives no ids; repeated rows stay repeated; other columns are not read.
    ``tokenizer_file`` is read where this function is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows, key_field = keyed(docs, key, text)
    schema = T.StructType([key_field, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded_text", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encoder = _loaded(definition)
        for keys, texts in keyed_batches(batches):
            ids = encoder.encode(texts)
            yield pa.RecordBatch.from_pydict({
                key: key_array(keys, key_field), "token_ids": pa.array(ids, pa.binary()),
                "decoded_text": pa.array(list(map(model.decode, ids)), pa.string()),
            })
        encoder.forget()

    return rows.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, tokenizer_file: str, key: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """Decode packed ids, as ``encode_texts`` returns them, to ``key`` and ``decoded_text``.

    Null ids count as none and decode to an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = tokens.select(tokens[key].alias(key), tokens[token_ids].alias("token_ids"))
    schema = T.StructType([T.StructField(key, rows.schema[0].dataType), T.StructField("decoded_text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _loaded(definition)
        for batch in batches:
            texts = [model.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "decoded_text"])

    return rows.mapInArrow(decode, schema)
