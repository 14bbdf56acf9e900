"""Token files: the ids of a corpus in document order, in compact frames.

A token set is a folder of Parquet files. Each row is a frame: a run of whole
documents with their keys and lengths, and their ids in patched
frame-of-reference blocks. Files and frames follow ascending keys; ``files``
beside them holds where each file starts in the whole sequence. Spark's own
writer commits the files, so a lost executor leaves no half-written ones, and
any storage that Spark reaches will do.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from recordsmith.llm.token_blocks import pack, unpack
from recordsmith.llm.token_cache import TextEncoder, key_array, keyed, keyed_batches

END_ID = 1
FRAME_IDS = 65_536
CACHED_CHUNKS = 700_000  # for each worker; about 150 MB
WORDS_TOGETHER = 1000


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def one_by_one(chunks: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    splitter = tokenizer.pre_tokenizer
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    parted = splitter is not None and len(splitter.pre_tokenize_str("a. a, a")) == 5 and not any(token[-1] in ".," for token in added)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    if not (parted and suffix):
        return TextEncoder(one_by_one, CACHED_CHUNKS, parted)
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
    last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(chunks: list[str]) -> list[bytes]:
        """Words of letters only go to the library as one text, which takes it less time than a text for each."""
        found: dict[str, bytes] = {}
        words = [c for c in chunks if c.isalpha()]
        for some in (words[at : at + WORDS_TOGETHER] for at in range(0, len(words), WORDS_TOGETHER)):
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
            if len(ends) == len(some):  # otherwise the tokenizer splits one of them
                packed = ids.tobytes()
                found.update(zip(some, (packed[i:j] for i, j in zip([0, *ends], ends))))
        others = [c for c in chunks if c not in found]
        found.update(zip(others, one_by_one(others)))
        return [found[c] for c in chunks]

    return TextEncoder(encode, CACHED_CHUNKS, parted)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending key order.

    ``path`` must not exist yet. A null text counts as empty and still gets its
    end id; null keys come first; rows with equal keys stay side by side, in no
    set order. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows, key_field = keyed(docs, key, text)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("frame", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("keys", T.ArrayType(key_field.dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("ids", T.BinaryType()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), _encoder(definition)
        frame, start, size, keys, ids = 0, 0, 0, [], []

        def made() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            coded = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "frame": pa.array([frame], pa.int32()), "start": [start],
                "n_ids": [sum(lengths)], "keys": pa.ListArray.from_arrays([0, len(keys)], key_array(keys, key_field)), "lengths": pa.array([lengths], pa.list_(pa.int32())), "ids": [coded],
            })

        for some_keys, texts in keyed_batches(batches):
            for own_key, own_ids in zip(some_keys, encoder.encode(texts)):
                keys.append(own_key)
                ids.append(own_ids + end)
                size += len(own_ids) // 4 + 1
                if size >= FRAME_IDS:
                    yield made()
                    frame, start, size, keys, ids = frame + 1, start + size, 0, [], []
        if keys:
            yield made()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, key).sortWithinPartitions(key)
    ordered.mapInArrow(frames, schema).write.parquet(f"{path}/frames")
    totals = docs.sparkSession.read.schema(schema).parquet(f"{path}/frames").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("file_start")).coalesce(1).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read token files back: ``key``, ``start`` (ids of all documents before it) and ``token_ids``.

    ``token_ids`` is binary, little-endian unsigned 32-bit, and ends with the end id.
    """
    frames = spark.read.parquet(f"{path}/frames")
    files = spark.read.parquet(f"{path}/files")  # at most a row for each shuffle partition of the writer
    placed = frames.join(F.broadcast(files), "part").select((F.col("start") + F.col("file_start")).alias("start"), "keys", "lengths", "ids")
    schema = T.StructType([
        T.StructField(key, frames.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("token_ids", T.BinaryType()),
    ])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, ids in zip(*(column for column in batch.columns)):
                ends = np.cumsum(lengths.values.to_numpy()).tolist()
                starts = [0, *ends[:-1]]
                flat = unpack(ids.as_py()).tobytes()
                yield pa.RecordBatch.from_arrays([
                    keys.values, pa.array([start.as_py() + s for s in starts], pa.int64()),
                    pa.array([flat[4 * s : 4 * e] for s, e in zip(starts, ends)], pa.binary()),
                ], names=[key, "start", "token_ids"])

    return placed.mapInArrow(documents, schema)
