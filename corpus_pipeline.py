"""From raw documents to token ids: quality filter, deduplication, source mix, encoding.

``run`` applies the stages to the ``documents`` table of a folder. Every stage
but the last returns documents with the columns it was given. Between stages
the documents are stored in the shared workspace, so a lost executor costs only
work of the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recordsmith.llm.bpe import encode_texts
from recordsmith.llm.exact_dedup import drop_exact_duplicates
from recordsmith.llm.mixing import mixed_rows
from recordsmith.llm.near_dedup import drop_near_duplicates
from recordsmith.llm.quality import fit_quality, keep_good
from recordsmith.llm.queries import tokenizer_file
from recordsmith.session import workspace_dir
from recordsmith.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixed_rows(docs, weights=(5, 2, 1), share=1.5, most=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality", keep_quality), ("exact dedup", drop_copies), ("near dedup", drop_near_copies), ("mixing", mix_sources), ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{workspace_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
