"""The corpus operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import personal_data, secret_scan
from recordsmith.llm.bpe import encode_texts
from recordsmith.llm.conversation_trie import member_digests, prefix_trie
from recordsmith.llm.decontaminate import find_benchmark_passages
from recordsmith.llm.exact_dedup import find_exact_duplicates
from recordsmith.llm.mixing import mix_to_weights
from recordsmith.llm.near_dedup import find_near_duplicates
from recordsmith.llm.quality import fit_quality, score_quality
from recordsmith.llm.resample import draw_like
from recordsmith.llm.token_files import read_token_files, write_token_files
from recordsmith.llm.url_trust import judge_urls
from recordsmith.llm.vector_search import nearest_by_inner_product
from recordsmith.session import workspace_dir
from recordsmith.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each document."""
    coded = encode_texts(read_table(spark, folder, "documents"), tokenizer_file())
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others, on components in steps of 1/256."""
    steps = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.when(F.abs(x) < float("inf"), x.cast("double")) * 256).cast("double")).alias("vector"))
    return nearest_by_inner_product(steps, F.col("vec_id") % 50 == 0, k=5)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mix_to_weights(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; place, length and checksum of each as read back."""
    path = f"{workspace_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("keep_key", "keep_id")


URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the address of each page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(_count, kinds), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return _span_report(personal_data.find_personal_data(read_table(spark, folder, "documents")), personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of likely secrets in each document."""
    return _span_report(secret_scan.find_secrets(read_table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document among texts that are nearly the same."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def shared_prefixes(turns: DataFrame, keys: DataFrame) -> DataFrame:
    """Every shared beginning of the conversations in ``turns``, what it saves, and a digest of those that end there.

    ``keys`` names all conversations, also those without turns.
    """
    nodes, ends = prefix_trie(turns, keys)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(member_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("node")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of the benchmark, and the items they come from."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["end"] - m["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10, seed=2024)
