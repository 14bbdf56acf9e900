"""Exact deduplication with keyed streaming state.

Rows are staged as digests and stream through an aggregation whose state is
kept on disk (RocksDB) and never expires: for each digest the number of rows
and the row to keep. Equal digests are then checked against the full bytes of
their texts. Text that repeats a third of the corpus is no problem: every step
first combines rows where they are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.llm.small import broadcast_if_small
from recordsmith.llm.text import lower_ascii
from recordsmith.session import cut_lineage, workspace_dir

SALTS = 64
BROADCAST_DIGESTS = 200_000  # of 32 bytes and a key
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would each reserve megabytes
}


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state in RocksDB."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)
    return session


def _repeated_digests(spark: SparkSession, rows: str, folder: str) -> DataFrame:
    """Digests of more than one staged row, with their keeper and count."""
    session = _state_session(spark)
    schema = session.read.parquet(rows).schema
    counted = (
        session.readStream.schema(schema).parquet(rows)
        .groupBy("digest").agg(F.max(F.struct("key", "row")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/repeated/{number}")

    query = (
        counted.writeStream.outputMode("complete").trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/state").foreachBatch(write).start()
    )
    query.awaitTermination()
    last = query.lastProgress["batchId"]
    return spark.read.parquet(f"{folder}/repeated/{last}")


def find_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", digest_bytes: int = 32) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z.

    One row per input row: ``key``, ``keep_key`` (the largest key of its group),
    ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256``. A null text counts as empty. Of rows that repeat the
    largest key one is kept. Other columns are not read. ``digest_bytes``
    shortens the digest that groups rows; the byte check keeps results the same.
    """
    spark = docs.sparkSession
    folder = f"{workspace_dir(spark)}/exact-dedup-{uuid.uuid4().hex}"
    normal = docs.select(docs[key].alias("key"), lower_ascii(F.coalesce(docs[text].cast("string"), F.lit(""))).alias("text"))
    hashed = normal.withColumn("sha", F.unhex(F.sha2("text", 256))).withColumn("digest", F.substring("sha", 1, digest_bytes))
    hashed.select("key", "sha", "digest", F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    repeated = _repeated_digests(spark, f"{folder}/rows", folder)

    # Full bytes: within one digest the least and the greatest text must be the same.
    spread = (
        hashed.join(broadcast_if_small(repeated.select("digest"), BROADCAST_DIGESTS), "digest")
        .groupBy("digest", F.pmod(F.xxhash64("key"), F.lit(SALTS)).alias("salt"))
        .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
        .groupBy("digest").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    spread.filter("least <> greatest").select("digest").write.parquet(f"{folder}/clashes")
    clashes = spark.read.parquet(f"{folder}/clashes")

    rows = spark.read.parquet(f"{folder}/rows")
    grouped = rows.join(repeated, "digest", "left").select(
        "digest", "key", F.when(F.col("keeper").isNull(), F.col("key")).otherwise(F.col("keeper.key")).alias("keep_key"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
    )
    if not clashes.isEmpty():  # different texts under one digest: group those by the texts themselves
        same = Window.partitionBy("digest", "text")
        apart = hashed.join(clashes, "digest", "left_semi").select(
            "digest", "key", F.max("key").over(same).alias("keep_key"), F.count(F.lit(1)).over(same).alias("group_size"),
            (F.row_number().over(same.orderBy(F.col("key").desc())) == 1).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
        )
        grouped = grouped.join(clashes, "digest", "left_anti").unionByName(apart)
    return grouped.select(F.col("key").alias(key), "keep_key", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    found = cut_lineage(find_exact_duplicates(docs, key, text).select(F.col(key).alias("of"), F.col("text_sha256").alias("its_sha"), "kept"))
    copies = cut_lineage(found.filter("not kept").select("of", "its_sha").distinct())
    whole = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[key].alias("key"),
        F.sha2(lower_ascii(F.coalesce(docs[text].cast("string"), F.lit(""))), 256).alias("sha"),
    )
    same = F.col("key").eqNullSafe(F.col("of")) & (F.col("sha") == F.col("its_sha"))
    single = whole.join(broadcast_if_small(copies, BROADCAST_DIGESTS), same, "left_anti").select("doc.*")
    # A row to keep that repeats whole is among the copies, too: one of it stays.
    again = cut_lineage(found.filter("kept").join(copies.withColumnsRenamed({"of": "key", "its_sha": "sha"}),
                                                 F.col("key").eqNullSafe(F.col("of")) & (F.col("sha") == F.col("its_sha"))).select("of", "its_sha"))
    if again.isEmpty():
        return single
    once = F.row_number().over(Window.partitionBy("key", "sha").orderBy("key"))
    return single.unionByName(whole.join(again, same, "left_semi").withColumn("nth", once).filter("nth = 1").select("doc.*"))
