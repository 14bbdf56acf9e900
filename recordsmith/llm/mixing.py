"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words. Documents have a fixed pseudo-random place
given by the hash of their key, and a source takes those below a threshold.
Word counts summed by source and hash bucket show where the budget ends; only
that bucket is counted again in finer ones. No document is sorted, and the
same documents are taken every time.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.small import broadcast_if_small
from recordsmith.llm.text import word_count
from recordsmith.session import cut_lineage

BITS = 10  # of the hash, at each of two levels; a threshold is exact to a millionth of a source
CLOSE = 0.01  # of the target; a smaller rest is left


def _place(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - 2 * BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``.

    Sources by code point, nulls last, weigh ``weights``, repeating, and share
    ``share`` times all words. No source gives more than ``most`` times its
    size; others share the excess by weight. ``sizes`` has ``source`` and ``size``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # windows over one row a source
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    # Sources fill up in order of full_at. The level at which all is shared out is
    # the first that does not fill the next source.
    order = Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * float(share)
        - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level).withColumn("nth", F.row_number().over(order))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("nth", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _extra(passes: int) -> tuple[Column, Column]:
    """Whether a document is taken once more by the first ``passes`` thresholds, and whether the next may take it."""
    taken = F.lit(False)
    for i in range(passes):
        taken = taken | ((F.col("size") <= F.col(f"rest{i}")) & (F.col("place") < F.col(f"cut{i}")))
    return taken, ~taken & (F.col("size") <= F.col(f"rest{passes}"))


def _threshold(rows: DataFrame, level: str, budget: str) -> DataFrame:
    """The first bucket of each source that goes over the budget, and the words below it."""
    running = Window.partitionBy("source_no").orderBy(level)
    return (
        rows.groupBy("source_no", level).agg(F.sum("size").alias("words"), F.first(budget).alias("budget"))
        .withColumn("up_to", F.sum("words").over(running))
        .groupBy("source_no").agg(
            F.min(F.when(F.col("up_to") > F.col("budget"), F.col(level))).alias(level),
            F.sum("words").alias("all_words"),
            F.coalesce(F.max(F.when(F.col("up_to") <= F.col("budget"), F.col("up_to"))), F.lit(0)).alias("below"),
        )
    )


def _plan(sizes: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """Thresholds for each source, and their number.

    ``whole`` copies of all documents are taken, then one more of those that a
    threshold takes. What is left when a long document does not fit is filled
    with shorter ones by further thresholds, until none fits or little is left.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(targets.withColumn("whole", whole).withColumn("rest0", F.col("target") - F.col("whole") * F.col("source_size")))
    for i in itertools.count():
        _, free = _extra(i)
        rows = (
            sizes.join(broadcast_if_small(plan), sizes.source.eqNullSafe(plan.source)).filter(free & (F.col("size") > 0))
            .select("source_no", "size", F.col(f"rest{i}").alias("rest"),
                    F.shiftright("place", BITS).alias("coarse"), F.col("place").bitwiseAND((1 << BITS) - 1).alias("fine"))
        )
        coarse = cut_lineage(_threshold(rows, "coarse", "rest"))
        border = coarse.filter("coarse is not null").select("source_no", "coarse", "below")
        inside = rows.join(broadcast_if_small(border), ["source_no", "coarse"]).withColumn("rest", F.col("rest") - F.col("below"))
        fine = _threshold(inside, "fine", "rest").select("source_no", "fine", F.col("below").alias("below_fine"))
        cuts = coarse.join(fine, "source_no", "left").select(
            "source_no",
            F.coalesce(F.shiftleft("coarse", BITS) + F.col("fine"), F.lit(1 << 2 * BITS)).alias(f"cut{i}"),
            F.when(F.col("coarse").isNull(), F.col("all_words")).otherwise(F.col("below") + F.coalesce("below_fine", F.lit(0))).alias("used"),
        )
        plan = cut_lineage(
            plan.join(cuts, "source_no", "left").withColumn(f"cut{i}", F.coalesce(f"cut{i}", F.lit(0)))
            .withColumn(f"rest{i + 1}", F.col(f"rest{i}") - F.coalesce("used", F.lit(0))).drop("used")
        )
        if plan.filter((F.col(f"rest{i + 1}") > CLOSE * F.col("target")) & (F.col(f"rest{i + 1}") < F.col(f"rest{i}"))).isEmpty():
            return plan, i + 1


def _mixed(docs: DataFrame, key: str, source: str, text: str, weights: Sequence[float], share: float, most: float,
           keep: bool) -> DataFrame:
    sized = docs.select(
        docs[key].alias("key"), docs[source].cast("string").alias("source"), word_count(docs[text].cast("string")).alias("size"),
        _place(docs[key]).alias("place"), *([F.struct(*[docs[c] for c in docs.columns]).alias("doc")] if keep else []),
    )
    sizes = cut_lineage(sized.drop("doc"))
    plan, passes = _plan(sizes, source_targets(sizes, weights, share, most))
    rows = (sized if keep else sizes).alias("rows")
    taken, _ = _extra(passes)
    return (
        rows.join(broadcast_if_small(plan.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", (F.col("whole") + taken.cast("int")).cast("int"))
    )


def mix_to_weights(docs: DataFrame, weights: Sequence[float], share: float, most: float, key: str = "doc_id",
                   source: str = "source", text: str = "text") -> DataFrame:
    """How much of each document a mix takes.

    One row per input row: ``key``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (words to take of its source) and ``taken``
    (words taken, 0 to ``most`` times the size). A null source is one more
    source. Rows with equal keys are taken together. Other columns are not read.
    """
    mixed = _mixed(docs, key, source, text, weights, share, most, keep=False)
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_rows(docs: DataFrame, weights: Sequence[float], share: float, most: float, key: str = "doc_id",
               source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken."""
    mixed = _mixed(docs, key, source, text, weights, share, most, keep=True)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")
