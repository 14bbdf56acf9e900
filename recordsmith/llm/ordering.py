"""Numbers in a sorted order, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.session import cut_lineage

ROWS_BITS = 33  # of an id that Spark gives: the row in its partition; the rest is the partition


def sorted_parts(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` in ascending parts of the order, stored, with ``part`` and ``at`` (place in the part, from 0)."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return (
        cut_lineage(placed).withColumn("part", F.shiftrightunsigned("at", ROWS_BITS))
        .withColumn("at", F.col("at").bitwiseAND((1 << ROWS_BITS) - 1))
    )


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with ``name``, their number from 1 in the given order. Rows that tie are numbered in no set order."""
    placed = sorted_parts(rows, *order)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(starts), "part").withColumn(name, F.col("before") + F.col("at") + 1).select(*rows.columns, name)
