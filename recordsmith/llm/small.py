"""Joins with tables that are usually small but have no bound of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 20_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows of a few short columns, else as it is.

    Call it on stored tables only: it counts the rows.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
