"""Column-level reshaping: conform to a layout, recode, tag, stack, keep latest."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Layout = Sequence[tuple[str, str]]


def conform_schema(df: DataFrame, layout: Layout, sources: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Select ``layout`` (name, type) in order.

    A column comes from ``sources[name]`` when given, else from the like-named
    column of ``df``; a column found in neither is NULL of the declared type.
    """
    sources = dict(sources or {})
    present = set(df.columns)
    cols = []
    for name, dtype in layout:
        if name in sources:
            src = sources[name]
            expr = F.col(src) if isinstance(src, str) else src
        elif name in present:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def recode(column: Column | str, rules: Sequence[tuple[str, Iterable[int]]]) -> Column:
    """Map code sets to labels; the first matching rule wins, anything else is NULL."""
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for label, codes in rules:
        cond = col.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def greatest_label(column: Column | str, rules: Sequence[tuple[str, Iterable[int]]], when: Column) -> Column:
    """Aggregate: the alphabetically last label that ``recode`` gives to a group's rows where ``when`` holds.

    Labels are compared by their place in alphabetical order. A maximum of
    numbers has a fixed width, so Spark aggregates by hashing; a maximum of
    texts would make it sort.
    """
    labels = sorted({label for label, _ in rules})
    recoded = recode(column, rules)
    place = F.array_position(F.array(*map(F.lit, labels)), recoded).cast("int")
    return F.try_element_at(F.array(*map(F.lit, labels)), F.max(F.when(when, place)))


def recode_any(rules: Sequence[tuple[str, Mapping[str, Iterable[int]]]]) -> Column:
    """Fold several code columns into one label.

    Each rule is (label, {column: codes}); it holds when any listed column has
    one of its codes. Rules are tried in order and the first that holds wins.
    """
    expr = None
    for label, per_column in rules:
        cond = None
        for name, codes in per_column.items():
            one = F.col(name).isin(list(codes))
            cond = one if cond is None else (cond | one)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def tag_wave(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, such as the wave year."""
    return df.withColumn(name, F.lit(value))


def stack_all(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def stack_distinct(*dfs: DataFrame) -> DataFrame:
    """UNION: stacked rows with exact repeats removed (NULL equals NULL)."""
    return stack_all(*dfs).distinct()


def keep_latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep rows on each key's latest ``order`` value, NULL counting as latest.

    A row whose ``order`` is NULL is always kept. A row with a non-NULL key is
    kept when the key has no NULL ``order`` and the row is on the key's largest
    value; ties all stay. A NULL key keeps only its NULL-ordered rows.

    The per-key latest value is found by an aggregation (combined map-side, so
    a key holding a large share of rows costs no more than others) and joined
    back, instead of a window that would sort each key's rows in one task.
    """
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.col(order).isNull().cast("int")).alias("_has_null"),
            F.max(order).alias("_latest"),
        )
        .withColumnRenamed(key, "_key")
    )
    # One left join: a NULL key finds no partner and keeps only undated rows.
    joined = df.join(latest, F.col(key) == F.col("_key"), "left")
    keep = F.col(order).isNull() | (
        (F.col("_has_null") == 0) & (F.col(order) == F.col("_latest"))
    )
    return joined.filter(keep).select(*df.columns)
