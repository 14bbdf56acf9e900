"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a few fixed pivots are computed once. By the
triangle inequality they bound the distance of any two vectors from below, and
so their inner product from above. Candidates are scored in order of that
bound until no later one can enter the best k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.session import cut_lineage

PIVOTS = 32
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
FIRST_SCORED = 256
EXACT = 2.0**53


def _matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Packed doubles as rows; shorter vectors end in zeros."""
    rows = [np.frombuffer(x.as_py(), "<f8") for x in column]
    width = max([width or 0, *map(len, rows)])
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _pivot_table(vectors: DataFrame, key: str, vector: str, pivots: int) -> DataFrame:
    """``key``, ``query``, packed ``vector``, ``norm`` and packed distances to the pivots.

    The pivots are ``pivots`` vectors in hash order, the only ones that the
    driver sees.
    """
    chosen = [r[0] for r in vectors.orderBy(F.xxhash64(key), key).limit(pivots).select(vector).collect()]
    schema = T.StructType([
        T.StructField(key, T.LongType()), T.StructField("query", T.BooleanType()), T.StructField("vector", T.BinaryType()),
        T.StructField("table", T.BinaryType()),
    ])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(v, dtype="<f8") for v in batch.column(2).to_pylist()]
            width = max([0, *map(len, rows), *map(len, chosen)])
            points, fixed = np.zeros((len(rows), width)), np.zeros((len(chosen) + 1, width))  # the origin is a pivot, too
            for table, source in ((points, rows), (fixed, chosen)):
                for i, row in enumerate(source):
                    table[i, : len(row)] = row
            distances = np.stack([np.sqrt(np.square(points - p).sum(axis=1)) for p in fixed], axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary()),
                pa.array([d.tobytes() for d in distances], pa.binary()),
            ], names=[key, "query", "vector", "table"])

    return vectors.select(F.col(key).cast("long"), "query", vector).mapInArrow(measure, schema)


def _scores(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits they saturate."""
    if np.abs(query).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, len(query)) < EXACT:
        return (candidates @ query).astype(np.int64)
    long = np.iinfo(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(max(sum(int(a) * b for a, b in zip(row, whole)), long.min), long.max) for row in candidates], dtype=np.int64)


def best_of_block(query: np.ndarray, query_id: int, bound: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` candidates of one query, ties to smaller ids."""
    order = np.argsort(-bound, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, FIRST_SCORED
    while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1]):
        some = order[at : at + step]
        some = some[ids[some] != query_id]
        all_ids, scores = np.concatenate([best_ids, ids[some]]), np.concatenate([best, _scores(query, vectors[some])])
        top = np.lexsort((all_ids, -scores.astype(object) if len(scores) and scores.min() == np.iinfo(np.int64).min else -scores))[:k]
        best_ids, best = all_ids[top], scores[top]
        at, step = at + step, step * 2
    return best_ids, best


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector",
                             pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components must be whole numbers. Returns ``query_id``, ``rank`` (from 1),
    the candidate's ``key`` and ``score``; ties go to the smaller key, and a
    query has fewer rows where there are fewer candidates. Vectors that are null
    or hold a null, NaN or infinite component take no part; a shorter vector
    counts as ending in zeros. Keys are taken as distinct; rows that repeat a
    query's key are never its candidates. Every query meets every vector, block
    against block, so no block outgrows a task.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(vector).isNotNull() & F.col(key).isNotNull() & sound).select(key, is_query.alias("query"), vector)
    table = cut_lineage(_pivot_table(usable, key, vector, pivots))
    rows, queries = table.agg(F.count(F.lit(1)), F.count_if("query")).first()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across, down = max(parts, math.ceil(rows / CANDIDATE_BLOCK)), max(1, math.ceil(queries / QUERY_BLOCK))

    def block(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = table.drop("query").withColumn("column", block(across, 1)).withColumn("line", every(down))
    asking = table.filter("query").drop("query").withColumn("line", block(down, 2)).withColumn("column", every(across))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            wanted, points = _matrix(left["vector"]), _matrix(right["vector"])
            width = max(wanted.shape[1], points.shape[1])
            wanted, points = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (wanted, points))
            far, near = _matrix(left["table"]), _matrix(right["table"])
            ids = right[key].to_numpy()
            for query_id, query, distances in zip(left[key].to_pylist(), wanted, far):
                apart = np.zeros(len(ids))
                for pivot in range(far.shape[1]):
                    np.maximum(apart, np.abs(near[:, pivot] - distances[pivot]), out=apart)
                squares = near[:, -1] ** 2 + distances[-1] ** 2
                bound = (squares - apart**2) / 2 + 1e-9 * squares + 1  # a margin for rounding
                best_ids, best = best_of_block(query, query_id, bound, points, ids, k)
                found += [(query_id, i, s) for i, s in zip(best_ids.tolist(), best.tolist())]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", key, "score"])

    best = asking.groupBy("line", "column").cogroup(candidates.groupBy("line", "column")).applyInArrow(
        search, f"query_id long, {key} long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key)))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
