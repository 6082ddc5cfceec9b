"""Exact top-k search by inner product with block-at-a-time pruning.

Every component is a pair of terms, its positive and its negative part. Rows are put
into blocks, each with the maxima of its terms. A query's sum over these maxima bounds
all its scores in a block, so a query visits blocks from the highest bound down and
stops when a bound falls below its k-th score. All results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_ROWS, BLOCK_ROWS, PIVOTS = 8192, 64, 64
FOUND = "query_id long, vec_id long, score long"


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros."""
    lists = lists.combine_chunks()
    values, ends = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ends), width))
    out[np.arange(width) < ends[:, None]] = values
    return out


def top_scores(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k highest scores over ``rows`` but the one of its own id:
    positions of queries, positions of rows and scores. Ties go to smaller ids."""
    most = int(np.abs(rows).max(initial=0)) * int(np.abs(queries).max(initial=0)) * rows.shape[1]
    number = np.int64 if most < 2**48 else object  # float64 is exact up to 2**53
    if number is object:
        rows, queries = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
                         for m in (rows, queries))
    size = len(ids)
    rank = np.empty(size, np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(size)[::-1]  # higher for smaller ids

    # Similar rows share blocks, which keeps the maxima low.
    alike = rows @ rows[:: max(1, size // PIVOTS)].T
    order = np.lexsort((rank, alike.argmax(1) if len(alike) else rank))
    starts = np.arange(0, size, BLOCK_ROWS)
    above = np.maximum.reduceat(rows[order], starts)
    below = np.minimum.reduceat(rows[order], starts)
    bounds = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    # A key holds a score and, below it, the rank that settles ties.
    none = -most * size - size
    best = np.full((len(queries), k), none, number)
    own = dict(zip(ids.tolist(), range(size), strict=True))
    own = np.array([own.get(i, -1) for i in query_ids.tolist()])
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        blocks = visits[active, turn]
        going = bounds[active, blocks] * size + size > best[active].min(axis=1)
        active, blocks = active[going], blocks[going]
        if not len(active):
            break
        by_block = np.argsort(blocks, kind="stable")
        for some in np.split(by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1):
            members = order[starts[blocks[some[0]]]:][:BLOCK_ROWS]
            who = active[some]
            keys = (queries[who] @ rows[members].T).astype(number) * size + rank[members]
            keys[members == own[who, None]] = none
            both = np.concatenate([best[who], keys], axis=1)
            both.partition(both.shape[1] - k, axis=1)
            best[who] = both[:, -k:]
    query, column = np.nonzero(best > none)
    keys = best[query, column]
    at = np.empty(size, np.int64)
    at[rank] = np.arange(size)
    return query, at[(keys % size).astype(np.int64)], keys // size


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products for each row of
    ``queries`` (both vec_id and a list of longs, ids being unique): query_id, rank
    from 1, vec_id and score. Ties go to the smaller vec_id, a row is no result of its
    own id, and shorter lists count as filled up with zeros.

    Both sides are dealt into cells of bounded size, and each pair of cells is one
    group; only k rows for each query leave it.
    """
    rows, asked = vectors.toDF("vec_id", "vector"), queries.toDF("vec_id", "vector")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    cells, groups = n // CELL_ROWS + 1, asked.count() // CELL_ROWS + 1
    width = max(width or 0, 1)

    def cell(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = (side["vec_id"].to_numpy() for side in (left, right))
        found = ([], [], [])
        if len(ids) and len(query_ids):
            query, row, score = top_scores(ids, _matrix(left["vector"], width), query_ids,
                                           _matrix(right["vector"], width), k)
            found = query_ids[query], ids[row], score
        return pa.table([pa.array(column, pa.int64()) for column in found],
                        ["query_id", "vec_id", "score"])

    left = rows.select("*", cell(cells).alias("cell"), every(groups).alias("group"))
    right = asked.select("*", every(cells).alias("cell"), cell(groups).alias("group"))
    found = (left.groupBy("cell", "group").cogroup(right.groupBy("cell", "group"))
             .applyInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(64 x) of each component; vectors that are null or hold nulls,
    infinities or NaN are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where("vec_id is not null and embedding is not null").where(usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector whose id is divisible by 20, its 20 nearest by inner product
    among all others: query_id, rank, vec_id and score."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
