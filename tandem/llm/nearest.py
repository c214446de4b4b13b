"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one
group of a Spark shuffle. In a group, vectors rounded to 8-bit integers are
multiplied as matrices. The rounding error of every vector is known, so each
product gives a distance and how far it can be off; only pairs that can still
be among the nearest are computed again from the original vectors. The short
lists of a query's blocks are merged by a heap.

Of equal vectors only those with the smallest ids can be in a result, so a
block compares each distinct vector once, whatever the number of its copies.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "query_id long, rank int, vec_id long, score double"
_PART = "query_id long, vec_id long, score double"
_CELLS = 1 << 21  # of a product that is held at once
_EXACT = 1024  # 8-bit products of so many dimensions add up exactly in 32-bit floats


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: finite throughout, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class _Rounded:
    """Vectors as 8-bit integers times a scale, with the length of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.ints = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.ints * self.scale[:, None]
        self.error = np.linalg.norm(vectors - near, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.near_length = np.linalg.norm(near, axis=1)

    def bounds(self, rows: slice, other: _Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of `rows` to all of `other`, and how far each can be off."""
        a, b = self.ints[rows].astype(np.float32), other.ints.astype(np.float32)
        dot = sum((a[:, i : i + _EXACT] @ b[:, i : i + _EXACT].T).astype(float) for i in range(0, a.shape[1], _EXACT))
        dot *= np.outer(self.scale[rows], other.scale)
        square = self.length[rows, None] ** 2 + other.length**2
        off = np.outer(self.length[rows], other.error) + np.outer(self.error[rows], other.near_length)
        return square - 2 * dot, 2 * off + 1e-9 * square


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest of a block of candidates for each query, as (query_id, vec_id, distance)."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    rows = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, first, group = np.unique(rows, return_index=True, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], np.arange(len(first) + 1))
    distinct = vectors[first]

    whole, parts, out = _Rounded(queries), _Rounded(distinct), []
    width = max(1, _CELLS // len(distinct))
    for low in range(0, len(queries), width):
        square, off = whole.bounds(slice(low, low + width), parts)
        # A query's own row is no candidate, so one more distinct vector may be needed.
        kth = np.partition(square + off, min(k, len(distinct) - 1), axis=1)[:, min(k, len(distinct) - 1)]
        for i, keep in enumerate(square - off <= kth[:, None]):
            places = np.flatnonzero(keep)
            exact = np.sqrt(((distinct[places] - queries[low + i]) ** 2).sum(axis=1))
            own = query_ids[low + i]
            near = (
                (score, int(v))
                for score, g in zip(exact.tolist(), places)
                for v in ids[by_group[starts[g] : min(starts[g] + k + 1, starts[g + 1])]]
                if v != own
            )
            out += [(int(own), v, score) for score, v in heapq.nsmallest(k, near)]
    return out


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """The k nearest vectors to each query by Euclidean distance.

    vectors: vec_id and embedding; other columns are ignored. is_query: which
    rows are queries; all rows but a query's own are its candidates. Returns
    query_id, rank (from 1), vec_id and score, the distance in double
    precision; ties go to the smaller vec_id. A query with fewer than k
    candidates gets them all. Rows without vec_id, and vectors that are null,
    zero, or hold a null or non-finite number, take no part; vectors of
    different lengths are never compared. Of rows that share a vec_id, the
    smallest vector counts. block_rows: candidates in a block; by default they
    are spread over the shuffle partitions, up to 65,536 in one.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    if block_rows is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        block_rows = min(65_536, max(512, vectors.count() // parts))
    n, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = -(-n // block_rows) or 1, -(-asked // block_rows) or 1
    block = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    dim = F.size("embedding").alias("dim")
    asking = rows.where(is_query).select("vec_id", "embedding", dim, block(query_blocks).alias("qb"), each(blocks).alias("cb"), F.lit(True).alias("asks"))
    asked_of = rows.select("vec_id", "embedding", dim, each(query_blocks).alias("qb"), block(blocks).alias("cb"), F.lit(False).alias("asks"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        asks = pair["asks"].to_numpy(bool)
        found = []
        if asks.any() and not asks.all():
            ids, data = pair["vec_id"].to_numpy(), np.stack(pair["embedding"].to_numpy()).astype(float)
            found = nearest_in_block(ids[asks], data[asks], ids[~asks], data[~asks], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": float})

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(lists["score"], lists["vec_id"]))
        return pd.DataFrame({"query_id": lists["query_id"].iloc[0], "rank": range(1, len(best) + 1), "vec_id": [v for _, v in best], "score": [s for s, _ in best]})

    lists = asking.unionByName(asked_of).groupBy("qb", "cb", "dim").applyInPandas(compare, _PART)
    return lists.groupBy("query_id").applyInPandas(merge, FOUND)
