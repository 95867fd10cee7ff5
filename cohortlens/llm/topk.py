"""Exact top-k search by inner product.

Vectors are dealt to shards of bounded size, queries to blocks of bounded size. In
each pair of shard and block a ball tree is searched by branch and bound for all
queries of the block together: nodes of higher inner-product bound come first, and
a query leaves a node whose bound is below its current k-th score. The k-th scores
found in the first shard are shared with all others, which start from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import column
from cohortlens.session import checkpoint_root, ship_package

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
LEAF_ROWS = 512

NOTHING = np.iinfo(np.int64).min


@dataclass
class Ball:
    """The rows start:stop of a tree's points, all within radius of the centre."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None = None


def ball_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, Ball]:
    """An order of the points and the root ball over them in that order."""
    order = np.arange(len(points))

    def build(start: int, stop: int) -> Ball:
        own = points[order[start:stop]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        ball = Ball(start, stop, centre, float(away.max()))
        if stop - start > leaf_rows and ball.radius:
            first = own[away.argmax()]
            other = own[((own - first) ** 2).sum(axis=1).argmax()]
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own @ (other - first), middle)]
            ball.halves = build(start, start + middle), build(start + middle, stop)
        return ball

    return order, build(0, len(points))


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
    """(query position, id, score) of the k best points of each query that reach its floor.

    All vectors hold whole numbers. Ties go to the smaller id; a query skips its own id.
    """
    by_id = np.argsort(ids)
    ids, points = ids[by_id], points[by_id]
    n = len(ids)
    limit = float(np.abs(points).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, points.shape[1])
    if limit * (n + 1) >= 2**62:
        raise OverflowError("inner products of these vectors exceed 64 bits")
    exact = np.float64 if limit < 2**53 else np.int64
    points, queries = points.astype(exact), queries.astype(exact)
    order, root = ball_tree(points.astype(np.float64))
    stored, own = points[order], np.searchsorted(ids, query_ids)
    own = np.where((own < n) & (ids[np.minimum(own, n - 1)] == query_ids), own, -1)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    # One number orders a hit: its score, then the smaller id.
    best = np.full((len(queries), k), NOTHING)
    kth = floors.astype(np.float64)

    def bound(ball: Ball, active: np.ndarray) -> np.ndarray:
        reach = queries[active] @ ball.centre + lengths[active] * ball.radius
        return reach + 1e-9 * np.abs(reach) + 1e-6

    def visit(ball: Ball, active: np.ndarray, reach: np.ndarray) -> None:
        active = active[reach >= kth[active]]
        if not len(active):
            return
        if ball.halves:
            reaches = [bound(half, active) for half in ball.halves]
            first = int(reaches[1].mean() > reaches[0].mean())
            visit(ball.halves[first], active, reaches[first])
            visit(ball.halves[1 - first], active, reaches[1 - first])
            return
        rows = order[ball.start : ball.stop]
        hits = (queries[active] @ stored[ball.start : ball.stop].T).astype(np.int64) * n + (n - 1 - rows)
        hits[own[active][:, None] == rows] = NOTHING
        merged = np.concatenate([best[active], hits], axis=1)
        merged = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        best[active] = merged
        worst = merged[:, 0]
        kth[active] = np.maximum(kth[active], np.where(worst == NOTHING, -np.inf, worst // n))

    for start in range(0, len(queries), 1024):  # bounds the score matrix of a leaf
        active = np.arange(start, min(start + 1024, len(queries)))
        visit(root, active, bound(root, active))
    query, place = np.nonzero(best != NOTHING)
    found = best[query, place]
    score = found // n
    reached = score >= floors[query]
    return query[reached], ids[n - 1 - found % n][reached], score[reached]


def top_k(vectors: DataFrame, is_query, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product for each query row.

    Each component x counts as floor(scale * x). ``is_query`` is a condition on the id
    (as column ``vec_id``); a query never finds itself. Ties go to the smaller id.
    Vectors that are null or hold null, NaN or infinite components, and rows with a
    null id, take no part. Missing components of a shorter vector count as 0. Of rows
    that repeat an id, the smallest vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    values = F.transform(column(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (
        vectors.select(column(vector_id).alias("vec_id"), F.when(finite, values).alias("values"))
        .where("vec_id is not null and values is not null")
        .groupBy("vec_id")
        .agg(F.min(F.transform("values", lambda x: F.floor(x * scale))).alias("values"))
        .checkpoint()
    )
    # New names for the same columns keep the two sides of a cogroup apart.
    queries = clean.where(is_query).select(*(F.col(name).alias(name) for name in clean.columns))
    shards = max(1, -(-clean.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int"))

    def matrix(values: pa.ChunkedArray) -> np.ndarray:
        lists = values.combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
        out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        return out

    def task(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not points.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        a, b = matrix(points["values"]), matrix(queries["values"])
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
        query_ids = queries["vec_id"].to_numpy()
        query, ids, scores = search(points["vec_id"].to_numpy(), a, query_ids, b, queries["floor"].to_numpy(), k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    def hits(points: DataFrame, queries: DataFrame, first: int, last: int) -> DataFrame:
        left = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = queries.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(task, "query_id long, vec_id long, score long")

    found = hits(dealt.where("shard = 0"), asked.withColumn("floor", F.lit(float("-inf"))), 0, 0)
    if shards > 1:
        found = found.checkpoint()
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("kth"))
        informed = asked.join(kth, "vec_id", "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf")))).drop("kth")
        found = found.unionByName(hits(dealt.where("shard > 0"), informed, 1, shards - 1))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
