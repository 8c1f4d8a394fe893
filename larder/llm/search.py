"""Exact search for the largest inner products.

Candidates are dealt into shards, and each shard into balls of similar vectors. A ball's centre and radius bound every inner product inside it,
so balls that can't reach a query's current k-th score are skipped, and the most promising ones come first. Each query first meets one shard
alone; the k-th score found there goes along to all others.

Candidates and queries meet by shuffle, as single rows. A task holds one shard and one chunk of the queries, whose sizes are bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.vectors import BLOCK, usable

#: Components of all candidates in a shard and of all queries in a chunk, about.
_SHARD, _CHUNK = 1 << 23, 1 << 24
#: Fewer candidates are dealt into smaller shards, up to this many, so that all cores have work.
_SMALL_SHARDS = 64
_BALL, _QUERIES = 1024, 512
#: Single precision holds whole numbers up to twice this.
_SINGLE = 1 << 23
_WAITING = 1 << 13


def _balls(points: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Places of points close to each other: parts are halved along their longest extent until they are small."""
    if len(at) <= _BALL:
        return [at]
    own = points[at]
    far = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
    along = own @ (own[((own - far) ** 2).sum(axis=1).argmax()] - far)
    halves = np.array_split(np.argpartition(along, len(at) // 2), 2)
    return [ball for half in halves for ball in _balls(points, at[half])]


class Best:
    """The k best scores so far of a block of queries, ties to the smaller id. ``floor`` is what a k-th score must reach."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.own, self.floor, self.k = queries, own, floor.copy(), k
        self.found, self.waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0

    def visit(self, points: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Meet the points of a ball. ``bounds`` is what each query's scores there can't exceed."""
        active = np.flatnonzero(bounds >= self.floor)
        if not len(active):
            return
        scores = (self.queries if len(active) == len(self.queries) else self.queries[active]) @ points.T
        better = np.flatnonzero(scores.max(axis=1) >= self.floor[active])
        if not len(better):
            return
        active, scores = active[better], scores[better]
        scores[self.own[active][:, None] == ids] = -np.inf
        if len(ids) >= self.k:
            self.floor[active] = np.maximum(self.floor[active], np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, place = np.nonzero((scores >= self.floor[active][:, None]) & (scores > -np.inf))
        self.found.append((active[row], ids[place], scores[row, place].astype(np.float64)))
        self.waiting += len(row)
        if self.waiting > _WAITING:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the queries, ids and scores."""
        query, ids, scores = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, last = order[rank < self.k], query[rank < self.k], rank[rank < self.k] == self.k - 1
        self.found, self.waiting = [(query, ids[order], scores[order])], 0
        self.floor[query[last]] = np.maximum(self.floor[query[last]], scores[order][last])
        return self.found[0]


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors as the rows of matrices, in single precision if that holds every product of two rows and all sums on the way to it."""
    found = [c.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) for c in columns]
    if found[0].dtype == np.int16:
        single = [m.astype(np.float32) for m in found]
        if np.prod([np.linalg.norm(m, axis=1).max() for m in single]) < _SINGLE:
            return single
    return [m.astype(np.float64) for m in found]


def _searched(k: int):
    """For a shard and queries with their floors: the best candidates there."""
    def run(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(asked):
            points, queries = _matrices(candidates["vector"], asked["query"])
            ids, own, floor = candidates["vec_id"].to_numpy(), asked["query_id"].to_numpy(), asked["floor"].to_numpy()
            balls = _balls(points, np.arange(len(points)))
            centres = np.array([points[ball].mean(axis=0, dtype=np.float64) for ball in balls])
            radii = np.array([np.sqrt(((points[ball] - centre) ** 2).sum(axis=1).max()) for ball, centre in zip(balls, centres)])
            members = [(points[ball], ids[ball]) for ball in balls]
            for at in range(0, len(queries), _QUERIES):
                block = queries[at:at + _QUERIES]
                wide = block.astype(np.float64)
                bounds = wide @ centres.T + np.linalg.norm(wide, axis=1)[:, None] * (radii * (1 + 1e-9) + 1e-6)
                bounds += 1e-9 * np.abs(bounds)
                best = Best(block, own[at:at + _QUERIES], floor[at:at + _QUERIES], k)
                for ball in np.argsort(-bounds.mean(axis=0)):
                    best.visit(*members[ball], bounds[:, ball])
                query, near, scores = best.best()
                found.append((best.own[query], near, scores))
        return pa.table([*map(np.concatenate, zip(*found))], names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product (all, if fewer).

    Takes ``vec_id`` and ``vector`` (numbers whose products and their sums double precision holds exactly). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. Rows without an id, and vectors that are null, empty or hold null or non-finite
    components, take no part. Rows that share a query's id aren't compared with it; a repeated query is answered once.
    """
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & usable("vector"))
    wide = F.col("vector").cast("array<double>")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "_query", wide.alias("wide"), wide.try_cast("array<short>").alias("short"))
    fits = F.coalesce(F.col("short").cast("array<double>") == F.col("wide"), F.lit(False))
    rows = stage(rows.select("vec_id", "_query", F.when(fits, F.col("short")).alias("short"), F.when(~fits, F.col("wide")).alias("wide")), "vectors")
    total, asked, width, short = rows.agg(F.count("*"), F.count_if("_query"), F.max(F.coalesce(F.array_size("short"), F.array_size("wide"))),
                                          F.every(F.col("wide").isNull())).first()
    rows = rows.withColumn("vector", F.col("short") if short else F.coalesce("wide", F.col("short").cast("array<double>")))
    shards = max(1, -(-total * (width or 1) // _SHARD), min(_SMALL_SHARDS, -(-total // BLOCK)))
    chunks = -(-asked * (width or 1) // _CHUNK) or 1

    def dealt(seed: int, parts: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    points = rows.select("vec_id", "vector", dealt(1, shards).alias("shard"))
    queries = rows.where("_query").dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), dealt(2, chunks).alias("chunk"), dealt(3, shards).alias("home"))

    def search(points: DataFrame, questions: DataFrame, *keys: str) -> DataFrame:
        return points.groupBy(*keys).cogroup(questions.groupBy(*keys)).applyInArrow(_searched(k), "query_id long, vec_id long, score double")

    first = stage(search(points, queries.select("query_id", "query", F.lit(float("-inf")).alias("floor"), F.col("home").alias("shard")), "shard"), "first")
    floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floor = F.when(F.col("n") == k, F.col("least")).otherwise(float("-inf"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    rest = search(points.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))),
                  queries.join(floors, "query_id", "left").select("query_id", "query", floor.alias("floor"), "chunk", F.explode(others).alias("shard")),
                  "shard", "chunk")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return stage(best.select("query_id", "rank", "vec_id", "score"), "best")
