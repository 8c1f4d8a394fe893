"""Near copies among embeddings, found exactly.

Vectors are scaled to length 1, where a cosine bound is a distance bound. A few pivots divide them into cells. A vector within
that distance of the plane between its cell and another is also sent there, so by the triangle inequality every close pair meets
in the cell of either vector, and cells are joined on their own. Equal vectors are compared once, with their number. Inside a cell,
blocks of vectors are multiplied; a block of close vectors returns its connected parts, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.staging import stage
from larder.llm.vectors import BLOCK, packed, unpack, usable


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)  # very small or large components must not under- or overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, cosine: float):
    """Each vector with its own cell and those whose border is near."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _unit(batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1))
            squares = 2 - 2 * vectors @ pivots.T
            own = squares.argmin(axis=1)
            over = squares - squares[np.arange(len(own)), own][:, None]
            row, cell = np.nonzero(over <= 2 * reach * apart[own] + 1e-9)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell.astype(np.int32)), pa.array(cell == own[row])],
                                             names=[*batch.schema.names, "cell", "home"])

    return run


def _multiplied(cosine: float):
    """For two blocks: how many vectors each one of the first is close to, and the connected parts of what is close."""
    schema = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ours, x = unpack(batch.column(0)[k], "vector")
                theirs, y = unpack(batch.column(1)[k], "vector")
                x, y = _unit(x), _unit(y)
                a, b = ours.field("node").to_numpy(), theirs.field("node").to_numpy()
                times = theirs.field("times").to_numpy()
                for at in range(0, len(x), 512):
                    node = a[at:at + 512]
                    close = (x[at:at + 512] @ y.T >= cosine) & (node[:, None] != b)
                    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                    if not len(rows):
                        continue
                    close, node = close[np.ix_(rows, columns)], node[rows]
                    n, most = close @ times[columns], np.iinfo(np.int64).max
                    there, before = b[columns], None
                    while before is None or (there != before).any():
                        before = there
                        here = np.minimum(node, np.where(close, there, most).min(axis=1))
                        there = np.minimum(there, np.where(close, here[:, None], most).min(axis=0))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([node, b[columns]])), pa.array(np.concatenate([n, np.zeros(len(columns), np.int64)])),
                        pa.array(np.concatenate([here, there]))], schema=schema)

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine`` (above 0), in double precision.

    Takes ``vec_id`` and ``embedding`` and returns a row per row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest ``vec_id`` that links lead to. Vectors that are null, zero or hold null or non-finite components, and rows
    without an id, link with nothing. All usable vectors must have the same length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    linkable = usable("vector") & F.col("vec_id").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(linkable, F.xxhash64("vector")))
    distinct = stage(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("times")), "vectors")
    number = distinct.count()
    if not number:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    chosen = distinct.orderBy(F.xxhash64("node")).limit(math.ceil(math.sqrt(number) / 16)).select("vector").toArrow()["vector"].to_pylist()
    pivots = _unit(np.array(chosen, dtype=np.float64))  # the square root of the rows / 16
    kind = distinct.schema["vector"].dataType.simpleString()
    placed = stage(distinct.select("node", "vector", "times").mapInArrow(
        _cells(pivots, cosine), f"node long, vector {kind}, times long, cell int, home boolean"), "cells")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    filled = placed.groupBy("cell").agg(F.count("*").alias("rows")).select("cell", blocks.alias("blocks"))
    dealt = placed.join(F.broadcast(filled), "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    theirs = packed(dealt, ["cell", "block"], ["node", "times", "vector"], "theirs")
    ours = packed(dealt.where("home"), ["cell", "block", "blocks"], ["node", "times", "vector"], "ours").select(
        "cell", "ours", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = stage(ours.join(theirs, ["cell", "block"]).select("ours", "theirs").mapInArrow(
        _multiplied(cosine), "node long, n long, root long"), "close")

    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = rows.select("vec_id", "node").join(distinct.select("node", "times"), "node", "left").join(links, "node", "left").join(
        groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stage(named.select("vec_id", "component", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("times") - 1, F.lit(0))).alias("n_links")), "named")
    first = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(first, "component", "left").select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
