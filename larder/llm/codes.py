"""Short codes for vectors: every part of a vector is replaced by the number of the nearest entry of that part's codebook.

Codebooks are fitted by ball k-means. Parts that share an entry form a ball around it. An entry more than twice a part's own distance away from
the ball's centre can't be nearer to that part, so balls only look at the entries within twice their radius, parts in the stable core of a
ball are left as they are, and the ring around it that a part lies in says how many neighbours it has to be compared with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.vectors import column_sums

_ROWS = 8192


class Balls:
    """The entries of one codebook with their neighbours, nearest first."""

    def __init__(self, entries: np.ndarray):
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
        others = ~np.eye(len(entries), dtype=bool)
        order = np.argsort(np.where(others, apart, -1), axis=1, kind="stable")[:, 1:]
        self.entries, self.neighbours, self.apart = entries, order, np.take_along_axis(apart, order, axis=1)
        self.by_first = np.argsort(entries[:, 0], kind="stable")

    def guess(self, parts: np.ndarray) -> np.ndarray:
        """An entry that resembles each part in its first number."""
        place = np.searchsorted(self.entries[self.by_first, 0], parts[:, 0])
        return self.by_first[np.minimum(place, len(self.entries) - 1)]

    def nearest(self, parts: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry nearest to each part and its squared distance, ties to the smaller number. ``ball`` is the entry each part has now."""
        best, entry = ((parts - self.entries[ball]) ** 2).sum(axis=1), ball.copy()
        radius = np.zeros(len(self.entries), dtype=np.int64)
        np.maximum.at(radius, ball, best)
        near = (self.apart <= 4 * radius[:, None]).sum(axis=1).max(initial=0)
        ring = (self.apart[ball, :near] <= 4 * best[:, None]).sum(axis=1)
        for place in range(near):
            at = np.flatnonzero(ring > place)
            other = self.neighbours[ball[at], place]
            distance = ((parts[at] - self.entries[other]) ** 2).sum(axis=1)
            closer = (distance < best[at]) | ((distance == best[at]) & (other < entry[at]))
            best[at[closer]], entry[at[closer]] = distance[closer], other[closer]
        return entry, best


def _encoded(codebooks: np.ndarray) -> Callable:
    """Codes and errors of all vectors, and in one more row of each partition, for every entry, the number of its parts and their sums."""
    parts, entries, width = codebooks.shape
    balls = [Balls(book) for book in codebooks]
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("code", pa.binary()), ("error", pa.int64()),
                        ("totals", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + width), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, parts, width)
                codes, errors = np.empty((len(rows), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
                before = rows.column("code")
                known = None if before.null_count else np.frombuffer(b"".join(before.to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                for p in range(parts):
                    mine = vectors[:, p]
                    entry, error = balls[p].nearest(mine, balls[p].guess(mine) if known is None else known[:, p])
                    codes[:, p], errors = entry, errors + error
                    np.add.at(totals[p], entry, np.concatenate([np.ones((len(mine), 1), dtype=np.int64), mine], axis=1))
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), rows.column("vector"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  pa.array(errors), pa.nulls(len(rows), pa.list_(pa.int64()))], schema=schema)
        yield pa.RecordBatch.from_pylist([{"totals": totals.ravel()}], schema=schema)

    return run


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code`` (a byte for each part) and ``error`` (squared distance to what the code stands for), and the codebooks by part,
    entry and place.

    Takes ``vec_id``, ``label`` and ``vector`` (whole numbers; squared distances must fit 62 bits) and returns the first two along. The codebooks
    start as the parts of the vectors with the smallest ids; at most 256 ``entries``, or as many as there are vectors. In every round each
    part goes to the nearest entry, then each entry becomes the mean of its parts, rounded down; an entry without parts stays. Vectors that
    are null, hold nulls, can't be cut into ``parts``, or differ in length from the first of the others take no part. Rows without an
    id come last. Equal rows count each.
    """
    whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = stage(vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                             F.col("vector").cast("array<long>").alias("vector"), F.lit(None).cast("binary").alias("code")), "vectors")
    starts = [row.vector for row in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()]
    if not starts:
        return rows.select("vec_id", "label", "code", F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), dtype=np.int64)
    length = len(starts[0])
    rows = rows.where(F.size("vector") == length)
    codebooks = np.array([v for v in starts if len(v) == length], dtype=np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        done = stage(rows.mapInArrow(_encoded(codebooks), "vec_id long, label long, vector array<long>, code binary, error long, totals array<long>"), "codes")
        rows = done.where("totals is null").drop("totals")
        if turn < rounds:
            totals = column_sums(done.where("totals is not null"), "totals").reshape(*codebooks.shape[:2], -1)
            used = totals[..., 0] > 0
            codebooks = codebooks.copy()
            codebooks[used] = totals[used][:, 1:] // totals[used][:, :1]
    return rows.select("vec_id", "label", "code", "error"), codebooks
