"""Token sequences of fixed length, filled with whole documents as tightly as possible.

Documents of one length are interchangeable, so the packing is planned on the histogram of lengths: at most one entry per
possible length, however many documents there are. The plan says which ranks within a length go to which sequences; every
document then finds its place by its rank.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.textscan import text_slices

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control strings of the vocabularies; inside a text, too, each is one id.
CONTROL = {"<|endoftext|>": 50256}
_RANKED_TOGETHER = 500_000
_SLOT = ["length", "first_rank", "number", "first_sequence", "offset"]


def tokenize(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every text, in pieces of at most ``length``.

    ``vocabulary`` is the path of a byte-level vocabulary as ranks (``base64 rank`` lines), readable where Spark's driver runs.
    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Every document ends with ``end_id``; a null or empty text is that
    id alone. Longer documents are cut from the back, so only the first piece may be shorter than ``length``.
    """
    with open(vocabulary, "rb") as lines:
        shipped = docs.sparkSession.sparkContext.broadcast(lines.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shipped.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=CONTROL)
        for batch in batches:
            names = batch.column(0)
            for rows, data, bounds in text_slices(batch.column(1)):
                out = []
                for i, row in enumerate(rows):
                    text = data[bounds[i]:bounds[i + 1]].tobytes().decode()
                    ids = np.append(np.array(encoding.encode(text, allowed_special="all"), dtype="<u4"), np.uint32(end_id)).astype("<u4")
                    first = (len(ids) - 1) % length + 1
                    cuts = [0, *range(first, len(ids) + 1, length)]
                    name = names[row].as_py()
                    out += [(name, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length at once.

    Returns slots ``(length, first_rank, number, first_sequence, offset)``: the pieces of that length from that rank on go to
    consecutive sequences, each at that offset.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    open_rooms: list[int] = []
    sequences: dict[int, list[tuple[int, int]]] = {}
    made = 0

    def leave(room: int, first: int, number: int) -> None:
        if room not in sequences:
            sequences[room] = []
            insort(open_rooms, room)
        sequences[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                number = max(1, left // (capacity // length))
                leave(capacity, made, number)
                made += number
                continue
            room = open_rooms[at]
            first, number = sequences[room].pop()
            taken = min(number, left)
            if taken < number:
                sequences[room].append((first + taken, number - taken))
            if not sequences[room]:
                del sequences[room], open_rooms[at]
            slots.append((length, rank, taken, first, capacity - room))
            if room > length:
                leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return slots


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold whole pieces without gaps and at most ``capacity``.

    Needs the column ``length`` (1 to ``capacity``); all others are kept. A length that very many pieces share is ranked in
    several parts, so no task sees them all.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_packing(histogram, capacity) or [(0, 0, 0, 0, 0)]
    # An Arrow table reaches the executors without Python workers of its own, which a list of rows would start there.
    slots = pieces.sparkSession.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in zip(*plan)], names=_SLOT))
    parts = 1 + sum(histogram.values()) // _RANKED_TOGETHER
    columns = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy(*columns)
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1).join(starts, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    place = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), "length").where(place.between(0, F.col("number") - 1)).select(
        *(F.col(c) for c in pieces.columns), (F.col("first_sequence") + place).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in the packed sequences."""
    pieces = tokenize(docs, vocabulary, length).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stage(pieces, "pieces"), length)
