"""Lines that repeat across a corpus, also where one word differs.

Lines are within one edit of each other when a word was replaced, inserted or left out. Every line stands for its
deletion neighbourhood: itself and all variants with one word left out, as hashed keys. Lines with a common variant meet under
its key, where the earliest is a minimum per key, so a line with millions of variations never forms pairs. Pairs found that way
are checked word by word before a line goes.

Most lines have no relative at all. Two lines one edit apart share their first or their last half, so only lines that do so
with another line have their neighbourhood written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.textscan import mix, scan
from larder.operators.joins import join_small

_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 2**64)
_FEW = 200_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Lines:
    """The lines with words in a few neighbouring texts: row, number within the text, and range of words."""

    rows: np.ndarray
    numbers: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    words: np.ndarray

    def __post_init__(self) -> None:
        self._back = _powers(_BACK, len(self.words) + 1)
        self._sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * _powers(_STEP, len(self.words)), out=self._sums[1:])

    def sums(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Word hashes of each range, added up by their place in the range."""
        return (self._sums[end] - self._sums[begin]) * self._back[begin]


def _lines(column: pa.Array) -> Iterator[Lines]:
    for part in scan(column):
        if not len(part.starts):
            continue
        breaks = np.flatnonzero(part.data == 10)
        text, line = np.repeat(np.arange(len(part.rows)), np.diff(part.first)), np.searchsorted(breaks, part.starts)
        begin = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (line[1:] != line[:-1]))))
        numbers = line[begin] - np.searchsorted(breaks, part.bounds)[text[begin]]
        yield Lines(text[begin] + part.rows.start, numbers, begin, np.append(begin[1:], len(text)), part.words())


def _halves(min_words: int):
    """Each line's hash and the keys of its halves, for lines as long and for lines one word longer. Lines of fewer than
    ``min_words`` words have no halves."""
    schema = pa.schema([("doc", pa.int64()), ("doc_key", pa.int64()), ("line", pa.int32()), ("hash", pa.int64()), ("halves", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _lines(batch.column(2)):
                long = found.end - found.begin >= min_words
                begin, end = found.begin[long], found.end[long]
                keys = []
                for longer in (0, 1):
                    n = end - begin + longer
                    salt = n.astype(np.uint64) * np.uint64(_BACK)
                    keys += [found.sums(begin, begin + n // 2) ^ salt, found.sums(end - n // 2, end) ^ ~salt]
                whole = mix(found.sums(found.begin, found.end)).view(np.int64)
                rows = pa.array(found.rows)
                ends = np.append(0, np.cumsum(long) * len(keys)).astype(np.int32)
                halves = pa.ListArray.from_arrays(pa.array(ends), pa.array(mix(np.stack(keys, axis=1)).view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows),
                                                  pa.array(found.numbers.astype(np.int32)), pa.array(whole), halves], schema=schema)

    return run


#: Kinds of keys: all lines under one are an edit apart; a line itself; a line with a word left out.
_REPLACED, _WHOLE, _SHORTENED = 0, 1, 2


def _neighbourhoods():
    """For the wanted lines of each text: a row per variant, and one with the line's words to check pairs by."""
    schema = pa.schema([("key", pa.int64()), ("kind", pa.int32()), ("doc", pa.int64()), ("doc_key", pa.int64()), ("line", pa.int32()),
                        ("hash", pa.int64()), ("words", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [set(lines) for lines in batch.column(3).to_pylist()]
            for found in _lines(batch.column(2)):
                for row, line, begin, end in zip(found.rows.tolist(), found.numbers.tolist(), found.begin, found.end):
                    if line not in wanted[row]:
                        continue
                    n, at = end - begin, np.arange(begin, end)
                    before, after = found.sums(np.full(n, begin), at), found.sums(at + 1, np.full(n, end))
                    left_out = before + after * _powers(_STEP, n)
                    place = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    whole = found.sums(at[:1], at[-1:] + 1)
                    keys = mix(np.concatenate((left_out + place, whole, left_out))).view(np.int64)
                    kinds = np.repeat(np.array([_REPLACED, _WHOLE, _SHORTENED], np.int32), (n, 1, n))
                    total, own = len(keys), mix(whole).view(np.int64)
                    ends = np.zeros(total + 1, np.int32)
                    ends[n + 1:] = n  # the words stand in the row of the line itself
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys), pa.array(kinds), pa.repeat(batch.column(0)[row], total), pa.repeat(batch.column(1)[row], total),
                        pa.array(np.full(total, line, np.int32)), pa.array(np.repeat(own, total)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(found.words[begin:end].view(np.int64)))], schema=schema)

    return run


def one_edit_apart(a: list, b: list) -> bool:
    """Whether ``b`` is ``a`` with at most one element replaced, inserted or left out."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    tail = 0
    while tail < min(len(a), len(b)) - same and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    return max(len(a), len(b)) - same - tail <= 1


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [one_edit_apart(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, pa.bool_()))], names=["hash"])


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``doc_key`` (hash of ``doc_id`` and ``text``) and ``lines`` (numbers from 0) of all lines that an earlier line repeats.

    Earlier means a smaller ``doc_id`` (null ids last), then a smaller line number. Lines of fewer than ``min_words`` words
    count as repeated only if all words agree, as a single word is too much of them; lines without words never do. White space and the case of A to Z don't matter.
    An earlier line counts even if it is a repeat itself, so of a chain of lines that change word by word only the first stays.
    """
    # A null id sorts last.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = stage(texts.mapInArrow(_halves(min_words), "doc long, doc_key long, line int, hash long, halves array<long>"), "lines")
    at = F.struct("doc", "doc_key", "line")
    distinct = stage(lines.groupBy("hash").agg(F.min(at).alias("at"), F.first("halves").alias("halves"), F.count("*").alias("times")), "distinct")

    halves = distinct.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    related = halves.join(shared, "half").select("hash").distinct()
    wanted = distinct.join(related, "hash").groupBy(F.col("at.doc_key").alias("doc_key")).agg(F.collect_list("at.line").alias("wanted"))
    holders = join_small(texts, stage(wanted, "related"), "doc_key", max_rows=_FEW).select("doc", "doc_key", "text", "wanted")
    variants = stage(holders.mapInArrow(
        _neighbourhoods(), "key long, kind int, doc long, doc_key long, line int, hash long, words array<long>"), "variants")

    own = F.struct("doc", "doc_key", "line", "hash")
    met = variants.groupBy("key").agg(
        F.count("*").alias("n"), *(F.min(F.when(F.col("kind") == k, own)).alias(f"k{k}") for k in (_REPLACED, _WHOLE, _SHORTENED))).where("n > 1")
    first = F.when(F.col("kind") == _REPLACED, F.col("k0")).when(F.col("kind") == _WHOLE, F.col("k2")).otherwise(F.col("k1"))
    pairs = variants.drop("words").join(met, "key").withColumn("first", first).where(F.col("first") < own).select(
        "hash", F.col("first.hash").alias("other")).where("hash <> other").distinct()
    words = variants.where(F.col("kind") == _WHOLE).select("hash", "words").dropDuplicates(["hash"])
    checked = pairs.join(words, "hash").join(words.select(F.col("hash").alias("other"), F.col("words").alias("others")), "other")
    near = stage(checked.select("hash", "words", "others").mapInArrow(_checked, "hash long").distinct(), "near")

    gone = distinct.join(near.withColumn("near", F.lit(True)), "hash", "left").where("times > 1 or near").select("hash", F.col("at").alias("first"), "near")
    return lines.drop("halves").join(gone, "hash").where(F.col("near").isNotNull() | (F.col("first") != at)).groupBy("doc_key").agg(
        F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` without the lines that an earlier line repeats (see :func:`repeated_lines`), and ``lines_dropped``.

    Needs ``doc_id`` and ``text``. No row goes, even if its text ends up empty; null texts stay null. Rows that agree in id and text
    lose the same lines, so a row repeated as a whole keeps its text. A column ``lines_dropped`` is replaced.
    """
    gone = stage(repeated_lines(docs, min_words), "gone").select(F.col("doc_key").alias("_key"), F.col("lines").alias("_gone"))
    found = join_small(docs.withColumn("_key", F.xxhash64("doc_id", "text")), gone, "_key", "left", max_rows=_FEW)
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return found.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "lines_dropped"),
                        F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_dropped"))
