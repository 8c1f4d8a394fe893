"""Documents whose word n-grams largely agree.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a bound. The join is a product of
the sparse document-by-n-gram matrix with its transpose, of which only entries that can reach the bound are worked out:

* Documents with equal sets are one row of the matrix.
* A pair that reaches the bound shares an n-gram among the first few of each set, in any order common to all documents.
  How many follows from the set's size alone. Only that part of the matrix is dealt out by n-gram. The order puts frequent
  n-grams last, so passages that many documents share hardly ever meet there.
* Pairs whose sizes or positions rule the bound out are dropped, then those whose parity bits differ in more places than
  the bound lets two sets differ. Overlap counts of the pairs left are exact.
* A group of copies isn't expanded into all its pairs. Each n-gram first links its documents to a few of them, in turns, until few
  pairs of different groups are left to compare or a turn doesn't halve them. All of those are compared at last, which finds every link that
  joins two groups. There a pair only needs to meet at the first n-gram it shares, which must leave enough of both sets behind it. So
  documents made from one template, alike but below the bound, hardly ever meet at the template's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.staging import stage
from larder.llm.textscan import mix, shingle_sets
from larder.operators.joins import join_small

#: So many of the most frequent n-grams are put last, by frequency. The number changes the work, never the result.
FREQUENT = 1 << 18
_COUNTED_AT_ONCE = 1 << 21
#: Documents of an n-gram that all others with it are compared with in a turn.
_LEADERS = 16
#: Slots of the short parity bits.
_SHORT = 256
_PAIRS_A_ROW = 16
#: Documents of an n-gram that one task compares with others at a time, about.
_BLOCK = 4096


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def _signature(found: np.ndarray) -> int:
    return int(mix(np.array([found.sum() ^ np.uint64(len(found))], dtype=np.uint64)).view(np.int64)[0]) if len(found) else 0


def _parity(found: np.ndarray) -> np.ndarray:
    """For each of about as many slots as the set has n-grams, whether an odd number falls there, as bits of integers. Two
    sets differ in at least as many n-grams as these bits differ. The same for few slots stands before it."""
    slots = max(_SHORT, 1 << int(len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(slots - 1)).view(np.int64), minlength=slots)
    short = odd.reshape(-1, _SHORT).sum(axis=0)
    return np.packbits((np.concatenate((short, odd)) & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _sizes_and_frequent(size: int):
    """Per document its id, set size, signature and parity bits; besides, n-grams that recur within a task, and how often."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("sig", pa.int64()), ("parity", pa.list_(pa.int64())),
                        ("gram", pa.int64()), ("seen", pa.int64())])

    def recurring(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, seen = np.unique(np.concatenate(sets), return_counts=True)
        grams, seen = grams[seen > 1].view(np.int64), seen[seen > 1]
        none = pa.nulls(len(grams), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(grams), pa.list_(pa.int64())), pa.array(grams), pa.array(seen)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            n, sig, parity = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64), []
            for row, found in shingle_sets(batch.column(1), size):
                n[row], sig[row] = len(found), _signature(found)
                parity.append(_parity(found))
                sets.append(found)
                held += len(found)
                if held > _COUNTED_AT_ONCE:
                    yield recurring(sets)
                    sets, held = [], 0
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(sig), _lists(parity), none, none], schema=schema)
        if sets:
            yield recurring(sets)

    return run


def _leading_grams(size: int, percent: int, frequent):
    """The first n-grams of each set: if two sets reach the bound, they share one of these."""
    schema = pa.schema([("gram", pa.int64()), ("sig", pa.int64()), ("n", pa.int32()), ("place", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for _, found in shingle_sets(batch.column(0), size):
                if not len(found) or (sig := _signature(found)) in seen:
                    continue
                if len(seen) < 1_000_000:  # copies within a task are left out early; all others meet later
                    seen.add(sig)
                first = len(found) - -(-percent * len(found) // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    hits = np.flatnonzero(known[at] == found)
                    if len(hits):
                        often = np.zeros(len(found), dtype=np.int64)
                        often[hits] = counts[at[hits]]
                        found = found[np.argsort(often, kind="stable")]
                parts.append((found[:first], sig, len(found)))
            if parts:
                each = np.array([len(p[0]) for p in parts])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                    pa.array(np.repeat(np.array([p[1] for p in parts], dtype=np.int64), each)),
                    pa.array(np.repeat(np.array([p[2] for p in parts], dtype=np.int32), each)),
                    pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in each]))], schema=schema)

    return run


def _whole_sets(size: int):
    schema = pa.schema([("sig", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for _, found in shingle_sets(batch.column(0), size)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array([_signature(s) for s in sets], dtype=np.int64)),
                                              _lists([s.view(np.int64) for s in sets])], schema=schema)

    return run


def _possible(percent: int) -> F.Column:
    """Whether sizes ``n``, ``m`` and the places of a shared n-gram leave room for the bound. The shared n-gram may be any
    that the two have among their first ones, so what stands before it counts as shared as well."""
    room = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at")) + F.least("place", "at")
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (
        (100 + percent) * room >= percent * (F.col("n") + F.col("m")))


def _early(percent: int) -> F.Column:
    """Whether a set holds an n-gram so early that it can be the first one shared with a set of no smaller size."""
    return (100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")


def _pairs_at_first_shared(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet at an n-gram which may be the first one they share, if they reach the bound.

    The smaller set must hold the n-gram so early that even a partner of its own size could reach the bound; all other rows
    only look for smaller sets. Long lists are compared in blocks, so no task gets all pairs of an n-gram.
    """
    smaller = grouped.where(_early(percent))
    blocks = smaller.groupBy("gram").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    smaller = smaller.join(blocks, "gram").withColumn("block", F.pmod(F.xxhash64("sig"), "blocks").cast("int"))
    larger = grouped.join(blocks, "gram").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    renamed = {"sig": "other", "n": "m", "place": "at", "component": "beside"}
    other = smaller.drop("blocks").withColumnsRenamed(renamed | {c: f"q{c}" for c in grouped.columns if c not in renamed and c != "gram"})
    behind = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    return larger.join(other, ["gram", "block"]).where("component <> beside and (m < n or m = n and other < sig)").where(
        (100 * F.col("m") >= percent * F.col("n")) & ((100 + percent) * behind >= percent * (F.col("n") + F.col("m"))))


def _may_agree(percent: int) -> F.Column:
    """Whether parity bits ``x`` and ``y`` of sets of sizes ``n`` and ``m`` differ in no more places than two sets at the bound can."""
    def folded(bits: str, other: str) -> F.Column:
        half = (F.size(bits) / 2).cast("int")
        halves = F.zip_with(F.slice(bits, 1, F.greatest(half, F.lit(1))), F.slice(bits, half + 1, F.greatest(half, F.lit(1))),
                            lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(other), halves).otherwise(F.col(bits))

    apart = F.aggregate(F.zip_with(folded("x", "y"), folded("y", "x"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, k: s + k)
    return (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("m"))


def _parities(sizes: DataFrame, sigs: DataFrame) -> DataFrame:
    """``sig`` and parity ``bits`` of the sets named in ``sigs``."""
    return sizes.join(sigs, "sig", "left_semi").groupBy("sig").agg(F.first("parity").alias("parity"), F.first("n").alias("size")).withColumn(
        "bits", F.slice("parity", _SHORT // 64 + 1, F.size("parity")))


def _alike(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose parity bits leave room for the bound."""
    bits = _parities(sizes, _members(pairs))
    both = pairs.join(bits.select(F.col("sig").alias("a"), F.col("bits").alias("x"), F.col("size").alias("n")), "a").join(
        bits.select(F.col("sig").alias("b"), F.col("bits").alias("y"), F.col("size").alias("m")), "b")
    return both.where(_may_agree(percent)).select("a", "b")


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("sig")).unionByName(pairs.select(F.col("b").alias("sig"))).distinct()


def _links(pairs: DataFrame, docs: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (signatures a < b) that reach the bound, by whole sets."""
    wanted = _members(pairs)
    holders = stage(sizes.join(wanted, "sig").groupBy("sig").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "holders")
    texts = join_small(docs, holders, "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(_whole_sets(size), "sig long, grams array<long>").join(wanted, "sig", "left_semi")
    sets = stage(sets.dropDuplicates(["sig"]), "sets")
    both = pairs.join(sets.select(F.col("sig").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("sig").alias("b"), F.col("grams").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _with_leaders(grouped: DataFrame, turn: int) -> DataFrame:
    """Pairs of each document with a few leaders of its n-grams' lists that are in other groups. Every turn has other leaders."""
    leaders = grouped.groupBy("gram").agg(*(
        F.min(F.struct(F.xxhash64("sig", F.lit(turn * _LEADERS + k)).alias("by"), "sig", "n", "place", "component")).alias(f"l{k}") for k in range(_LEADERS)))
    each = F.array_distinct(F.array(*(F.struct(*(F.col(f"l{k}.{c}").alias(c) for c in ("sig", "n", "place", "component"))) for k in range(_LEADERS))))
    near = grouped.join(leaders, "gram").select("sig", "n", "place", "component", F.explode(each).alias("l"))
    return near.where("sig <> l.sig and component <> l.component").select(
        F.least("sig", "l.sig").alias("a"), F.greatest("sig", "l.sig").alias("b"), "n", "place", F.col("l.n").alias("m"), F.col("l.place").alias("at"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` % of their ``size``-word n-grams.

    Takes the columns ``doc_id`` and ``text``; others are ignored. Returns a row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (the set's size) and ``component_id``, the smallest ``doc_id`` that links lead to. Words are lower-cased
    (A to Z) and separated by white space. A text with fewer words is one n-gram; null and empty texts have none and
    link with nothing. Rows without an id link with nothing and have a null ``component_id``. Repeated ids are one
    document with several texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stage(docs.mapInArrow(_sizes_and_frequent(size), "doc_id long, n long, sig long, parity array<long>, gram long, seen long"), "sizes")
    sizes = found.where("doc_id is not null and n > 0")
    rows = found.where("gram is null").select("doc_id", "n", "sig")

    often = found.where("gram is not null").groupBy("gram").agg(F.sum("seen").alias("seen")).where("seen >= 8")
    top = often.orderBy(F.desc("seen"), "gram").limit(FREQUENT).toArrow()
    grams, counts = top["gram"].to_numpy().astype(np.int64).view(np.uint64), top["seen"].to_numpy().astype(np.int64)
    order = np.argsort(grams)
    frequent = docs.sparkSession.sparkContext.broadcast((grams[order], counts[order]))

    leading = stage(docs.where("doc_id is not null").select("text").mapInArrow(
        _leading_grams(size, percent, frequent), "gram long, sig long, n int, place int"), "grams")
    shared = leading.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    shared = stage(leading.join(shared, "gram").distinct(), "shared")

    def apart(grouped: DataFrame) -> tuple[DataFrame, int, int]:
        """The rows of ``grouped`` that still have to be compared with other groups, the number of such pairs, and that of the rows."""
        sums = grouped.groupBy("gram", "component").agg(F.count("*").alias("k"), F.count_if(_early(percent)).alias("e")).groupBy("gram").agg(
            F.sum("k").alias("rows"), (F.sum("k") * F.sum("e") - F.sum(F.col("k") * F.col("e"))).alias("pairs")).where("pairs > 0")
        left = stage(grouped.join(sums, "gram"), "apart")
        each = left.groupBy("gram").agg(F.first("pairs").alias("pairs"), F.first("rows").alias("rows"))
        pairs, rows = each.agg(F.coalesce(F.sum("pairs"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
        return left.drop("pairs", "rows"), pairs, rows

    grouped, groups, tried, links = shared.withColumn("component", F.col("sig")), None, None, None
    left = shared.groupBy("gram").agg((F.count("*") * F.count_if(_early(percent))).alias("pairs")).agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    for turn in count():
        pairs = _with_leaders(grouped, turn).where(_possible(percent)).select("a", "b").distinct()
        pairs = stage(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        alike = stage(_alike(pairs, sizes, percent), "alike")
        found = stage(_links(alike, docs, sizes, size, percent), "near")
        tried, links = (pairs, found) if tried is None else (tried.unionByName(pairs), links.unionByName(found))
        groups = stage(connected_components(links), "groups")
        grouped = grouped.drop("component").join(groups.withColumnRenamed("node", "sig"), "sig", "left").withColumn("component", F.coalesce("component", "sig"))
        before = left
        grouped, left, held = apart(grouped)
        if left <= _PAIRS_A_ROW * held or 2 * left > before:
            break

    short = [f"p{k}" for k in range(_SHORT // 64)]
    bits = _parities(sizes, grouped.select("sig").distinct()).select("sig", *(F.col("parity")[k].alias(p) for k, p in enumerate(short)))
    grouped = stage(grouped.join(bits, "sig"), "apart")
    differ = reduce(add, (F.bit_count(F.col(p).bitwiseXOR(F.col(f"q{p}"))) for p in short))
    rest = _pairs_at_first_shared(grouped, percent).where((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m")))
    rest = stage(rest.select(F.least("sig", "other").alias("a"), F.greatest("sig", "other").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    more = stage(_links(stage(_alike(rest, sizes, percent), "alike"), docs, sizes, size, percent), "near")
    if not more.isEmpty():
        groups = stage(connected_components(links.unionByName(more)), "groups")

    named = rows.join(groups.withColumnRenamed("node", "sig"), "sig", "left").withColumn("component", F.coalesce("component", "sig"))
    named = named.withColumn("linked", F.col("doc_id").isNotNull() & (F.col("n") > 0))
    first = named.where("linked").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = named.where("not linked").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return named.where("linked").join(first, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)
