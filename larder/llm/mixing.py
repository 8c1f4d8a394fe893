"""A training mix that takes a set share of words from each source.

A document may belong to several sources. Documents are added up by the set of sources they belong to; a min-cost flow on
that small table decides how many words each set gives to each source, where every further repetition of a document costs
more than the one before. Within a set, documents are taken in a seeded order until its share is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import stage

_SET = pa.schema([("_set", pa.string()), ("whole", pa.int64()), ("rest", pa.int64()), ("parts", pa.int64()), ("_sources", pa.list_(
    pa.struct([("source", pa.string()), ("size", pa.int64()), ("target", pa.float64())])))])


def source_targets(sizes: dict, weights: dict, share: float, repeats: int) -> dict:
    """Words wanted of each source: ``share`` of all words dealt by weight, none above ``repeats`` times its size; what goes
    over is dealt again among the others."""
    targets, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_ -= full
    return targets


def route(capacity: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words that each set of sources gives in all, so that the targets are met with the least repetition.

    Successive cheapest paths: each round finds, from all sets at once, the cheapest way to a source that still wants words,
    moving words between sources where that saves a repetition.
    """
    given = dict.fromkeys(capacity, 0)
    flow = {(p, s): 0 for p in capacity for s in p}
    wanted = {s: round(t) for s, t in targets.items()}
    while True:
        cost: dict = {p: given[p] // capacity[p] for p in capacity if given[p] < repeats * capacity[p]}
        came: dict = {}
        changed = dict.fromkeys(cost)  # dicts keep their order, so ties fall the same way in every run
        while changed:
            following: dict = {}
            for node in changed:
                steps = ([(("to", s), node) for s in node] if node in capacity else
                         [(p, node) for p in capacity if flow.get((p, node[1]), 0) > 0])
                for step, source in steps:
                    if cost[node] < cost.get(step, math.inf):
                        cost[step], came[step] = cost[node], source
                        following[step] = None
            changed = following
        ends = [(cost["to", s], str(s), s) for s in wanted if wanted[s] > 0 and ("to", s) in cost]
        if not ends:
            return given
        end = min(ends, key=lambda e: e[:2])[2]
        path = [("to", end)]
        while path[-1] in came:
            path.append(came[path[-1]])
        first = path[-1]
        amount = min(wanted[end], capacity[first] - given[first] % capacity[first],
                     *(flow[a, b[1]] for a, b in zip(path, path[1:]) if a in capacity))
        for a, b in zip(path, path[1:]):
            if a in capacity:
                flow[a, b[1]] -= amount
            else:
                flow[b, a[1]] += amount
        given[first] += amount
        wanted[end] -= amount


def _key(sources: Column) -> Column:
    """The set of sources as text; a null source differs from every named one."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~"))))), "\0")


def _fill(seed_order: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows, room, taken = rows.sort_values(seed_order), int(rows["room"].iloc[0]), []
        for words in rows["words"]:
            taken.append(words <= room)
            room -= words if taken[-1] else 0
        return rows.loc[taken, ["set", "row"]]

    return run


def mix_sources(docs: DataFrame, sources: Column, words: Column, weigh: Callable[[Sequence], dict], share: float = 1.5,
                repeats: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each document (0 to ``repeats``), and ``targets``, the words wanted of
    each source by name (``""`` and null are sources of their own; the null source is the entry without a name).

    ``sources`` is an array of source names, ``words`` the document's size, and ``weigh`` gives each source its weight, taking
    the sources by code point with null last. Rows that agree in ``doc_id`` and ``text`` are taken together. Reruns and other
    partitionings choose the same documents. Columns named ``copies`` or ``targets`` are replaced. The number of different sets of sources must fit in memory.
    """
    keyed = docs.withColumn("_set", _key(sources)).withColumn("_row", F.xxhash64(F.lit(seed), "doc_id", "text", "_set"))
    sized = keyed.select("_set", "_row", sources.alias("sources"), F.coalesce(words, F.lit(0)).cast("long").alias("words"))
    sized = stage(sized, "sizes")
    sets = sized.groupBy("_set").agg(F.first("sources").alias("sources"), F.sum("words").alias("words"), F.count("*").alias("docs")).orderBy("_set").collect()
    members = {r["_set"]: tuple(dict.fromkeys(r["sources"])) for r in sets}
    names = sorted({s for m in members.values() for s in m}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["words"] for r in sets if s in members[r["_set"]]) for s in names}
    targets = source_targets(sizes, weigh(names), share, repeats) if names else {}
    capacity: dict[tuple, int] = {}
    for r in sets:
        if r["words"]:
            capacity[members[r["_set"]]] = r["words"]
    given = route(capacity, targets, repeats)

    shares = [(
        r["_set"], given.get(members[r["_set"]], 0) // max(1, r["words"]), given.get(members[r["_set"]], 0) % max(1, r["words"]),
        math.ceil(math.sqrt(r["docs"]) / 16), [(s, sizes[s], targets[s]) for s in members[r["_set"]]]) for r in sets]
    # An Arrow table reaches the executors without Python workers of its own, which a list of rows would start there.
    table = docs.sparkSession.createDataFrame(pa.table([pa.array([r[i] for r in shares], f.type) for i, f in enumerate(_SET)], schema=_SET))
    dealt = sized.join(F.broadcast(table), "_set").withColumn("part", F.pmod(F.col("_row"), F.col("parts")))
    sums = dealt.groupBy("_set", "part").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("_set").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    cut = sums.withColumn("upto", F.sum("words").over(upto)).where("upto > rest").groupBy("_set").agg(
        F.min(F.struct("part", (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))).alias("cut"))
    cut = stage(cut.select("_set", F.col("cut.part").alias("cut"), F.col("cut.room").alias("room")), "cuts")
    edge = dealt.join(F.broadcast(cut), "_set").where("part = cut").groupBy(F.col("_set").alias("set"), F.col("_row").alias("row")).agg(
        F.sum("words").alias("words"), F.first("room").alias("room"))
    chosen = stage(edge.groupBy("set").applyInPandas(_fill(["row", "words"]), "set string, row long"), "chosen")
    chosen = chosen.select(F.col("set").alias("_set"), F.col("row").alias("_row"), F.lit(1).alias("_chosen"))

    plan = table.select("_set", F.struct("whole", "parts", "_sources").alias("_plan"))  # names of ``docs`` must not clash
    placed = keyed.join(F.broadcast(plan), "_set").join(F.broadcast(cut.select("_set", F.col("cut").alias("_cut"))), "_set", "left").join(
        chosen, ["_set", "_row"], "left")
    part = F.pmod(F.col("_row"), F.col("_plan.parts"))
    once_more = F.when(F.col("_cut").isNull() | (part > F.col("_cut")), 0).when(part < F.col("_cut"), 1).otherwise(F.coalesce("_chosen", F.lit(0)))
    return placed.select(*(F.col(c) for c in docs.columns if c not in ("copies", "targets")),
                         (F.col("_plan.whole") + once_more).cast("int").alias("copies"), F.col("_plan._sources").alias("targets"))
