"""Line dedup, near copies, mixing and packing against plain versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm.jaccard import similar_documents
from larder.llm.lines import one_edit_apart, without_repeated_lines
from larder.llm.mixing import mix_sources, route, source_targets
from larder.llm.packing import pack, pack_documents, plan_packing, tokenize
from larder.llm.queries import vocabulary, weights_in_turn, word_count
from larder.llm.staging import stage

DOCS = "doc_id long, text string"


def components(nodes, links):
    """Smallest node reachable from every node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "  \n ", "One", "one", "É one", "é one", "long " * 30_000, "long " * 29_000]
    rows = list(enumerate(texts, start=5))
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(links) > 50
    wanted = components(sets, links)
    docs = spark.createDataFrame(rows, DOCS).withColumn("sig", F.lit("x")).withColumn("component", F.lit(1))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), wanted[i]) for i in sets}


def test_near_copies_of_one_large_group(spark):
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*base[:i % 290], f"new{i}", *base[i % 290 + 1:]])) for i in range(600)] + [(900, "something else altogether")]
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**dict.fromkeys(range(600), 0), 900: 900}


def test_documents_of_one_template_below_the_bound(spark):
    template = [f"w{i}" for i in range(88)]
    rows = [(i, " ".join([*template, *(f"own{i}.{k}" for k in range(16))])) for i in range(40)]  # they agree to 72 %
    docs = spark.createDataFrame(rows, DOCS)
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()} == {i: i for i in range(40)}


def test_near_copies_without_ids_or_with_repeated_ones(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, None), (3, text), (3, text), (2, text), (4, None)]
    found = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(None, None), (None, None), (3, 2), (3, 2), (2, 2), (4, 4)], key=str)


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(1)
    bases = [[rng.choice("abcdefghijk") * 3 for _ in range(n)] for n in (7, 8, 8, 9, 12, 30)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            at, kind = rng.randrange(len(words)), rng.randrange(3)
            words[at:at + (kind != 0)] = [] if kind == 1 else [rng.choice("abcdefghijk") * 3]
        return "  ".join(words)

    rows = [(i, "\n".join(rng.choice([line(), line(), "", "short line"]) for _ in range(rng.randrange(6)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, rows[5][1].upper())]
    earlier, wanted = [], {}
    for doc, text in rows:
        kept = []
        for part in (text or "").split("\n"):
            words = part.lower().split()
            if not words or not any(words == other or min(len(words), len(other)) >= 8 and one_edit_apart(words, other) for other in earlier):
                kept.append(part)
            earlier.append(words)
        wanted[doc] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, DOCS).withColumn("lines_dropped", F.lit("x")).withColumn("hash", F.lit(0))
    found = without_repeated_lines(docs)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == wanted
    assert found.agg(F.sum("lines_dropped")).first()[0] > 50


def test_short_lines_go_only_if_all_words_agree(spark):
    rows = [(1, "All rights reserved.\n\nstop"), (2, "all  rights reserved.\n\nAll rights deserved.\nrights reserved."), (3, "new\nSTOP\nnew")]
    found = without_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("\nAll rights deserved.\nrights reserved.", 1), 3: ("new", 2)}


def test_one_edit_apart():
    assert one_edit_apart([1, 2, 3], [1, 2, 3]) and one_edit_apart([1, 2, 3], [1, 9, 3]) and one_edit_apart([1, 2, 3], [2, 3])
    assert not one_edit_apart([1, 2, 3], [2, 1, 3]) and not one_edit_apart([1, 2, 3], [3]) and one_edit_apart([], [1])


def test_targets_stop_at_repeats():
    targets = source_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2}, 1.5, 2)
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(3150)
    assert targets["c"] == pytest.approx(1966.67, abs=0.01)


def test_overlapping_sources_share_with_least_repetition():
    capacity = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    given = route(capacity, {"a": 100.0, "b": 110.0}, 2)
    assert given == {("a",): 100, ("a", "b"): 100, ("b",): 10}  # nothing twice, as the shared documents all go to b


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["x", "x", "x", "y", "Z", "", None])) for i in range(3000)]
    rows += [(9000, None, "x"), (None, "no id", "y"), rows[0], (9001, None, None)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    for clash in ("parts", "cut", "rest", "copies"):
        docs = docs.withColumn(clash, F.lit("x"))
    mixed = [mix_sources(d, F.array("source"), word_count(), weights_in_turn).select(
        "doc_id", "text", "source", "copies", F.col("targets")[0]["target"].alias("target"), F.col("targets")[0]["size"].alias("size")).collect()
        for d in (docs, docs.repartition(7, "text"))]
    assert sorted(mixed[0], key=str) == sorted(mixed[1], key=str)
    assert len(mixed[0]) == len(rows) and {r["copies"] for r in mixed[0]} <= {0, 1, 2}
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed[0]:
        words = len((r["text"] or "").split())
        taken[r["source"]] += words * r["copies"]
        sizes[r["source"]] += words
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - targets[s]) < 60 for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_sequences_hold_whole_pieces_without_gaps(spark):
    rng = random.Random(4)
    lengths = [rng.choice([1, 1, 5, 60, 64, rng.randrange(1, 65)]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    sequences = defaultdict(list)
    for r in pack(pieces, 64).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(map(len, sequences.values())) == len(lengths)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    rooms: list[int] = []  # plain best fit, one piece at a time
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(64 - length)
    assert len(sequences) <= len(rooms)


def test_a_plan_places_every_rank_once():
    slots = plan_packing({10: 7, 3: 5, 1: 2}, 10)
    ranks = [(length, rank) for length, first, number, _, _ in slots for rank in range(first, first + number)]
    assert sorted(ranks) == sorted([(10, k) for k in range(7)] + [(3, k) for k in range(5)] + [(1, k) for k in range(2)])


def test_tokens_agree_with_the_tokenizer_and_read_back(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Hello  world\n\n it's 2031 – naïve 日本語 🙂 ", "<|endoftext|>x", "a" * 5000, "word and word " * 3000, " \t\r\n  x"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = defaultdict(list)
    for r in sorted(tokenize(docs, vocabulary(), 512).collect(), key=lambda r: r["piece"]):
        ids = [int.from_bytes(r["ids"][i:i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        assert r["start"] == len(found[r["doc_id"]]) and r["length"] == len(ids) and (len(ids) == 512 or r["piece"] == 0)
        found[r["doc_id"]] += ids
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    packed = pack_documents(docs, vocabulary(), 512)
    assert packed.count() == sum(-(-len(ids) // 512) for ids in found.values())


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    long = F.repeat(F.lit("word "), F.when(F.col("id") == 7, 2_000_000).otherwise(1000))  # one text alone is over the bound
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = stage(spark.range(0, 4000, 1, 1).select(long.alias("text")).mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in found) == 4000
    assert sorted(r["size"] for r in found)[-2] < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_plans_of_packing_and_mixing_start_no_python_workers(spark, capsys):
    pack(spark.range(1, 60).select(F.col("id").alias("doc_id"), F.col("id").alias("length")), 64).explain()
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("web").alias("source"))
    mix_sources(docs, F.array("source"), word_count(), weights_in_turn).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "ExistingRDD" not in plans
