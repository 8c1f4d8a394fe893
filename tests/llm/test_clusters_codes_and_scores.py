"""Clusters, vector codes and text probabilities against plain versions of the same definitions."""

import hashlib
import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import codelength, queries
from larder.llm.clusters import SortedCentroids, cluster_vectors
from larder.llm.codelength import score_texts
from larder.llm.codes import Balls, compress_vectors
from tests.conftest import data_root

VECTORS = "vec_id long, embedding array<float>, label int, note string"


def nearest(x, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
    return distances.index(min(distances)), min(distances)


def refit(points, centres):
    members = defaultdict(list)
    for x in points:
        members[nearest(x, centres)[0]].append(x)
    return [[sum(column) // len(members[i]) for column in zip(*members[i])] if i in members else c for i, c in enumerate(centres)]


def vectors(count, width=64, spread=2.0):
    """Made-up vectors with few distinct values, so that many distances tie, and some odd ones."""
    random = np.random.default_rng(3)
    rows = [(i, (random.integers(-8, 8, width) / 64 * spread).astype(np.float32).tolist(), int(random.integers(3)) or None, "x") for i in range(count)]
    odd = [None, [], [1.0] * (width - 1) + [None], [1.0] * (width - 1) + [float("nan")], [float("inf")] * width]
    return rows + [(count + i, v, 1, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("ties", [2, 40])
def test_nearest_centroid_and_entry(ties):
    random = np.random.default_rng(ties)
    centres, points = random.integers(-ties, ties, (16, 4)), random.integers(-ties, ties, (500, 4))
    centres[7] = centres[3]
    wanted = [nearest(x, centres.tolist()) for x in points.tolist()]
    for found in (SortedCentroids(centres).nearest(points), Balls(centres).nearest(points, random.integers(0, 16, 500)),
                  Balls(centres).nearest(points, Balls(centres).guess(points))):
        assert list(zip(*(f.tolist() for f in found))) == wanted


@pytest.fixture
def embeddings(spark, tmp_path):
    rows = vectors(150)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path), [r for r in rows if r[0] < 150]


def test_clusters_against_plain_k_means(spark, embeddings):
    location, rows = embeddings
    points = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centres = [points[i] for i in first]
    for _ in range(3):
        centres = refit(points.values(), centres)
    wanted = {i: nearest(x, centres) for i, x in points.items()}
    inertia = Counter()
    for cluster, distance in wanted.values():
        inertia[cluster] += distance
    found = {r.vec_id: r for r in queries.vector_clusters(spark, location).collect()}
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == wanted
    for r in found.values():
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_codes_against_plain_k_means(spark, embeddings):
    location, rows = embeddings
    points = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows}
    codes, errors, entries = defaultdict(str), Counter(), []
    for part in range(16):
        mine = {i: x[part * 4:part * 4 + 4] for i, x in points.items()}
        book = [mine[i] for i in sorted(mine)[:64]]
        for _ in range(2):
            book = refit(mine.values(), book)
        for i, x in mine.items():
            entry, distance = nearest(x, book)
            codes[i] += f"{entry:02x}"
            errors[i] += distance
        entries += [n for entry in book for n in entry]
    by_label = Counter()
    for i, _, label, _ in rows:
        by_label[label] += errors[i]
    found = {r.vec_id: r for r in queries.vector_codes(spark, location).collect()}
    assert {i: (r.code, r.error, r.label_error) for i, r in found.items()} == {i: (codes[i], errors[i], by_label[label]) for i, _, label, _ in rows}
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(",".join(map(str, entries)).encode()).hexdigest()}


def test_few_and_no_vectors(spark, tmp_path):
    for name, rows in {"none": [], "odd": vectors(0), "one": vectors(1), "twice": vectors(2)[:2] * 2 + [(None, [0.5] * 64, None, "")]}.items():
        spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        usable = {"none": 0, "odd": 0, "one": 1, "twice": 5}[name]
        for query in (queries.vector_clusters, queries.vector_codes):
            found = query(spark, str(tmp_path / name)).collect()
            assert len(found) == usable
    columns = spark.createDataFrame([(1, [1, 2, 3], 4), (2, [1, 2], 4), (3, None, None)], "vec_id long, vector array<int>, label int")
    assert cluster_vectors(columns, F.col("vec_id"), dimensions=2)[0].count() == 1
    assert [bytes(r.code) for r in compress_vectors(columns, parts=3)[0].collect()] == [b"\0\0\0"]


def plain_scores(training, text):
    """log10 probability by the definition: one recursion over the contexts of every binary choice."""
    def spell(t):
        return b" ".join([*t.lower().encode().split(), b"\n"])

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)

    def choices(t):
        data = bytes(codelength.DEPTH) + spell(t)
        for at in range(codelength.DEPTH, len(data)):
            for bit in range(8):
                yield data[at - codelength.DEPTH:at], (256 | data[at]) >> (8 - bit), data[at] >> (7 - bit) & 1

    for t in training:
        for context, choice, chosen in choices(t):
            for depth in range(codelength.DEPTH + 1):
                counts[context[codelength.DEPTH - depth:], choice][chosen] += 1
                if depth:
                    children[context[codelength.DEPTH - depth + 1:], choice].add(context[codelength.DEPTH - depth:])

    def estimator(context, choice):
        a, b = counts[context, choice]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    @lru_cache(None)
    def weighted(context, choice):
        if len(context) == codelength.DEPTH:
            return estimator(context, choice)
        return np.logaddexp(estimator(context, choice), sum(weighted(c, choice) for c in children[context, choice])) - math.log(2)

    def probability(context, choice, chosen, depth=0):
        mine = context[codelength.DEPTH - depth:]
        a = counts[mine, choice]
        here = (a[chosen] + 0.5) / (sum(a) + 1)
        if depth == codelength.DEPTH or (context[codelength.DEPTH - depth - 1:], choice) not in counts:
            return here
        stays = math.exp(estimator(mine, choice) - math.log(2) - weighted(mine, choice))
        return stays * here + (1 - stays) * probability(context, choice, chosen, depth + 1)

    return sum(math.log10(probability(*c)) if (b"", c[1]) in counts else math.log10(0.5) for c in choices(text))


def test_probabilities_against_the_definition(spark):
    texts = ["The cat sat on the mat", "the dog\tSAT on  the cat\n", None, "", "Äpfel und Birnen", "the cat", "the cat", "unseen zebra", " \n ", "the mat sat"]
    rows = spark.createDataFrame([(i if i < 9 else None, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, block string")
    found = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") < 6).collect()}
    training = [t or "" for t in texts[:6]]
    words = Counter(w for t in training for w in [*t.lower().replace("Ä", "ä").split(), "\n"])
    words["Äpfel"] = words.pop("äpfel")
    total = sum(words.values())
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i if i < 9 else None]
        tokens = ["Äpfel" if w == "äpfel" else w for w in [*(text or "").lower().split(), "\n"]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens))
        if i != 4:
            assert row.score == pytest.approx(plain_scores([t for t in training], text or ""), rel=1e-6)


def test_nothing_to_learn_from_and_no_documents(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    found = score_texts(rows, F.lit(False)).collect()
    assert sorted(round(r.score / math.log10(0.5)) for r in found) == [8, 40, 40] and {r.train_tokens for r in found} == {0}
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_long_texts_of_few_words_take_little_memory():
    random = np.random.default_rng(5)
    words = ["".join(random.choice([*"abcdefghij"], 5)) for _ in range(400)]  # made up
    texts = [" ".join(random.choice(words, 80_000)) for _ in range(48)]
    docs = pa.table({"block": [0] * 48, "text": texts, "training": [True] * 48})
    tracemalloc.start()
    found = codelength._asked(8)(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(sum, found["counts"].to_pylist())) == sum(map(len, texts)) + 2 * 48 + 48 * 80_001  # bytes with end marks, words with ends
    assert peak < 100 << 20


def test_held_out_texts_are_likelier_than_by_token_counts(spark):
    found = queries.text_probabilities(spark, str(data_root() / "sf0.1")).toPandas()
    assert (found.held_out == found.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 7 == 2)).all()
    held = found[found.held_out]
    assert held.score.sum() > held.base_score.sum() and (found.score < 0).all()
