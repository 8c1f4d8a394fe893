"""Toxic language, also where its spelling is disguised.

Disguised words ("l0ser", "stuuupid", "i d i o t") are read as the output of a noisy channel: every character may stand for
the letters it is used for, a repeated letter for one or two, and separators for nothing or the end of a word. A Viterbi search over that lattice
finds the restored words that a character model of the whole corpus holds likeliest. Texts are then scored by terms learnt
from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.textscan import LOWER, mix, scan, shingle_sets

#: What characters stand for in disguised words, likeliest first.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t"}
_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[[ord(c) for c in STANDS_FOR]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1], _LETTER[128:] = True, True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_SEPARATOR = ~_LETTER
_SEPARATOR[ord("0"):ord("9") + 1] = False
#: Letters for the character model: 0 stands between words, 27 for any letter beyond a to z.
_CODE = np.zeros(256, dtype=np.int64)
_CODE[ord("a"):ord("z") + 1], _CODE[128:] = np.arange(1, 27), 27
_LETTERS = 28
_STEMS = (4, 5, 6, 7)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other over all texts; added up per task first, then by Spark."""
    schema = pa.schema([("three", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_LETTERS ** 3, dtype=np.int64)
        for batch in batches:
            for part in scan(batch.column(0)):
                codes = _CODE[part.data]
                counts += np.bincount(codes[:-2] * _LETTERS ** 2 + codes[1:-1] * _LETTERS + codes[2:], minlength=_LETTERS ** 3)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], schema=schema)

    counts = np.zeros(_LETTERS ** 3)
    for row in docs.select("text").mapInArrow(run, "three long, n long").groupBy("three").agg(F.sum("n").alias("n")).collect():
        counts[row["three"]] = row["n"]  # at most 28 ** 3 rows
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log likelihood of a letter after two others, smoothed by what follows the last one."""
    threes = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    twos = threes.sum(axis=0) + 0.1
    after_one = twos / twos.sum(axis=1, keepdims=True)
    return -np.log((threes + 5 * after_one[None]) / (threes.sum(axis=2, keepdims=True) + 5))


def restore(token: str, costs, shrink: bool = True) -> str:
    """The likeliest plain words behind ``token``. Separators vanish or end a word; letters stay or, where repeated, shrink.
    Without ``shrink``, doubled letters stay double."""
    slots: list[tuple[str, int, bool]] = []
    gap = False
    for c in token.lower():
        if c < "\x80" and not c.isalnum() and c not in STANDS_FOR:
            gap = bool(slots)
        elif slots and slots[-1][0] == c and not gap:
            slots[-1] = (c, slots[-1][1] + 1, slots[-1][2])
        else:
            slots.append((c, 1, gap))
            gap = False
    paths: dict[tuple[int, int], tuple] = {(0, 0): (0.0, None)}
    last = ""
    for c, times, gap in slots:
        after: dict[tuple[int, int], tuple] = dict(paths) if shrink and gap and c == last else {}
        if gap:
            for (x, y), (cost, word) in list(paths.items()):
                total = cost + costs[x][y][0]
                if total < paths.get((y, 0), (math.inf,))[0]:
                    paths[y, 0] = (total, (word, " "))
        for letters in STANDS_FOR.get(c, c):
            code = ord(letters) - 96 if "a" <= letters <= "z" else 27
            for repeat in (1,) if times == 1 else (1, 2) if shrink else (2,):
                for (x, y), (cost, word) in paths.items():
                    a, b, total = x, y, cost
                    for _ in range(repeat):
                        total += costs[a][b][code]
                        a, b = b, code
                    if total < after.get((a, b), (math.inf,))[0]:
                        after[a, b] = (total, (word, letters * repeat))
        paths, last = after, c
    _, word = min(((cost + costs[a][b][0], word) for (a, b), (cost, word) in paths.items()), key=lambda path: path[0])
    parts = []
    while word:
        word, part = word
        parts.append(part)
    return "".join(reversed(parts))


def _disguised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges (one per row) that may be disguised: words with a stand-in next to a letter or another one, or with a doubled
    letter; and single letters between separators. The bounds of a text separate as well."""
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[bounds] = True
    letter, stand_in, space = _LETTER[data], _DISGUISE[data], _SPACE[data]
    used = letter | stand_in
    marks = np.flatnonzero(~opens[1:-1] & used[:-1] & used[1:] & (
        stand_in[:-1] | stand_in[1:] | (data[:-1] == data[1:]) & (data[1:] < 128)))
    starts = np.flatnonzero(~space & (opens[:-1] | np.concatenate(([True], space[:-1]))))
    ends = np.flatnonzero(~space & (opens[1:] | np.concatenate((space[1:], [True])))) + 1
    found = np.unique(np.searchsorted(starts, marks, side="right") - 1)
    words = np.stack([starts[found], ends[found]], axis=1)

    apart = _SEPARATOR[data]
    at = np.flatnonzero(used & (opens[:-1] | np.concatenate(([True], apart[:-1]))) & (opens[1:] | np.concatenate((apart[1:], [True]))))
    text = np.searchsorted(bounds, at, side="right")
    breaks = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 2) | (np.diff(text) != 0), [True]))) if len(at) else np.zeros(1, np.int64)
    runs = np.flatnonzero(np.diff(breaks) >= 4)
    return words, np.stack([at[breaks[runs]], at[breaks[runs + 1] - 1] + 1], axis=1)


def _terms(column: pa.Array, restored) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows, then text number and terms (a row of hashes per word: the word and its stems) of the plain and restored words."""
    for part in scan(column, LOWER, inside_word=_LETTER):
        def of(p, texts):
            grams = [mix(p.words() + np.uint64(99))]
            for size in _STEMS:
                grams.append(np.where(p.ends - p.starts > size, p.hashes(p.starts, np.minimum(p.ends, p.starts + size)), 0))
            return texts, np.stack(grams, axis=1)

        texts, grams = of(part, np.repeat(np.arange(len(part.rows)), np.diff(part.first)))
        disguised, spelled = _disguised(part.data, part.bounds) if len(part.data) else ((), ())
        if len(disguised) or len(spelled):
            raw = part.data.tobytes()
            owner = np.searchsorted(part.bounds, np.concatenate([disguised[:, 0], spelled[:, 0]]), side="right") - 1
            words = [restored(raw[a:b]) for a, b in disguised.tolist()]
            words += [restored(b" ".join(raw[k:k + 1] for k in range(a, b, 2))) for a, b in spelled.tolist()]
            for extra in scan(pa.array(words, pa.string()), LOWER, limit=1 << 30, inside_word=_LETTER):
                more = of(extra, owner[np.repeat(np.arange(len(words)), np.diff(extra.first))])
                texts, grams = np.concatenate([texts, more[0]]), np.concatenate([grams, more[1]])
        yield part.rows, texts, grams


def _restorer(costs: np.ndarray):
    """A function from the bytes of a disguised passage to its readings that differ from what stands there."""
    table = costs.tolist()

    def readings(raw: bytes) -> str:
        token = re.sub(r"^[^\w@$!|+]+|[^\w@$]+$", "", raw.decode("utf-8", "ignore"))
        if not re.search(r"[^\W\d_]|[@$]", token):
            return ""  # a number
        found = {restore(token, table), restore(token, table, shrink=False)}
        return " ".join(sorted(found - {token.lower()}))

    cached = lru_cache(1 << 16)(readings)
    return lambda raw: cached(raw) if len(raw) <= 64 else readings(raw)


def learn_terms(sample: DataFrame, costs, per_text: float = 0.005, most: int = 20_000) -> dict[int, float]:
    """Terms that mark the toxic texts of a bounded ``sample`` (``text``, ``label``), with their log odds.

    A term must occur in a share ``per_text`` of the toxic texts, and in at least three. Near copies count once, so what a copied
    text happens to contain isn't taken for a mark.
    """
    schema = pa.schema([("kin", pa.int64()), ("label", pa.int32()), ("terms", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = _restorer(costs.value)
        for batch in batches:
            kin = [int(found[0]) >> 1 if len(found) else 0 for _, found in shingle_sets(batch.column(0), 5)]
            terms: list[np.ndarray] = []
            for rows, texts, grams in _terms(batch.column(0), restored):
                order = np.argsort(texts, kind="stable")
                cuts = np.searchsorted(texts[order], np.arange(1, len(rows)))
                terms += [np.unique(g).view(np.int64) for g in np.split(grams[order], cuts)]
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*terms, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([pa.array(kin, pa.int64()), batch.column(1).cast(pa.int32()), lists], schema=schema)

    texts = stage(sample.repartition(F.xxhash64("text")).mapInArrow(run, "kin long, label int, terms array<long>").dropDuplicates(["kin", "label"]), "terms")
    total = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    counts = texts.select("label", F.explode("terms").alias("term")).where("term <> 0").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    marks = counts.where(F.col("toxic") >= max(3, per_text * toxic)).withColumn("odds", odds).where("odds > 2.5")
    return {r["term"] % 2**64: r["odds"] for r in marks.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(most).collect()}


def _evidence(column: pa.Array, restored, terms: np.ndarray, odds: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """Per text the number of toxic words, the strongest one's log odds, and their share."""
    out = np.zeros((len(column), 3))
    for rows, texts, grams in _terms(column, restored):
        word, _ = hits = np.nonzero(maybe[(grams & np.uint64(0xFFFF)).view(np.int64)])
        found = grams[hits]
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        real = terms[at] == found
        best = np.zeros(len(texts))
        np.maximum.at(best, word[real], odds[at[real]])
        marked = np.flatnonzero(best)
        number = np.bincount(texts[marked], minlength=len(rows))
        strongest = np.zeros(len(rows))
        np.maximum.at(strongest, texts[marked], best[marked])
        block = out[rows.start:rows.stop]
        block[:, 0], block[:, 1] = np.log1p(number), strongest
        block[:, 2] = np.sqrt(number / np.maximum(1, np.bincount(texts, minlength=len(rows))))
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.1, 0.1, 0.1, 1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights)
    return weights


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the higher, the likelier the text is toxic.

    ``sample`` holds ``text`` and ``label`` (1: toxic) of a bounded number of documents. Letter statistics come from all of
    ``docs``. Whole texts are scored, null ones as empty; a sample without toxic texts scores all 0. A column ``score`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    costs = context.broadcast(letter_costs(letter_counts(docs)))
    learnt = learn_terms(sample, costs)
    terms = np.array(sorted(learnt) or [0], dtype=np.uint64)
    odds = np.array([learnt.get(int(t), 0.0) for t in terms])
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[(terms & np.uint64(0xFFFF)).view(np.int64)] = bool(learnt)
    rows = sample.toArrow()
    weights = np.array([0.0, 0, 0, -30])
    if learnt:
        x = _evidence(rows["text"].combine_chunks(), _restorer(costs.value), terms, odds, maybe)
        weights = _fit(x, rows["label"].to_numpy().astype(float))
    model = context.broadcast((terms, odds, maybe, weights))
    kept = docs.drop("score").withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, odds, maybe, weights = model.value
        restored = _restorer(costs.value)
        for batch in batches:
            x = _evidence(batch.column(batch.num_columns - 1), restored, terms, odds, maybe)
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:3] + weights[3], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(run, f"{columns}, score double")
