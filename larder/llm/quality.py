"""Text quality by the votes of the most similar labelled documents.

Each text becomes a vector of what it looks like rather than what it is about: which kinds of characters follow each other,
and how much of it repeats. Latent-semantic analysis of a labelled sample gives the directions that matter. The labelled
vectors go to every task; each document is compared with all of them, block by block, and the nearest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.textscan import KEEP_CASE, mix, scan

#: Bytes that get a kind of their own; lower case, upper case, digits and bytes of other letters are one kind each.
_MARKS = " \n\t.,;:!?'\"-_/\\|()[]{}<>@#$%&*+=~^`"
_KIND = np.zeros(256, dtype=np.int64)
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1], _KIND[128:] = 1, 2, 3, 4
for _i, _mark in enumerate(_MARKS):
    _KIND[ord(_mark)] = 5 + _i
_KINDS = 5 + len(_MARKS)
_STEPS = 16
_WIDTH = _KINDS * _KINDS + 3 * _STEPS


def text_terms(column: pa.Array) -> np.ndarray:
    """A row per text: how often each pair of character kinds occurs, and where the shares of new words, of new 3-word
    sequences and of words a line stand on a scale. An empty text has no pairs."""
    out = np.zeros((len(column), _WIDTH), dtype=np.float32)
    for part in scan(column, KEEP_CASE):
        kinds, texts = _KIND[part.data], len(part.rows)
        lengths = np.diff(part.bounds)
        text_of = np.repeat(np.arange(texts), lengths)
        same = text_of[1:] == text_of[:-1]
        pairs = (text_of[1:] * (_KINDS * _KINDS) + kinds[:-1] * _KINDS + kinds[1:])[same]
        counts = np.bincount(pairs, minlength=texts * _KINDS * _KINDS).reshape(texts, -1)
        block = out[part.rows.start:part.rows.stop]
        block[:, :_KINDS * _KINDS] = np.sqrt(counts / np.maximum(1, lengths - 1)[:, None])
        words = part.words()
        threes = mix(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(7)) if len(words) > 2 else words[:0]
        for i in range(texts):
            low, high = part.first[i], part.first[i + 1]
            if high == low:
                continue
            n, m = high - low, max(1, high - low - 2)
            lines = 1 + int(np.count_nonzero(part.data[part.bounds[i]:part.bounds[i + 1]] == 10))
            shares = (len(np.unique(words[low:high])) / n ** 0.9, len(np.unique(threes[low:low + m])) / m, np.log1p(n / lines) / 8)
            for k, share in enumerate(shares):
                at = min(max(share, 0), 1) * (_STEPS - 1)
                left = min(int(at), _STEPS - 2)
                block[i, _KINDS * _KINDS + k * _STEPS + left] = 0.5 * (left + 1 - at)
                block[i, _KINDS * _KINDS + k * _STEPS + left + 1] = 0.5 * (at - left)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def fit_neighbours(sample: DataFrame, dimensions: int = 32) -> tuple:
    """Mean, directions, vectors and labels of a bounded ``sample`` (``text``, ``label``)."""
    rows = sample.toArrow()
    if not rows.num_rows:
        return np.zeros(_WIDTH, np.float32), np.zeros((_WIDTH, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    terms = text_terms(rows["text"])
    mean = terms.mean(axis=0)
    terms -= mean
    # The right singular vectors, largest first, from the small square of the matrix: a decomposition of the whole would hold it several times.
    _, directions = np.linalg.eigh(terms.T @ terms)
    directions = np.ascontiguousarray(directions[:, ::-1][:, :dimensions])
    return mean, directions, _unit(terms @ directions), rows["label"].to_numpy().astype(np.float32)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int, block: int = 256) -> np.ndarray:
    """Mean label of the ``neighbours`` most similar ``known`` vectors, weighted by a power of their cosine."""
    if not len(known):
        return np.full(len(vectors), 0.5)
    k, out = min(neighbours, len(known)), np.empty(len(vectors))
    for at in range(0, len(vectors), block):
        cosines = vectors[at:at + block] @ known.T
        nearest = np.argpartition(cosines, len(known) - k, axis=1)[:, len(known) - k:]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3) ** 8
        out[at:at + block] = (weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1)
    return out


def score_quality(docs: DataFrame, sample: DataFrame, neighbours: int = 15) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the higher, the likelier the text has label 1.

    ``sample`` holds ``text`` and ``label`` of a bounded number of documents; about equal numbers of both labels serve best.
    Whole texts are scored, null ones as empty. An empty sample scores every text 0.5. A column ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_neighbours(sample))
    kept = docs.drop("score").withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, directions, known, labels = model.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                vectors = _unit((text_terms(part.column(part.num_columns - 1)) - mean) @ directions)
                scores = pa.array(np.clip(vote(vectors, known, labels, neighbours), 0, 1).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], scores], names=[*part.schema.names[:-1], "score"])

    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(run, f"{columns}, score double")
