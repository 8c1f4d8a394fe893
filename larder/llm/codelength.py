"""Log-probability of texts under context-tree weighting, with a word-count baseline.

A text is read as its lower-cased words, each followed by a space, and an end mark. Every byte is eight binary choices. Each choice has a
Krichevsky-Trofimov estimate for the last 0, 1, ... ``DEPTH`` bytes before it, learnt from the training texts, and the weights of context-tree
weighting mix them: how well a context predicted its training bytes, against how well the longer contexts below it did.

The tree grows with the corpus, so no task holds it. Documents are dealt into blocks of bounded size. A block asks once for each distinct byte
with its context, and once for each distinct word; the answers meet the block's texts again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.textscan import scan

#: Bytes of context. A context and its next byte are one number of 48 bits, the nearest context byte first, the next byte last.
DEPTH = 5
#: The last bytes of context whose part of the tree is worked out in one piece: at most 65,536 contexts.
_TOP = 2
_BLOCK_BYTES = 1 << 25
_ITEMS = 1 << 16
#: Stands for the end of a text among the hashes of words.
_END = np.uint64(1)

_byte, _bit = np.arange(256)[:, None], np.arange(8)
#: For each byte, the binary choices on the way to it (1 to 255, a heap) and what is chosen there.
_CHOICES, _CHOSEN = ((256 | _byte) >> (8 - _bit)).astype(np.uint64), ((_byte >> (7 - _bit)) & 1).astype(bool)
_LOG_TABLE = 1 << 16
_steps = np.arange(1, _LOG_TABLE)
_LOG_HALVES, _LOG_WHOLES = (np.concatenate(([0.0], np.cumsum(np.log(_steps - shift)))) for shift in (0.5, 0.0))


def _log_product(n: np.ndarray, shift: float) -> np.ndarray:
    """Logarithm of (1 - shift) (2 - shift) ... (n - shift), for a shift of 0 or a half."""
    table = _LOG_HALVES if shift else _LOG_WHOLES
    z = np.maximum(n, _LOG_TABLE) + 1.0 - shift
    large = (z - 0.5) * np.log(z) - z + 1 / (12 * z) + (0.0 if shift else 0.5 * math.log(2 * math.pi)) + (0.5 * math.log(2) if shift else 0.0)
    return np.where(n < _LOG_TABLE, table[np.minimum(n, _LOG_TABLE - 1)], large)


@dataclass
class Level:
    """The binary choices in all contexts of one length, sorted: how often each was 0 and 1 in training, how much of the weight that reaches it
    stays there instead of going on to longer contexts, and the logarithm of its weighted probability."""

    choices: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    stays: np.ndarray
    log: np.ndarray


def _level(choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> Level:
    own = _log_product(zeros, 0.5) + _log_product(ones, 0.5) - _log_product(zeros + ones, 0.0)
    if longer is None:
        return Level(choices, zeros, ones, np.ones(len(own)), own)
    both = np.logaddexp(own, longer) - math.log(2)
    return Level(choices, zeros, ones, np.exp(own - math.log(2) - both), both)


def _context(depth: int) -> np.uint64:
    """Mask of the last ``depth`` bytes of context and the choice."""
    return np.uint64(((1 << 8 * depth) - 1) << 8 * (DEPTH + 1 - depth) | 255)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, and the sums of the columns over each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    return keys[first], *(np.add.reduceat(c[order], first) if len(keys) else c for c in columns)


def _shorter(level: Level, depth: int) -> tuple[np.ndarray, ...]:
    """The choices of ``level`` by their last ``depth`` bytes of context: counts, and log-probabilities added up."""
    return _summed(level.choices & _context(depth), level.zeros, level.ones, level.log)


def _leaves(windows: np.ndarray, counts: np.ndarray) -> Level:
    seen = counts > 0
    windows, counts = windows[seen], counts[seen]
    byte = (windows & np.uint64(255)).astype(np.int64)
    choices = (windows & ~np.uint64(255))[:, None] | _CHOICES[byte]
    one = np.where(_CHOSEN[byte], counts[:, None], 0)
    return _level(*_summed(choices.ravel(), (counts[:, None] - one).ravel(), one.ravel()), None)


def _levels(windows: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Contexts of more than _TOP bytes, shortest first. All windows that share their last _TOP + 1 bytes of context must be there."""
    levels = [_leaves(windows, counts)]
    for depth in range(DEPTH - 1, _TOP, -1):
        levels.insert(0, _level(*_shorter(levels[0], depth)))
    return levels


def _top_levels(choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> list[Level]:
    levels = [_level(*_summed(choices, zeros, ones, longer))]
    for depth in range(_TOP - 1, -1, -1):
        levels.insert(0, _level(*_shorter(levels[0], depth)))
    return levels


def log_probabilities(windows: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of each byte's probability after its context. Where training never saw a context, the longest one it saw decides."""
    byte = (windows & np.uint64(255)).astype(np.int64)
    chosen = _CHOSEN[byte]
    choices = (windows & ~np.uint64(255))[:, None] | _CHOICES[byte]
    total, left, estimate = np.zeros(chosen.shape), np.ones(chosen.shape), np.full(chosen.shape, 0.5)
    for depth, level in enumerate(levels):
        if not len(level.choices):
            break
        wanted = choices & _context(depth)
        at = np.minimum(np.searchsorted(level.choices, wanted), len(level.choices) - 1)
        seen = level.choices[at] == wanted
        here = (np.where(chosen, level.ones[at], level.zeros[at]) + 0.5) / (level.zeros[at] + level.ones[at] + 1)
        estimate = np.where(seen, here, estimate)
        stays = np.where(seen, level.stays[at], 0.0)
        total += left * stays * estimate
        left *= 1 - stays
    return np.log10(total + left * estimate).sum(axis=1)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with its context, and the number of its text."""
    spelled = [b" ".join([*(text or b"").lower().split(), b"\n"]) for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(bytes(DEPTH) + text for text in spelled), dtype=np.uint8).astype(np.uint64)
    lengths = np.array([len(text) for text in spelled])
    windows = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        windows |= data[DEPTH - back:len(data) - back] << np.uint64(8 * (DEPTH + 1 - back))
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    text_of = np.repeat(np.arange(len(spelled)), lengths)
    return windows[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(text_of))], text_of


def _rows(block: int | None, keys: np.ndarray, items: np.ndarray, values: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """A row for each distinct key (sorted) with its items and their values."""
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    ends = pa.array(np.append(first, len(keys)).astype(np.int32))
    columns = [pa.array(keys[first]), pa.ListArray.from_arrays(ends, pa.array(items)), pa.ListArray.from_arrays(ends, pa.array(values))]
    return pa.RecordBatch.from_arrays([*([] if block is None else [pa.array(np.full(len(first), block))]), *columns], names=names)


def _keyed(windows: np.ndarray, words: np.ndarray, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and items of sorted windows and sorted word hashes. A window's key is all but its last two bytes. Word hashes have negative keys,
    as many as the corpus needs for few words each."""
    word_keys = -1 - (words >> np.uint64(64 - word_bits)).astype(np.int64)
    return np.concatenate([(windows >> np.uint64(16)).astype(np.int64), word_keys]), np.concatenate([(windows & np.uint64(65535)).view(np.int64), words.view(np.int64)])


def _added(found: list[tuple[np.ndarray, ...]], part: tuple[np.ndarray, ...]) -> list[tuple[np.ndarray, ...]]:
    """``found`` with another part of keys and counts. Parts are summed up once they outgrow what was summed before, so that memory follows the
    distinct keys and not the length of the texts."""
    found = [*found, part]
    if sum(len(keys) for keys, _ in found[1:]) > max(len(found[0][0]), _ITEMS):
        return [_summed(*map(np.concatenate, zip(*found)))]
    return found


def _asked(word_bits: int):
    """For one block of documents: its distinct windows and words and how often its training texts hold each."""
    def run(docs: pa.Table) -> pa.Table:
        found: list[list] = [[], []]
        training = docs["training"].combine_chunks().to_numpy(zero_copy_only=False)
        texts = docs["text"].combine_chunks()
        for part in scan(texts):
            learns = training[part.rows.start:part.rows.stop]
            windows, text_of = _windows(texts.slice(part.rows.start, len(part.rows)))
            words = np.concatenate([part.words(), np.full(len(learns), _END)])
            word_of = np.concatenate([np.repeat(np.arange(len(learns)), np.diff(part.first)), np.arange(len(learns))])
            for kind, (keys, of) in enumerate([(windows, text_of), (words, word_of)]):
                for known in (True, False):
                    distinct, counts = np.unique(keys[learns[of] == known], return_counts=True)
                    found[kind] = _added(found[kind], (distinct, counts if known else np.zeros(len(distinct), dtype=np.int64)))
        windows, words = (_summed(*map(np.concatenate, zip(*parts))) for parts in found)
        keys, items = _keyed(windows[0], words[0], word_bits)
        names = ["block", "key", "items", "counts"]
        return pa.Table.from_batches([_rows(docs["block"][0].as_py(), keys, items, np.concatenate([windows[1], words[1]]), names)])

    return run


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, items and counts of the rows' ``known`` structs, a bounded number at a time or those of one row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("known"))
        ends, at = column.offsets.to_numpy().astype(np.int64), 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + _ITEMS, side="right")) - 1)
            structs = column.slice(at, end - at).flatten()
            yield tuple(structs.field(name).to_numpy() for name in ("key", "item", "count"))
            at = end


def _window(keys: np.ndarray, items: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) << np.uint64(16)) | items.astype(np.uint64)


def _top_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the top of the tree needs from the longer contexts."""
    for keys, items, counts in _flat(batches):
        windows = _window(keys, items)
        order = np.argsort(windows)
        choices, *columns = _shorter(_levels(windows[order], counts[order])[0], _TOP)
        yield pa.RecordBatch.from_arrays([pa.array(choices.view(np.int64)), *map(pa.array, columns)], names=["choice", "zeros", "ones", "log"])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the log10 probability ``score`` of its text, learnt from the rows where ``training`` holds.

    Further columns: ``n_bytes`` that the model spelled, ``n_tokens`` (words and the end of the text), ``n_known`` tokens that training
    texts hold, ``train_tokens`` in all training texts, and ``base_score`` from token counts alone, each one higher than it is. Null texts count as
    empty ones, which have a score, too. Repeated rows are scored and learnt from each. Without training texts every bit counts a half.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    word_bits = max(4, (size >> 16).bit_length())
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 + size // _BLOCK_BYTES)))
    asked = stage(blocks.groupBy("block").applyInArrow(_asked(word_bits), "block long, key long, items array<long>, counts array<long>"), "asked")

    each = asked.select("key", F.explode(F.arrays_zip("items", "counts")).alias("e")).groupBy("key", F.col("e.items").alias("item")).agg(
        F.sum("e.counts").alias("count"))
    branch = F.when(F.col("key") < 0, F.col("key")).otherwise(F.shiftright("key", 8 * (DEPTH - 2 - _TOP)))
    counts = stage(each.groupBy(branch.alias("branch")).agg(F.collect_list(F.struct("key", "item", "count")).alias("known")), "counts")
    tokens = counts.where("branch < 0").select(F.inline("known")).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    parts = counts.where("branch >= 0").mapInArrow(_top_parts, "choice long, zeros long, ones long, log double").groupBy("choice").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log").alias("log")).toArrow()
    top = _top_levels(parts["choice"].to_numpy().astype(np.uint64), *(parts[c].to_numpy() for c in ("zeros", "ones", "log")))
    model = docs.sparkSession.sparkContext.broadcast(top)  # contexts of at most _TOP bytes

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, items, known in _flat(batches):
            order = np.lexsort((items, keys))
            keys, items, values = keys[order], items[order], known[order].astype(np.float64)
            byte = keys >= 0
            windows = _window(keys[byte], items[byte])
            values[byte] = log_probabilities(windows, model.value + _levels(windows, known[order][byte]))
            yield _rows(None, keys, items, values, ["key", "known", "values"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, known, values = (batch.column(batch.schema.get_field_index(c)) for c in ("items", "known", "values"))
            at_known, at_wanted = known.offsets.to_numpy(), wanted.offsets.to_numpy()
            all_known, all_values, all_wanted = known.values.to_numpy(), values.values.to_numpy(), wanted.values.to_numpy()
            found = [all_values[a + np.searchsorted(all_known[a:b], all_wanted[c:d])]
                     for a, b, c, d in zip(at_known[:-1], at_known[1:], at_wanted[:-1], at_wanted[1:])]
            lengths = np.diff(at_wanted)
            ends = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("key"), pa.ListArray.from_arrays(ends, wanted.flatten()),
                                              pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))], names=["block", "key", "items", "values"])

    values = stage(counts.mapInArrow(valued, "key long, known array<long>, values array<double>"), "values")
    answers = asked.select("block", "key", "items").join(values, "key").mapInArrow(answered, "block long, key long, items array<long>, values array<double>")
    total, kinds = tokens

    def scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.repeat(answers["key"].to_numpy(), np.diff(answers["items"].combine_chunks().offsets.to_numpy()))
        items, values = (answers[c].combine_chunks().flatten().to_numpy() for c in ("items", "values"))
        byte, texts, out = keys >= 0, docs["text"].combine_chunks(), []
        windows, words = _window(keys[byte], items[byte]), items[~byte].view(np.uint64)
        in_order = np.argsort(windows), np.argsort(words)
        windows, logs, words, counts = windows[in_order[0]], values[byte][in_order[0]], words[in_order[1]], values[~byte][in_order[1]]
        for part in scan(texts):
            n = len(part.rows)
            spelled, text_of = _windows(texts.slice(part.rows.start, n))
            tokens = np.concatenate([part.words(), np.full(n, _END)])
            token_of = np.concatenate([np.repeat(np.arange(n), np.diff(part.first)), np.arange(n)])
            count = counts[np.searchsorted(words, tokens)]
            base = np.log10((count + 1) / (total + kinds + 1))
            out.append([np.bincount(text_of, minlength=n), np.bincount(token_of, minlength=n), np.bincount(token_of[count > 0], minlength=n),
                        np.full(n, total), np.bincount(token_of, base, n), np.bincount(text_of, logs[np.searchsorted(windows, spelled)], n)])
        return pa.table([docs["doc_id"], *(np.concatenate(c) for c in zip(*out))],
                        names=["doc_id", "n_bytes", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id long, n_bytes long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
