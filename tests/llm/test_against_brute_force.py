"""Searches and sums of the operators against plain enumeration on small made-up inputs."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from larder.llm.mixing import route
from larder.llm.pages import _VARIED, _importance
from larder.llm.quality import vote
from larder.llm.toxicity import STANDS_FOR, letter_costs, restore


def readings(token: str) -> set[str]:
    """All that ``token`` (letters, stand-ins and full stops) may stand for."""
    runs: list[list] = []
    gap = False
    for c in token:
        if c == ".":
            gap = bool(runs)
        elif runs and runs[-1][0] == c and not gap:
            runs[-1][1] += 1
        else:
            runs.append([c, 1, gap])
            gap = False
    found, last = {""}, ""
    for c, times, gap in runs:
        letters = {a * n for a in STANDS_FOR.get(c, c) for n in ((1,) if times == 1 else (1, 2))}
        found = {w + between + a for w in found for a in letters for between in (("", " ") if gap else ("",))} | (found if gap and c == last else set())
        last = c
    return found


def test_restored_words_are_the_likeliest_of_all_readings():
    random = np.random.default_rng(5)
    for _ in range(300):
        costs = letter_costs(random.integers(0, 50, 28 ** 3) * (random.random(28 ** 3) < 0.3))
        token = "".join(random.choice(list("ab1618..|"), random.integers(1, 8))).strip(".") or "a"

        def cost(text: str) -> float:
            codes = [0, 0, *(0 if c == " " else ord(c) - 96 for c in text), 0]
            return sum(costs[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))

        assert cost(restore(token, costs)) == pytest.approx(min(map(cost, readings(token)))), token


def test_votes_are_those_of_the_nearest():
    random = np.random.default_rng(6)
    known, vectors = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (random.normal(size=(n, 8)) for n in (60, 25)))
    labels = random.integers(0, 2, 60)
    for neighbours in (1, 7, 200):
        wanted = []
        for v in vectors:
            nearest = sorted(((float(v @ k), int(label)) for k, label in zip(known, labels)), reverse=True)[:neighbours]
            weights = [max(c, 1e-3) ** 8 for c, _ in nearest]
            wanted.append(sum(w * label for w, (_, label) in zip(weights, nearest)) / sum(weights))
        assert vote(vectors, known, labels, neighbours, block=10) == pytest.approx(wanted)


def test_no_other_routing_repeats_less():
    """Two sources and their overlap; every way to give words is tried. As many words as possible, then as few repetitions."""
    random, sets, repeats = np.random.default_rng(7), [("a",), ("b",), ("a", "b")], 2
    for _ in range(200):
        capacity = {s: int(n) for s, n in zip(sets, random.integers(1, 5, 3))}
        targets = {"a": int(random.integers(0, 14)), "b": int(random.integers(0, 14))}

        def value(given) -> tuple[int, int]:
            return -sum(given), sum(k // capacity[s] for s, n in zip(sets, given) for k in range(n))

        def possible(given) -> bool:
            a, b, both = given
            return a <= targets["a"] and b <= targets["b"] and a + b + both <= targets["a"] + targets["b"]

        best = min(value(g) for g in product(*(range(repeats * capacity[s] + 1) for s in sets)) if possible(g))
        given = route(capacity, targets, repeats)
        assert possible([given[s] for s in sets]) and value([given[s] for s in sets]) == best


def test_importance_is_the_larger_entropy(spark):
    """A node's contents and looks, each as entropy over that of as many equally frequent ones, at most 20."""
    random = np.random.default_rng(8)
    seen = [(int(node), int(content), int(look)) for node, content, look in zip(
        random.integers(0, 6, 400) ** 2 // 5, random.integers(0, 30, 400) ** 3 // 3000, random.integers(0, 3, 400) // 2)] + [(99, 1, 1)]
    rows = spark.createDataFrame([(*key, n) for key, n in Counter(seen).items()], "node long, content long, look long, n long")

    def entropy(values: list[int]) -> float:
        if len(values) == 1:
            return 1.0
        shares = [n / len(values) for n in Counter(values).values()]
        return min(1.0, -sum(p * np.log(p) for p in shares) / np.log(min(len(values), _VARIED)))

    wanted = {node: max(entropy([s[k] for s in seen if s[0] == node]) for k in (1, 2)) for node in {s[0] for s in seen}}
    assert {r["node"]: r["site"] for r in _importance(rows, ["node"], "site").collect()} == pytest.approx(wanted)
