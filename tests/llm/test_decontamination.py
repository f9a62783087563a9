"""Benchmark items in documents, against a comparison of every item with every window of its length."""

from __future__ import annotations

import random

import pytest

from punctual.llm import decontamination


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {(w,) for w in words} | set(zip(words, words[1:]))


def _similarity(one: set, other: set) -> float:
    def weight(shingles: set) -> int:
        return sum(map(len, shingles))

    return weight(one & other) / max(weight(one), weight(other))


def _runs(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[k:] for k in range(5))))


def _edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    """The words with some of them replaced, left out or doubled."""
    words = words.copy()
    for _ in range(changes):
        k = rng.randrange(len(words))
        words[k : k + 1] = rng.choice([[f"new{rng.randrange(99)}"], [], [words[k]] * 2])
    return words


def test_leaks_equal_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(400)]
    items = {i: rng.choices(vocabulary, k=rng.randrange(8, 50)) for i in range(60)}
    items[60] = items[0][:]
    texts = {}
    for d in range(240):
        item = items[d % 61]
        around = [rng.choices(vocabulary, k=rng.randrange(0, 60)) for _ in range(2)]
        texts[d] = around[0] + _edited(rng, item, rng.randrange(0, 6)) + around[1]
    texts[240] = rng.choices(vocabulary, k=3000) + items[7] + rng.choices(vocabulary, k=3000)

    expected = {}
    for d, text in texts.items():
        for i, item in items.items():
            n, runs = len(item), _runs(item)
            starts = {max(0, k - j) for k in range(len(text) - 4) for j in range(n - 4) if text[k : k + 5] == item[j : j + 5]} if runs & _runs(text) else ()
            best = max((_similarity(_shingles(text[s : s + n]), _shingles(item)) for s in starts), default=0)
            if best >= 0.8:
                expected[d, i] = best
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    assert len(expected) > 100
    assert found == pytest.approx(expected)
