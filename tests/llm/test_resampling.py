"""Resampling towards a target, against a plain version on texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from punctual.llm import resampling


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def _expected(rows, target, percent):
    s, t = (Counter(b for text in texts for b in _features(text)[1]) for texts in ([r[1] for r in rows], target))
    every, wanted = s.total() + 10_000, t.total() + 10_000
    out = []
    for i, text in rows:
        words, buckets = _features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0], r[3], r[2]))
    drawn = [(*r, k + 1) for k, r in enumerate(fit[: percent * len(fit) // 100])]
    return Counter(drawn) + (Counter((*r, None) for r in out) - Counter((*r[:5], None) for r in drawn))


def _rows(n=300):
    rng = random.Random(11)
    vocabulary = ["rail", "Ünder", "tea", "42", "don't", "a-b", "Stone", "x"] + [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(n)]
    return rows + [(900, None), (901, ""), (902, " -- "), (903, "rail " * 30_000), (None, rows[0][1] * 2), (None, rows[0][1] * 2), *rows[3:9]]


@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_equals_plain_version(spark, accuracy, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 100)
    rows, target = _rows(), ["rail tea rail tea stone", None, "Rail 42"]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, score int, rank string")
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs, texts, accuracy=accuracy).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert Counter(map(tuple, found.collect())) == _expected(rows, target, 25)


def test_shares_and_equal_scores(spark):
    docs = spark.createDataFrame([(5, "a b " * 20)] * 40 + [(6, "a b " * 20)] * 40, "doc_id long, text string")
    for percent, drawn in ((0, 0), (33, 26), (100, 80)):
        ranks = [r["rank"] for r in resampling.resample(docs, docs, percent).where("rank is not null").collect()]
        assert sorted(ranks) == list(range(1, drawn + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame(_rows(60), "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
