"""The last pass over a source, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from punctual.llm import mixture


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_a_very_long_document_leaves_no_gap(spark, seed):
    rng = random.Random(8)
    sizes = [("a", 1500)] + [(source, rng.randint(1, 7)) for source in "ab" for _ in range(400 if source == "a" else 800)]
    rows = [(i, " ".join(["word"] * n), source) for i, (source, n) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixture.mix_sources(docs, weights=(1, 4), seed=seed).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target["a"] < 1500
    assert all(0 <= target[s] - taken[s] < 1 for s in target)


def test_columns_of_any_name_pass_through(spark):
    names = ["_size", "_draw", "_source", "_dealt", "_row", "_shard", "row", "shard", "index", "blocks"]
    rows = [(i, f"one two {i}", "ab"[i % 2], *(f"{n}{i}" for n in names)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    drawn = mixture.draw_mixture(docs, weights=(1, 1))
    assert drawn.columns == docs.columns
    assert {tuple(r) for r in drawn.collect()} <= set(rows)
