"""Hard negatives against brute force on vectors made up here, with one block and with many."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, score string, size string"


def _rows(n, seed=4):
    rng = np.random.default_rng(seed)
    rows = [(i, int(label), v.tolist(), "x", "y") for i, label, v in zip(range(n), rng.integers(0, 3, n) ** 2, rng.integers(-6, 7, (n, 5)))]
    rows += [(i, 0, rows[0][2], "x", "y") for i in range(n, n + 30)]  # a frequent vector of a frequent label
    rows += [(n + 40, 7, [1, 2, 3, 4, 5], "x", "y"), (n + 50, 0, [0] * 5, "x", "y"), rows[3]]
    odd = [(None, 0, [1] * 5), (n + 60, None, [1] * 5), (n + 61, 1, None), (n + 62, 1, [None, 1, 1, 1, 1]), (n + 63, 1, []), (n + 70, 1, [9, 9])]
    return rows, [(*r, "x", "y") for r in odd]


def _expected(rows):
    rows = sorted({(i, label, tuple(v)) for i, label, v, *_ in rows})
    out = set()
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out |= {(i, positive, rank + 1, j, -score, -found) for rank, (found, j, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("block, anchors, first", [(8192, 1 << 16, 32), (17, 4, 1)])
def test_equals_brute_force(spark, monkeypatch, block, anchors, first):
    for name, value in (("BLOCK", block), ("ANCHORS", anchors), ("FIRST", first)):
        monkeypatch.setattr(mining, name, value)
    rows, odd = _rows(150)
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = [tuple(r) for r in mining.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == _expected(rows)


def test_lists_are_left_early_where_values_fall_fast():
    rng = np.random.default_rng(1)
    vectors = np.zeros((5000, 4))
    vectors[:, 0] = np.floor(1000 * rng.pareto(1, 5000))
    lists = mining.SortedLists(np.arange(5000), np.zeros(5000), vectors)
    asked = []
    lists.vectors = _Counting(vectors, asked)
    (best,) = lists.search(np.array([3.0, 0, 0, 0]), np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    assert best[:, 1].tolist() == (3 * np.sort(vectors[:, 0])[::-1][:5]).astype(int).tolist()
    assert sum(asked) < 100


class _Counting:
    """Vectors that note how many of them are read."""

    def __init__(self, vectors, asked):
        self.vectors, self.asked = vectors, asked

    def __getitem__(self, rows):
        self.asked.append(len(rows))
        return self.vectors[rows]


def test_empty_tables_and_lone_labels(spark):
    rows = spark.createDataFrame(_rows(20)[0], SCHEMA)
    assert mining.hard_negatives(rows.limit(0), rows).count() == 0
    assert mining.hard_negatives(rows, rows.limit(0)).count() == 0
    assert mining.hard_negatives(rows.where("label = 0"), rows.where("label = 0")).count() == 0
