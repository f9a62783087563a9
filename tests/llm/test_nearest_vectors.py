"""Vector search over several cells, trees and query blocks, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.llm import nearest_vectors

SCHEMA = "vec_id long, vector array<long>, size string, cell string"


def _clustered(n: int, dims: int, clusters: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dims))
    centres *= 256 / np.linalg.norm(centres, axis=1, keepdims=True)
    return np.floor(centres[rng.integers(0, clusters, n)] + rng.normal(scale=2, size=(n, dims))).astype(int)


def _best(vectors: dict[int, np.ndarray], query: int, k: int) -> set[tuple]:
    same = ((i, v) for i, v in vectors.items() if i != query and len(v) == len(vectors[query]))
    found = sorted((-int(vectors[query] @ v), i) for i, v in same)[:k]
    return {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(found)}


@pytest.mark.parametrize("spread", ["clusters", "copies", "all directions"])
def test_several_trees_and_blocks_equal_brute_force(spark, spread):
    rows = _clustered(900, 16, 12, 1)
    if spread == "copies":
        rows[100:600] = rows[100]
    if spread == "all directions":
        rows = np.random.default_rng(2).integers(-256, 256, (900, 16))
    vectors = dict(enumerate(rows)) | {1000 + i: v for i, v in enumerate(_clustered(60, 5, 3, 3))} | {2000: np.array([7, 7])}
    table = spark.createDataFrame([(i, v.tolist(), "x", "y") for i, v in vectors.items()], SCHEMA)
    found = nearest_vectors.top_products(table, table.where("vec_id % 20 = 0"), k=5, tree_vectors=40, query_block=3)
    assert {tuple(r) for r in found.collect()} == set().union(*(_best(vectors, i, 5) for i in vectors if i % 20 == 0))


def test_empty_tables_and_lengths_that_no_candidate_has(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1, 2], "x", "y"), (2, None, "x", "y"), (None, [1, 2], "x", "y"), (3, [1, None], "x", "y")], SCHEMA)
    other = spark.createDataFrame([(9, [1, 2, 3], "x", "y")], SCHEMA)
    for vectors, queries in ((empty, some), (some, empty), (empty, empty), (some, some), (some, other)):
        assert nearest_vectors.top_products(vectors, queries).count() == 0


def test_clustered_vectors_reach_few_cells():
    vectors = _clustered(4000, 32, 20, 4).astype(float)
    pivots = vectors[:200]
    away = np.linalg.norm(vectors[:, None] - pivots[None], axis=2)
    near = away.argmin(axis=1)
    used = np.unique(near)
    radius = [away[near == c, c].max() for c in used]
    norm = [(vectors[near == c] ** 2).sum(axis=1).max() for c in used]
    cells = nearest_vectors.Cells(used.tolist(), pivots, radius, norm, [1] * len(used))
    queries = vectors[::50]
    scores = queries @ vectors.T
    fifth = np.sort(scores, axis=1)[:, -5]
    reached = cells.reached(queries, fifth)
    assert reached.mean() < 0.2
    column = {c: k for k, c in enumerate(used)}
    assert all(reached[q, column[near[v]]] for q, v in zip(*np.nonzero(scores >= fifth[:, None])))
