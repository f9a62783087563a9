"""Exact search for the largest inner products with M-trees.

Vectors are dealt into cells, each around the nearest of some pivots, and the vectors
of a cell become one or more trees of pages. A page keeps a pivot, the radius that
covers all vectors below and the distance to the page above. With
``q.x = (|q|**2 + |x|**2 - d(q, x)**2) / 2``, a lower bound of the distance gives an
upper bound of the product. Pages are visited best first, until no bound reaches the
results held; the stored distances spare most computations. A query searches one tree
of its best cell first, and then only the trees of cells that can still reach what it found.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder, ship_package

PAGE, FANOUT = 1024, 16
#: Vectors in a tree, and queries that search it in one task.
TREE_VECTORS, QUERY_BLOCK = 8192, 4096
#: Pivots, and so cells; with their radii they are sent to all tasks. A larger cell has more trees.
MOST_CELLS = 1024
#: What tells a tree.
TREE = ["size", "cell", "tree"]


class MetricTree:
    """Pages of vectors with whole-numbered components, for exact top-k search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.norms = (self.vectors**2).sum(axis=1)
        self.pages: list[tuple] = []
        self.root = self._page(np.arange(len(ids)), None)
        del self.ids, self.vectors, self.norms  # the leaves have them

    def _page(self, rows: np.ndarray, above: np.ndarray | None) -> int:
        """Add the page of these rows and those below it; returns its number."""
        pivot = self.vectors[rows].mean(axis=0)
        away = np.sqrt(((self.vectors[rows] - pivot) ** 2).sum(axis=1))
        to_above = 0.0 if above is None else math.sqrt(((pivot - above) ** 2).sum())
        below = None
        if len(rows) > PAGE:
            seeds = self.vectors[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
            near = (self.norms[rows, None] - 2 * self.vectors[rows] @ seeds.T + (seeds**2).sum(axis=1)).argmin(axis=1)
            parts = [part for k in range(FANOUT) if len(part := rows[near == k])]
            if len(parts) == 1:  # equal vectors can't be told apart
                parts = np.array_split(rows, FANOUT)
            below = np.array([self._page(part, pivot) for part in parts])
        # The figures of a page's children lie together, so that one step bounds them all.
        children = None if below is None else np.array([self.pages[i][1:4] for i in below])
        # A leaf holds its vectors side by side, which spares gathering them for each query.
        held = (self.ids[rows], self.vectors[rows], self.norms[rows]) if below is None else None
        self.pages.append((pivot, away.max(), self.norms[rows].max(), to_above, held, away, below, children))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, own: int, k: int, least: float = -math.inf) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) other than ``own``, ties to the smaller id.

        Scores below ``least`` may be left out.
        """
        size = float(query @ query)
        best: list[tuple[int, int]] = []

        def bound(least_distance, norm):
            # Half a unit more than enough for rounding; scores are whole numbers.
            return (size + norm - np.maximum(least_distance, 0) ** 2) / 2 + 0.5

        def distance(page: tuple) -> float:
            return math.sqrt(((query - page[0]) ** 2).sum())

        def needed() -> float:
            return max(least, best[0][0]) if len(best) == k else least

        root = self.pages[self.root]
        queue = [(-math.inf, self.root, distance(root))]
        while queue:
            limit, number, away = heapq.heappop(queue)
            if -limit < needed():
                break
            _, _, _, _, rows, distances, below, children = self.pages[number]
            if below is None:
                ids, vectors, norms = rows
                if needed() > -math.inf:
                    # Distances to the pivot rule vectors out before any product is taken.
                    near = bound(np.abs(away - distances), norms) >= needed()
                    if 4 * np.count_nonzero(near) < len(near):
                        ids, vectors = ids[near], vectors[near]
                scores = vectors @ query
                scores[ids == own] = -np.inf
                if len(ids) > k:
                    some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    scores, ids = scores[some], ids[some]
                for at in np.lexsort((ids, -scores))[:k]:
                    if ids[at] == own:
                        continue
                    entry = (int(scores[at]), -int(ids[at]))
                    if len(best) < k or entry > best[0]:
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, entry)
                continue
            radius, norm, to_above = children.T
            for child in np.flatnonzero(bound(np.abs(away - to_above) - radius, norm) >= needed()):
                page = self.pages[below[child]]
                away_child = distance(page)
                upper = float(bound(away_child - page[1], page[2]))
                if upper >= needed():
                    heapq.heappush(queue, (-upper, int(below[child]), away_child))
        return [(score, -i) for score, i in sorted(best, reverse=True)]


class Cells:
    """The cells of vectors of one length: pivots, radii, greatest squared norms and numbers of trees."""

    def __init__(self, cell: list[int], pivots: np.ndarray, radius: list[float], norm: list[float], trees: list[int]):
        self.cell, self.trees = np.array(cell), np.array(trees)
        self.pivots, self.radius, self.norm = pivots[self.cell], np.array(radius), np.array(norm)

    def best(self, queries: np.ndarray) -> np.ndarray:
        """For each query the place of the cell whose pivot has the largest product with it."""
        return (queries @ self.pivots.T).argmax(axis=1)

    def reached(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which cells (columns) may hold a vector whose product with a query (rows) is ``least`` or more."""
        size, pivot_size = (queries**2).sum(axis=1)[:, None], (self.pivots**2).sum(axis=1)
        product = queries @ self.pivots.T
        away = np.sqrt(np.maximum(size - 2 * product + pivot_size, 0))
        by_angle = product + np.sqrt(size) * self.radius
        by_distance = (size + self.norm - np.maximum(away - self.radius, 0) ** 2) / 2
        # More than enough for rounding; scores are whole numbers.
        spare = 0.5 + 1e-12 * (size + self.norm + pivot_size)
        return np.minimum(by_angle, by_distance) + spare >= least[:, None]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Up to ``rows`` rows at a time whose vectors have one length: that length, the rows, their vectors."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for some in np.array_split(own, -(-len(own) // rows)):
                part = batch.take(pa.array(some))
                yield int(size), part, _matrix(part.column("vector")).astype(np.float64)


def _into_cells(pivots: dict[int, np.ndarray]):
    """Add to each vector the cell of its nearest pivot, the distance to it and the squared norm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, vectors in _by_length(batches, 2048):
            near, norms = pivots.get(size, np.zeros((1, size))), (vectors**2).sum(axis=1)
            away = norms[:, None] - 2 * vectors @ near.T + (near**2).sum(axis=1)
            cell = away.argmin(axis=1)
            away = np.sqrt(np.maximum(away[np.arange(len(cell)), cell], 0))
            new = [pa.array(cell.astype(np.int32)), pa.array(away), pa.array(norms)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "cell", "away", "norm"])

    return run


def _to_trees(cells: dict[int, Cells], first: bool):
    """Send each query to one tree of its best cell (``first``), or to all others that reach its ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max((int(c.trees.sum()) for c in cells.values()), default=1)
        for size, part, queries in _by_length(batches, 4096 if first else max(1, (1 << 16) // most)):
            if size not in cells:
                continue
            own = cells[size]
            query, at = np.arange(len(queries)), own.best(queries)
            tree = part.column("row").to_numpy() % own.trees[at]
            if not first:
                home = at, tree
                query, at = np.nonzero(own.reached(queries, part.column("least").to_numpy()))
                n = own.trees[at]
                query, at, tree = np.repeat(query, n), np.repeat(at, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                other = (at != home[0][query]) | (tree != home[1][query])
                query, at, tree = query[other], at[other], tree[other]
            new = [pa.array(own.cell[at].astype(np.int32)), pa.array(tree.astype(np.int32))]
            sent = part.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*sent.columns, *new], [*sent.schema.names, "cell", "tree"])

    return run


def _plant(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    tree = MetricTree(table["vec_id"].to_numpy(), _matrix(table["vector"]))
    return pa.table({**{n: pa.array([v.as_py()], v.type) for n, v in zip(TREE, key)}, "pages": [pickle.dumps(tree)]})


def _search(k: int):
    def run(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(trees) and len(queries):
            tree = pickle.loads(trees["pages"][0].as_py())
            vectors = _matrix(queries["vector"]).astype(np.float64)
            columns = (queries[n].to_pylist() for n in ("row", "vec_id", "least"))
            for vector, row, own, least in zip(vectors, *columns):
                found += [(row, own, i, score) for score, i in tree.search(vector, own, k, least)]
        columns = zip(*found) if found else ((), (), (), ())
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("row", "query_id", "vec_id", "score"), columns)})

    return run


def _pivots(vectors: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Up to ``n`` vectors, chosen by hash, by their length."""
    chosen: dict[int, list] = defaultdict(list)
    for size, vector in vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(n).select("size", "vector").collect():
        chosen[size].append(vector)
    return {size: np.unique(np.array(some, np.float64), axis=0) for size, some in chosen.items()}


def _answers(trees: DataFrame, asked: DataFrame, folder: str, k: int, query_block: int) -> DataFrame:
    """What each query finds in the trees it was sent to, written to ``folder``."""
    spark = trees.sparkSession
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    # A tree that many queries reach is searched by several tasks; one that none reaches, by none.
    asked.groupBy(*TREE).agg(F.ceil(F.count("*") / query_block).alias("blocks")).coalesce(1).write.parquet(f"{folder}/blocks")
    copies = trees.join(spark.read.parquet(f"{folder}/blocks"), TREE).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = asked.join(spark.read.parquet(f"{folder}/blocks"), TREE).withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    keys = (*TREE, "block")
    copies.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(
        _search(k), "row long, query_id long, vec_id long, score long"
    ).write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tree_vectors: int = TREE_VECTORS, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of longs below 2**20 in size.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query with fewer candidates gets them all. Rows with
    the query's own id are no candidates. Rows without an id or a vector, or with
    a null component, take no part; vectors meet those of their own length only.
    Repeated candidates each count; a repeated query is answered once.

    How many trees a query visits depends on the data: few where vectors lie in
    clusters, nearly all where they point in all directions alike. ``tree_vectors``
    is about how many vectors a tree has, ``query_block`` how many queries a task answers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "nearest-vectors")
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull) & (F.size("vector") > 0)
    vectors, queries = (t.select("vec_id", "vector", F.size("vector").cast("long").alias("size")).where(whole) for t in (vectors, queries))
    pivots = _pivots(vectors, min(MOST_CELLS, math.ceil(vectors.count() / tree_vectors)))
    vectors.mapInArrow(
        _into_cells(pivots), "vec_id long, vector array<long>, size long, cell int, away double, norm double"
    ).write.parquet(f"{folder}/cells")
    dealt = spark.read.parquet(f"{folder}/cells")
    n_trees = F.ceil(F.count("*") / tree_vectors).alias("trees")
    dealt.groupBy("size", "cell").agg(F.max("away"), F.max("norm"), n_trees).coalesce(1).write.parquet(f"{folder}/figures")
    figures = spark.read.parquet(f"{folder}/figures")
    by_size = defaultdict(list)
    for size, *figure in figures.collect():
        by_size[size].append(figure)
    cells = {}
    for size, rows in by_size.items():
        cell, radius, norm, trees = zip(*rows)
        cells[size] = Cells(cell, pivots.get(size, np.zeros((1, size))), radius, norm, trees)

    tree = F.pmod(F.xxhash64("vec_id", "vector"), "trees").cast("int")
    dealt.join(figures.select("size", "cell", "trees"), ["size", "cell"]).select(
        "size", "cell", tree.alias("tree"), "vec_id", "vector"
    ).groupBy(*TREE).applyInArrow(_plant, "size long, cell int, tree int, pages binary").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    none = F.lit(-math.inf)
    asked = queries.distinct().select("*", F.xxhash64("vec_id", "vector").alias("row"))
    sent = "vec_id long, vector array<long>, size long, row long, least double, cell int, tree int"
    first = _answers(trees, asked.withColumn("least", none).mapInArrow(_to_trees(cells, True), sent), f"{folder}/first", k, query_block)
    held = first.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    asked = asked.join(held, "row", "left").select("vec_id", "vector", "size", "row", F.coalesce("least", none).alias("least"))
    others = _answers(trees, asked.mapInArrow(_to_trees(cells, False), sent), f"{folder}/others", k, query_block)
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def similar_vectors(spark, tables_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
