"""Mining hard negatives: rows of another label that are nearly as close as true matches.

Candidates are dealt into blocks, and a block keeps its rows sorted by each dimension.
An anchor reads all these lists at once, from the top where its own component is positive
and from the bottom where it is negative, and scores each row that it meets. No unread
row can beat the product of the anchor with the last values read, the threshold. Once it
lies below what a window of scores already holds, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder, ship_package

#: Candidates in a block, and anchors that one task answers for a block.
BLOCK, ANCHORS = 8192, 1 << 16
#: Rows read from each list at first; each further reading takes ``FASTER`` times as many.
FIRST, FASTER = 32, 4


class SortedLists:
    """One block of candidates with a sorted list of its rows for every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        rising = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        # By the sign of the anchor's component: 0 reads falling values, 1 rising ones.
        self.rows = np.stack([rising[:, ::-1], rising])
        self.values = np.take_along_axis(self.vectors.T[None], self.rows, axis=2)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[np.ndarray]:
        """For each window (lowest and highest score) the ``k`` best allowed rows, ties to the smaller id.

        Whole numbers below 2**53 are exact, and so are the scores.
        """
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        weights, falling = anchor[used], (anchor[used] < 0).astype(int)
        scores = np.full(len(self.ids), np.nan)
        unread = np.ones(len(self.ids), bool)
        depth, step = 0, FIRST
        while True:
            end = min(depth + step, len(self.ids))
            met = np.zeros(len(self.ids), bool)
            met[self.rows[falling, used, depth:end]] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            scores[new] = self.vectors[new] @ anchor
            threshold = weights @ self.values[falling, used, end - 1]
            if end == len(self.ids) or not unread.any() or self._settled(scores, allowed, windows, k, threshold):
                break
            depth, step = end, step * FASTER
        return [self._best(scores, allowed, window, k) for window in windows]

    def _settled(self, scores: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int, threshold: float) -> bool:
        """Whether no unread row can enter any window's ``k`` best."""
        if any(threshold >= high for _, high in windows):
            return False
        for low, high in windows:
            held = np.count_nonzero(allowed & (scores > threshold) & (scores >= low) & (scores <= high))
            if threshold >= low and held < k:
                return False
        return True

    def _best(self, scores: np.ndarray, allowed: np.ndarray, window: tuple[float, float], k: int) -> np.ndarray:
        found = np.flatnonzero(allowed & (scores >= window[0]) & (scores <= window[1]))
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return np.stack([self.ids[found], scores[found].astype(np.int64)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _answer(lists: SortedLists, anchors: pa.RecordBatch, same_label: bool, k: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor row, positive id, positive score, found id, its score) of all anchors in one block."""
    vectors = _matrix(anchors.column("vector")).astype(np.float64)
    columns = (anchors.column(n).to_pylist() for n in ("anchor", "vec_id", "label", "positives"))
    for vector, anchor, own, label, positives in zip(vectors, *columns):
        if same_label:
            allowed, positives, windows = lists.ids != own, [{"id": None, "score": None}], [(-np.inf, np.inf)]
        else:
            allowed = (lists.labels != label) & (lists.ids != own)
            # Whole scores with window[0] * positive <= 100 * score <= window[1] * positive.
            windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives]
        for positive, found in zip(positives, lists.search(vector, allowed, windows, k)):
            for i, score in found.tolist():
                yield anchor, positive["id"], positive["score"], i, score


def _search(candidates: DataFrame, anchors: DataFrame, folder: str, same_label: bool, k: int, window: tuple[int, int] = (0, 0)) -> DataFrame:
    """Each anchor's ``k`` best rows of every block, of its own label or of all others.

    A task sees the candidates of a block first and then its anchors one batch at a time.
    """
    keys = ["size", "label"] if same_label else ["size"]
    # A frequent label fills many blocks; so do many anchors of one label.
    blocks = candidates.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    parts = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / ANCHORS).alias("parts"))
    # Stored, so that Spark knows how small it is and does not deal all rows of a length to one task.
    blocks.join(parts, keys).coalesce(1).write.parquet(folder)
    met = candidates.sparkSession.read.parquet(folder)
    row = F.xxhash64("vec_id", "vector")

    def every(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["at", "label", "vec_id", "vector", "anchor", "positives"]
    own = candidates.join(met, keys).withColumn("block", F.pmod(row, "blocks")).withColumn("part", every("parts")).withColumn("anchor", F.lit(None).cast("long"))
    own = own.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
    asked = anchors.join(met, keys).withColumn("part", F.pmod("anchor", "parts")).withColumn("block", every("blocks"))
    at = F.concat_ws(":", "size", "block", "part", *(["label"] if same_label else [])).alias("at")
    both = own.select(at, *columns[1:]).unionByName(asked.select(at, *columns[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, lists = None, [], None
        for batch in batches:
            at, is_anchor = np.array(batch.column("at").to_pylist()), batch.column("anchor").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            found = []
            for begin, end in zip([0, *cuts], [*cuts, len(at)]):
                some = batch.slice(begin, end - begin)
                if at[begin] != here:
                    here, held, lists = at[begin], [], None
                if not is_anchor[begin]:
                    held.append(some)
                    continue
                if lists is None and held:
                    ids, labels = (np.concatenate([b.column(n).to_numpy(zero_copy_only=False) for b in held]) for n in ("vec_id", "label"))
                    lists, held = SortedLists(ids, labels, np.concatenate([_matrix(b.column("vector")) for b in held])), []
                if lists is not None:
                    found += _answer(lists, some, same_label, k, window)
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["anchor", "positive_id", "positive_score", "vec_id", "score"]
    dealt = both.repartition("at").sortWithinPartitions("at", F.col("anchor").asc_nulls_first())
    return dealt.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Rows of other labels that score a little below an anchor's best rows of its own label.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of longs; scores are inner
    products. An anchor's ``positives`` best rows of its own label are its positives. For
    each, the ``negatives`` best rows of other labels count whose score lies between the two
    percentages ``window`` of the positive's score. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties go to the smaller vec_id. Rows with an anchor's own id are not its candidates.
    Rows with a null id, label, vector or component take no part, nor do empty
    vectors; vectors meet those of their own length only. Repeated rows count once. An
    anchor without positives, or without rows in the window, has no rows here.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hard-negatives")
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    vectors, anchors = (
        t.select("vec_id", "label", "vector", F.size("vector").alias("size")).where(whole).distinct() for t in (vectors, anchors)
    )
    anchors = anchors.withColumn("anchor", F.xxhash64("vec_id", "label", "vector"))
    vectors.write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    pair = F.struct(F.col("vec_id").alias("id"), "score")
    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    near = _first(_search(vectors, anchors.withColumn("positives", none), f"{folder}/near", True, positives), ["anchor"], positives)
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(pair)).alias("positives"))
    anchors.join(near, "anchor").write.parquet(f"{folder}/anchors")  # at most a few positives each
    anchors = spark.read.parquet(f"{folder}/anchors")
    found = _first(_search(vectors, anchors, f"{folder}/far", False, negatives, window), ["anchor", "positive_id", "positive_score"], negatives)
    return found.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of what all blocks found."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_negatives(spark, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, components in steps of 1/256.

    Every seventh row carries the next label instead of its own, as if mislabelled.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(finite).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))
