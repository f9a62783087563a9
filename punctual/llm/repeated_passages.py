"""Removal of long passages that repeat across documents, by difference-cover anchors.

A difference cover modulo a period holds, for every remainder, two elements that
differ by it. So any two equal runs of words, wherever they start, have an offset
below the period at which both positions lie in the cover. Hashing short anchors
at cover positions alone finds every long match; the passages around shared
anchors are then compared in full length.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.chunks import chunked
from punctual.llm.words import sequence_hashes, slices, word_hashes
from punctual.session import read_table, ship_package

#: Difference covers by period, smallest for each.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
_LAST = np.iinfo(np.int64).max


def _ids(part: pa.RecordBatch) -> np.ndarray:
    """Document ids; a missing one counts as the largest."""
    return part.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)


def _runs(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and which of them lie within one text."""
    hashes = sequence_hashes(words, length)
    inside = np.zeros(len(words) + 1, np.int32)
    ends = at[1:] - length + 1
    some = ends > at[:-1]
    np.add.at(inside, at[:-1][some], 1)
    np.add.at(inside, ends[some], -1)
    return hashes, np.cumsum(inside)[: len(hashes)] > 0


def _distinct(hashes: np.ndarray, ids: np.ndarray):
    """Distinct hashes with the smallest and largest id of each."""
    if not len(hashes):
        return hashes, ids, ids
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    return hashes[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def _is_in(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Index in sorted ``found`` of each hash, or -1."""
    if not len(found):
        return np.full(len(hashes), -1)
    at = np.searchsorted(found, hashes)
    at[at == len(found)] = 0
    return np.where(found[at] == hashes, at, -1)


class _Cover:
    """Anchor positions for passages of ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.period = max(p for p in COVERS if p <= max(1, 2 * length // 3))
        self.anchor = length - self.period + 1
        self.member = np.isin(np.arange(self.period), COVERS[self.period])

    def anchors(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the cover, counted from each text's start, and their hashes."""
        hashes, inside = _runs(words, at, self.anchor)
        own = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
        places = np.flatnonzero(inside & self.member[own[: len(hashes)] % self.period])
        return places, hashes[places]

    def around(self, places: np.ndarray, n: int) -> np.ndarray:
        """Which of ``n`` starts have one of these anchors less than a period ahead."""
        marks = np.zeros(n + self.period + 1, np.int32)
        np.add.at(marks, np.maximum(places - self.period + 1, 0), 1)
        np.add.at(marks, np.minimum(places, n) + 1, -1)
        return np.cumsum(marks)[:n] > 0


def _texts(table: pa.Table):
    """Slices of a chunk with their words' hashes and texts' bounds."""
    for part in slices(table.combine_chunks().to_batches(), "text"):
        yield part, *word_hashes(part.column("text"))


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    hashes = [x for x, _ in found] or [np.zeros(0, np.uint64)]
    ids = [y for _, y in found] or [np.zeros(0, np.int64)]
    return np.concatenate(hashes), np.concatenate(ids)


def _anchors_of_chunk(length: int):
    cover = _Cover(length)

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = []
        for part, words, at in _texts(table):
            places, hashes = cover.anchors(words, at)
            found.append((hashes, np.repeat(_ids(part), np.diff(at))[places]))
        hashes, low, high = _distinct(*_joined(found))
        chunk = np.full(len(hashes), key[0].as_py(), np.int32)
        return pa.table({"chunk": chunk, "hash": hashes.view(np.int64), "several": low != high})

    return run


def _passages_of_chunk(length: int):
    cover = _Cover(length)

    def run(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.sort(shared["hash"].to_numpy().view(np.uint64))
        found = []
        for part, words, at in _texts(table) if len(known) else ():
            places, hashes = cover.anchors(words, at)
            places = places[_is_in(hashes, known) >= 0]
            passages, inside = _runs(words, at, length)
            chosen = inside & cover.around(places, len(passages))
            found.append((passages[chosen], np.repeat(_ids(part), np.diff(at))[: len(passages)][chosen]))
        hashes, low, high = _distinct(*_joined(found))
        chunk = np.full(len(hashes), key[0].as_py(), np.int32)
        return pa.table({"chunk": chunk, "hash": hashes.view(np.int64), "low": low, "high": high})

    return run


def _kept_of_chunk(length: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table, repeated: pa.Table) -> pa.Table:
        known = repeated["hash"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, first = known[order], repeated["first"].to_numpy()[order]
        out = []
        for part, words, at in _texts(table):
            passages, inside = _runs(words, at, length)
            seen = _is_in(passages, known)
            ids = np.repeat(_ids(part), np.diff(at))
            gone = np.zeros(len(words) + 1, np.int32)
            if len(known) and len(passages):
                starts = np.flatnonzero(inside & (seen >= 0) & (first[seen] < ids[: len(passages)]))
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + length, -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = np.r_[0, np.cumsum(keep)]
            texts = []
            for text, a, b in zip(part.column("text").cast(pa.binary()).to_pylist(), at, at[1:]):
                own = (text or b"").split()
                texts.append(b" ".join(own if kept[b] - kept[a] == b - a else compress(own, keep[a:b])))
            n = np.diff(at)
            out.append(
                pa.table(
                    {
                        "doc_id": part.column("doc_id"),
                        "text": pa.array(texts, pa.binary()).cast(pa.string()),
                        "n_words": n,
                        "n_removed": n - np.diff(kept[at]),
                    }
                )
            )
        return pa.concat_tables(out) if out else _EMPTY

    return run


_EMPTY = pa.table(
    {
        "doc_id": pa.array([], pa.int64()),
        "text": pa.array([], pa.string()),
        "n_words": pa.array([], pa.int64()),
        "n_removed": pa.array([], pa.int64()),
    }
)


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the passages that a document with a smaller doc_id has as well.

    Words are runs of anything but ASCII white space, compared as they are. Each
    word goes that lies in a run of ``length`` words which also occurs in a
    document with a smaller id; runs are judged on the texts as they came in.
    The first document that has a passage keeps it.

    Returns ``doc_id``, ``text`` (the kept words, joined by one space),
    ``n_words`` and ``n_removed``, one row per input row. A null, empty or blank
    text gives an empty text with no words. A null doc_id counts as the largest;
    rows that share an id, or have none, never remove anything from each other.
    Other columns are ignored.

    The texts are dealt into chunks once. A chunk asks once for each distinct
    anchor or passage, so that one which most documents share costs as many rows
    as there are chunks.
    """
    ship_package(docs.sparkSession)
    chunks = chunked(docs)
    same = Window.partitionBy("hash")
    anchors = chunks.groupBy("chunk").applyInArrow(
        _anchors_of_chunk(length), "chunk int, hash long, several boolean"
    )
    shared = (
        anchors.withColumn("n", F.count("*").over(same))
        .withColumn("any", F.max("several").over(same))
        .where("n > 1 or any")
        .select("chunk", "hash")
    )
    passages = (
        chunks.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(_passages_of_chunk(length), "chunk int, hash long, low long, high long")
    )
    repeated = (
        passages.withColumn("first", F.min("low").over(same))
        .where("first < high")
        .select("chunk", "hash", "first")
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(repeated.groupBy("chunk"))
        .applyInArrow(_kept_of_chunk(length), "doc_id long, text string, n_words long, n_removed long")
    )


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated passages of 50 words, as a digest."""
    kept = without_repeated_passages(read_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
