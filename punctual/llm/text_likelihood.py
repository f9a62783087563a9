"""Document probabilities under a unigram model that sums over subword segmentations.

The model's vocabulary holds the training texts' words and, below them, the
pieces of a public subword vocabulary. The probability of a word is the sum over
all ways to read it: as a known word, or as any sequence of pieces. The forward
recursion over the lattice of pieces does that sum in log space. Word counts are
kept for each language; a text's own language stays unknown to the model, which
sums over the languages as well.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.chunks import chunked
from punctual.llm.words import mix, slices, text_bytes, word_bounds, word_hashes
from punctual.session import read_table, run_folder, ship_package

#: Words of up to so many bytes share lattices; longer ones are read on their own, see ``PieceLattice``.
LONGEST = 128
#: Positions of longer words whose pieces are looked up at once, and those between two rescalings.
AHEAD, RESCALED = 4096, 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LN10 = math.log(10)


def subword_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece vocabulary in its order, then all single bytes.

    Marks of word starts are dropped and A-Z become lower case, as in the texts.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = dict.fromkeys(
        model.id_to_piece(i).replace("▁", "").encode().lower()
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    found |= dict.fromkeys(bytes([b]) for b in range(256))
    return [p for p in found if p]


class PieceLattice:
    """Sums over the segmentations of many words at once.

    ``weights`` holds the natural logs of the pieces' probabilities, a column for
    each language, and ``stop`` those of a word's end; together they sum to one.
    A word of any length is summed over whole. Only ``expected_counts``, which the
    weights are learned from, reads words over ``LONGEST`` bytes in parts of that length.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray, stop: np.ndarray):
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            key = 0
            for byte in piece:
                key = (key * int(_STEP) + byte + 1) % (1 << 64)
            keys[i] = key
        order = np.argsort(keys)
        self.keys, self.index, self.stop = keys[order], order, stop
        self.weights = weights[order]
        self.longest = max(map(len, pieces))
        # Most pieces are found by their slot; a few share one and are searched for.
        self.slots = np.full(1 << 20, -1, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(self.keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(44)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's piece, or -1."""
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero((at >= 0) & (self.keys[at] != keys))
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _arcs(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Start, end, words and pieces of all arcs, by start. Words are rows of ``letters``."""
        width = letters.shape[1]
        for start in range(width):
            rows = np.flatnonzero(lengths > start)
            key = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(start + self.longest, width) + 1):
                inside = lengths[rows] >= end
                if not inside.all():
                    rows, key = rows[inside], key[inside]
                if not len(rows):
                    break
                key = key * _STEP + letters[rows, end - 1] + np.uint64(1)
                at = self._find(key)
                hit = np.flatnonzero(at >= 0)
                if len(hit):
                    yield start, end, rows[hit], at[hit]

    def _blocks(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Parts of words of like length as rows of letters, with the word each belongs to."""
        word, offset = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        parts = -(-lengths // LONGEST)
        if (parts > 1).any():
            word = np.repeat(word, parts)
            offset = LONGEST * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
        size = np.minimum(lengths[word] - offset, LONGEST)
        low = 0
        for width in (4, 6, 8, 10, 12, 16, 24, 48, LONGEST):
            own = np.flatnonzero((size > low) & (size <= width))
            low = width
            for some in np.array_split(own, max(1, len(own) * width // 1_000_000)):
                if len(some):
                    at = (starts[word[some]] + offset[some])[:, None] + np.arange(size[some].max())
                    yield word[some], data[np.minimum(at, len(data) - 1)].astype(np.uint64), size[some]

    def log_probability(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability by language, all its segmentations together."""
        total = np.tile(self.stop, (len(starts), 1))
        short = np.flatnonzero(lengths <= LONGEST)
        for word, letters, size in self._blocks(data, starts[short], lengths[short]):
            arcs = self._arcs(letters, size)
            total[short[word]] += self._forward(arcs, size)[np.arange(len(size)), size]
        # Words of like length advance together.
        long = np.flatnonzero(lengths > LONGEST)
        long = long[np.argsort(lengths[long], kind="stable")]
        for some in np.split(long, np.flatnonzero(np.diff(np.log2(lengths[long]).astype(int))) + 1):
            for rows in np.array_split(some, -(-len(some) // 64)) if len(some) else ():
                total[rows] += self._forward_long(data, starts[rows], lengths[rows])
        return total

    def _forward_long(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The forward recursion along long words, in memory that doesn't grow with their length.

        Each position hands its sum on to the ends of the pieces that begin there. Sums are
        kept as plain numbers and rescaled every few positions.
        """
        n, reach, languages = len(starts), self.longest, len(self.stop)
        weights = np.vstack([np.exp(self.weights), np.zeros(languages)])  # the last row stands for no piece
        out, scale = np.empty((n, languages)), np.zeros((n, languages))
        step = max(RESCALED, AHEAD // n)
        sums = np.zeros((n, step + reach + 1, languages))
        sums[:, 0] = 1
        for begin in range(0, int(lengths.max()) + 1, step):
            at = begin + np.arange(step + reach)
            letters = data[np.minimum(starts[:, None] + at, len(data) - 1)].astype(np.uint64) + np.uint64(1)
            key, pieces = np.zeros((n, step), np.uint64), np.empty((n, step, reach), np.int64)
            for k in range(reach):
                key = key * _STEP + letters[:, k : k + step]
                pieces[:, :, k] = self._find(key.ravel()).reshape(n, step)
            pieces[at[:step, None] + np.arange(1, reach + 1) > lengths[:, None, None]] = -1
            for k in range(step):
                if k % RESCALED == 0:
                    most = sums[:, k : k + reach + 1].max(axis=1)
                    most[most == 0] = 1
                    sums[:, k : k + reach + 1] /= most[:, None]
                    scale += np.log(most)
                for row in np.flatnonzero(lengths == begin + k):
                    with np.errstate(divide="ignore"):
                        out[row] = np.log(sums[row, k]) + scale[row]
                sums[:, k + 1 : k + reach + 1] += sums[:, k, None] * weights[pieces[:, k]]
            sums[:, : reach + 1] = sums[:, step:].copy()
            sums[:, reach + 1 :] = 0
        return out

    def _forward(self, arcs: Iterable[tuple], size: np.ndarray) -> np.ndarray:
        reached = np.full((len(size), size.max() + 1, len(self.stop)), -np.inf)
        reached[:, 0] = 0
        for start, end, rows, at in arcs:
            reached[rows, end] = np.logaddexp(reached[rows, end], reached[rows, start] + self.weights[at])
        return reached

    def expected_counts(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, present: np.ndarray
    ) -> np.ndarray:
        """How often each piece is used in the words of each language, over all segmentations.

        ``present`` tells which words a language has. The lattice has one column of weights.
        """
        counts = np.zeros((len(self.keys), present.shape[1]))
        for word, letters, size in self._blocks(data, starts, lengths):
            arcs = list(self._arcs(letters, size))
            ahead = self._forward(arcs, size)[:, :, 0]
            rows = np.arange(len(size))
            whole = ahead[rows, size]
            behind = np.full_like(ahead, -np.inf)
            behind[rows, size] = 0
            for start, end, own, at in reversed(arcs):
                through = self.weights[at, 0] + behind[own, end]
                behind[own, start] = np.logaddexp(behind[own, start], through)
                used = np.exp(ahead[own, start] + through - whole[own])
                for k in range(present.shape[1]):
                    counts[:, k] += np.bincount(at, used * present[word[own], k], len(counts))
        out = np.zeros_like(counts)
        out[self.index] = counts
        return out


@dataclass
class TextModel:
    """A stored table of words and, of bounded size, totals and piece weights.

    ``words`` has each word's hash, its count ``n`` in all texts and ``weights``,
    the natural logs of its probability in each language. The totals have one
    number per language and, last, one for all texts.
    """

    words: DataFrame | None
    n_tokens: np.ndarray
    n_types: np.ndarray
    n_texts: np.ndarray
    discount: float
    lattice: PieceLattice

    def weigh(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log probabilities of words by language, from their counts and spellings.

        What the discount takes off a language's counts goes to the counts in all
        texts, and what it takes off those goes to the words as spelled by pieces.
        """
        off = np.where(self.n_tokens > 0, self.discount * self.n_types / np.maximum(self.n_tokens, 1), 1.0)
        with np.errstate(divide="ignore"):
            seen = np.log(np.maximum(counts - self.discount, 0) / np.maximum(self.n_tokens, 1))
            general = np.logaddexp(seen[:, -1:], np.log(off[-1]) + spelled)
            return np.logaddexp(seen[:, :-1], np.log(off[:-1]) + general)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, bounds = word_hashes(part.column("text"), lower=True)
        language = np.repeat(part.column("language").to_numpy(), np.diff(bounds))
        data, at = text_bytes(part.column("text"))
        starts, ends = word_bounds(data, at)
        for k in np.unique(language):
            own = np.flatnonzero(language == k)
            found, first, n = np.unique(hashes[own], return_index=True, return_counts=True)
            first = own[first]
            words = _words_at(data, starts[first], (ends - starts)[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), words, pa.array(np.full(len(n), k, np.int32)), pa.array(n)],
                ["hash", "word", "language", "n"],
            )


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _words_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_lower(data[places]))]
    )


def train(docs: DataFrame, pieces: list[bytes], languages: int = 15, passes: int = 2) -> TextModel:
    """Learn word counts and piece weights from all texts of ``docs``.

    Counts are kept for each of the ``languages`` most frequent values of
    ``lang`` and for the other texts together. The vocabulary's order gives its
    pieces their first weights, one over the rank. Each of the ``passes`` over
    the distinct training words then sets them to the pieces' expected share in
    all segmentations, in the last pass by language. Words seen once and twice decide how much is taken off
    each word's count for unseen words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "text-model")
    n_texts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    language = F.lit(len(n_texts))
    for k, row in enumerate(n_texts):
        language = F.when(F.col("lang").eqNullSafe(F.lit(row[0])), k).otherwise(language)
    n_texts = [row[1] for row in n_texts]
    n_texts = np.array([*n_texts, docs.count() - sum(n_texts)])
    counts = [f"n{k}" for k in range(len(n_texts))]
    docs.select("text", language.alias("language")).mapInArrow(
        _count_words, "hash long, word binary, language int, n long"
    ).groupBy("hash", "word").agg(
        *(F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(counts))
    ).write.parquet(f"{folder}/counted")
    words = spark.read.parquet(f"{folder}/counted").withColumn("n", sum(F.col(c) for c in counts))
    counts.append("n")
    n_texts = np.append(n_texts, n_texts.sum())
    *totals, once, twice = words.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in counts),
        *(F.count_if(F.col(c) > 0) for c in counts),
        F.count_if(F.col("n") == 1),
        F.count_if(F.col("n") == 2),
    ).first()
    n_tokens, n_types = np.array(totals).reshape(2, -1)

    first = 1 / np.arange(2.0, len(pieces) + 2)
    lattice = PieceLattice(pieces, np.log(first / first.sum() * 0.7)[:, None], np.log([0.3]))
    for last in [False] * (passes - 1) + [True]:
        present = counts[:-1] if last else counts[-1:]

        def expect(batches, lattice=lattice, present=present) -> Iterator[pa.RecordBatch]:
            used = np.zeros((len(lattice.keys), len(present)))
            for batch in batches:
                data, at = text_bytes(batch.column("word"))
                has = np.stack([batch.column(c).to_numpy() > 0 for c in present], axis=1)
                used += lattice.expected_counts(data, at[:-1], np.diff(at), has)
            piece, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(used[piece, language])], ["piece", "language", "n"]
            )

        # At most one row for each piece and language comes back.
        rows = (
            words.select("word", *present)
            .mapInArrow(expect, "piece long, language long, n double")
            .groupBy("piece", "language")
            .agg(F.sum("n"))
            .collect()
        )
        share = np.full((len(pieces), len(present)), 0.1)
        for piece, k, n in rows:
            share[piece, k] += n
        ends = (n_types[:-1] if last else n_types[-1:]) + 1
        total = share.sum(axis=0) + ends
        lattice = PieceLattice(pieces, np.log(share / total), np.log(ends / total))

    discount = once / (once + 2 * twice) if once and twice else 0.5
    model = TextModel(None, n_tokens + n_texts, n_types + (n_texts > 0), n_texts, discount, lattice)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("word"))
            spelled = model.lattice.log_probability(data, at[:-1], np.diff(at))
            n = np.stack([batch.column(c).to_numpy() for c in counts], axis=1)
            weights = model.weigh(n, spelled).astype(np.float32)
            offsets = np.arange(len(n) + 1, dtype=np.int32) * weights.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(weights.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("n"), lists], ["hash", "n", "weights"]
            )

    words.mapInArrow(weigh, "hash long, n long, weights array<float>").write.parquet(f"{folder}/weighed")
    return replace(model, words=spark.read.parquet(f"{folder}/weighed"))


def _asked_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    found = [np.unique(word_hashes(p.column("text"), lower=True)[0]) for p in _parts(table)]
    found = np.unique(np.concatenate(found)).view(np.int64)
    return pa.table({"chunk": np.full(len(found), key[0].as_py(), np.int32), "hash": found})


def _parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return slices(table.combine_chunks().to_batches(), "text")


def _scores(model: TextModel):
    n_tokens, n_types, n_texts = model.n_tokens[-1], model.n_types[-1], model.n_texts
    prior = np.log((n_texts[:-1] + 1) / (n_texts[:-1] + 1).sum())

    def base_of(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 1) / (n_tokens + n_types + 1))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table, counted: pa.Table) -> pa.Table:
        hashes = counted["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes = np.append(hashes[order], np.uint64(0))
        counts = np.append(counted["n"].to_numpy()[order], 0)
        weights = np.zeros((len(hashes), len(prior)), np.float32)
        if len(order):
            weights[:-1] = counted["weights"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
        end = model.weigh(n_texts[None, :], model.lattice.stop[None, :])
        out = []
        for part in _parts(table):
            words, at = word_hashes(part.column("text"), lower=True)
            distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
            found = np.searchsorted(hashes[:-1], distinct)
            known = hashes[found] == distinct
            n, by_language = np.where(known, counts[found], 0), weights[found].astype(np.float64)
            data, bounds = text_bytes(part.column("text"))
            starts, ends = (x[first[~known]] for x in word_bounds(data, bounds))
            spelled = model.lattice.log_probability(_lower(data), starts, ends - starts)
            by_language[~known] = model.weigh(np.zeros((len(starts), len(n_texts))), spelled)
            size = np.diff(at)
            owner = np.repeat(np.arange(len(size)), size)

            def total(x: np.ndarray) -> np.ndarray:
                return np.bincount(owner, x[which], len(size))

            score = np.stack([total(x) for x in by_language.T], axis=1) + end + prior
            out.append(
                pa.table(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": size + 1,
                        "n_known": total(n > 0).astype(np.int64) + int(n_texts[-1] > 0),
                        "base_score": total(base_of(n)) + base_of(n_texts[-1]),
                        "score": np.logaddexp.reduce(score, axis=1) / _LN10,
                    }
                )
            )
        return pa.concat_tables(out)

    return run


def score(docs: DataFrame, model: TextModel) -> DataFrame:
    """The log10 probability of each whole text under the model.

    The languages of the training texts are summed over, weighted by their share.
    Tokens are a text's words, split at ASCII white space with A-Z in lower
    case, and one end. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``base_score`` (add-one smoothed word counts, for comparison)
    and ``score``, one row per input row. Null, empty and blank texts are an end
    alone; null and repeated ids pass through; other columns are ignored.

    Each chunk of texts asks once for the count of each of its words.
    """
    ship_package(docs.sparkSession)
    chunks = chunked(docs)
    asked = chunks.groupBy("chunk").applyInArrow(_asked_words, "chunk int, hash long")
    counted = asked.join(model.words, "hash").select("chunk", "hash", "n", "weights")
    return (
        chunks.groupBy("chunk")
        .cogroup(counted.groupBy("chunk"))
        .applyInArrow(_scores(replace(model, words=None)), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    )


def held_out(doc_id: str) -> Column:
    """One document in seven, by the CRC-32 of its id as text, is kept from training."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 7 == 2


def document_likelihood(spark, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Train on six sevenths of all documents and score every one.

    ``vocabulary`` is a sentencepiece model; the default is ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out("doc_id")), subword_pieces(vocabulary))
    return score(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.n_tokens[-1])).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
