"""Scoring texts for toxicity with a small convolutional network.

A word's embedding is the mean of hashed rows: one for the word and one for each of its
beginnings, so that inflected and compound forms share what their stem teaches. Filters
of several widths slide over the embeddings, and the strongest answers of each filter
anywhere in the text decide. The network is trained with numpy on a bounded sample of
labelled texts in one task; scoring runs wherever the documents lie. Thresholds are set
for each language on texts that the network was not trained on.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.words import slices
from punctual.session import read_table, run_folder, ship_package

#: Rows of the embedding table, and numbers in an embedding.
BUCKETS, SIZE = 1 << 17, 8
#: Widths of the filters in words, and filters of each width.
WIDTHS, FILTERS = (1, 2, 3), 6
#: Answers that each filter passes on: its strongest and those that follow.
STRONGEST = 3
#: Letters in the beginnings of a word that have embeddings of their own.
STEMS = (3, 4, 5, 6, 7)
#: Labelled texts in the training sample, and the longest text taken into it, in bytes.
TRAINING_ROWS, TRAINING_BYTES = 10_000, 1 << 16
EPOCHS, BATCH, RATE = 3, 32, 0.05
#: One in so many of these serves to set the thresholds instead, by language where it has enough of each label.
HELD_BACK, ENOUGH = 5, 5
#: Words of a text that are convolved at a time.
PIECE = 1 << 17
#: Beginnings and words found in fewer training texts teach nothing that lasts.
LEAST_TEXTS = 5


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word's number, the index of each text's first word, and the distinct words.

    Words are runs of letters in lower case; a null text has none.
    """
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
    coded = lists.flatten().dictionary_encode()
    numbers, at = coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    nothing = pc.index(coded.dictionary, "").as_py()
    if nothing >= 0:  # what lies before the first letter or behind the last
        real = numbers != nothing
        at, numbers = np.concatenate([[0], np.cumsum(real)])[at], numbers[real]
    return numbers, at, coded.dictionary


def _hashed(words: pa.Array, mark: str) -> np.ndarray:
    return np.array([zlib.crc32(mark.encode() + word) % BUCKETS for word in words.cast(pa.binary()).to_pylist()], np.int32)


def _buckets(words: pa.Array) -> np.ndarray:
    """The embedding rows of each word: the word's own, then those of its beginnings; -1 for none."""
    rows = [_hashed(words, "")]
    letters = pc.utf8_length(words).to_numpy()
    for n in STEMS:
        stems = pc.utf8_slice_codeunits(words, 0, n).dictionary_encode()
        rows.append(np.where(letters >= n, _hashed(stems.dictionary, "-")[stems.indices.to_numpy()], np.int32(-1)))
    return np.stack(rows, axis=1)


class ToxicityNetwork:
    """Hashed embeddings, convolution filters, their strongest answers, and a weight for each of these."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        # The last row stands for "no row".
        self.table = np.append(rng.normal(0, 0.2, (BUCKETS, SIZE)), np.zeros((1, SIZE)), axis=0).astype(np.float32)
        # A column for each filter and each word that it covers, filters of one width and place side by side.
        self.filters = rng.normal(0, 0.5, (SIZE, FILTERS * sum(WIDTHS))).astype(np.float32)
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        signs = np.where(np.arange(len(self.bias)) % 3, 1, -1)
        self.out = np.tile(0.2 * signs, (STRONGEST, 1)).astype(np.float32)
        self.out_bias = np.full(1, -2, np.float32)
        self.thresholds: dict[str, float] = {}
        self.threshold = 0.5

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Mean embedding of each word from its table rows."""
        return self.table[rows].sum(axis=1) / (rows >= 0).sum(axis=1, keepdims=True).astype(np.float32)

    def strongest(self, words: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest sums of each filter over a text's words, and where they are (-1: nowhere).

        ``parts`` holds what each distinct word adds to each filter at each place. Behind
        the last word the filters see nothing. Long texts are read piece by piece.
        """
        best = np.full((STRONGEST, len(self.bias)), -np.inf, np.float32)
        places = np.full(best.shape, -1)
        for begin in range(0, len(words), PIECE):
            covered = parts[words[begin : begin + PIECE + max(WIDTHS) - 1]]
            n = min(PIECE, len(words) - begin)
            sums, column = np.empty((n, len(self.bias)), np.float32), 0
            for k, width in enumerate(WIDTHS):
                own = sums[:, k * FILTERS : (k + 1) * FILTERS]
                own[:] = covered[:n, column : column + FILTERS]
                for ahead in range(1, width):
                    column += FILTERS
                    seen = covered[ahead : ahead + n, column : column + FILTERS]
                    own[: len(seen)] += seen
                column += FILTERS
            top = np.argpartition(sums, -STRONGEST, axis=0)[-STRONGEST:] if n > STRONGEST else np.tile(np.arange(n)[:, None], len(self.bias))
            values = np.concatenate([best, np.take_along_axis(sums, top, axis=0)])
            order = np.argsort(-values, axis=0, kind="stable")[:STRONGEST]
            best = np.take_along_axis(values, order, axis=0)
            places = np.take_along_axis(np.concatenate([places, top + begin]), order, axis=0)
        return best, places

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words, at, distinct = split_words(texts)
        parts = self.embed(_buckets(distinct)) @ self.filters if len(distinct) else None
        sums = np.array([self.strongest(words[a:b], parts)[0] for a, b in zip(at, at[1:])]).reshape(-1, *self.out.shape)
        return _sigmoid((np.maximum(sums + self.bias, 0) * self.out).sum(axis=(1, 2)) + self.out_bias)

    def fit(self, texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> None:
        """Learn from texts and their labels (0 or 1) by gradient steps on small batches."""
        words, at, distinct = split_words(texts)
        if not len(words):
            return
        rows = _buckets(distinct)
        self._begin(rows, words, at, toxic)
        learned = {name: np.full_like(getattr(self, name), 1e-3) for name in ("table", "filters", "bias", "out", "out_bias")}
        rng = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            order = rng.permutation(len(toxic))
            for begin in range(0, len(order), BATCH):
                self._step([words[at[i] : at[i + 1]] for i in order[begin : begin + BATCH]], toxic[order[begin : begin + BATCH]], rows, learned)

    def set_thresholds(self, scores: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
        """Choose from which score on a text counts as toxic, for all languages and for each."""
        self.threshold = _best_threshold(scores, toxic, self.threshold)
        for language in {x for x in languages if x is not None}:
            own = languages == language
            if np.bincount(toxic[own], minlength=2).min() >= ENOUGH:
                self.thresholds[language] = _best_threshold(scores[own], toxic[own], self.threshold)

    def _begin(self, rows: np.ndarray, words: np.ndarray, at: np.ndarray, toxic: np.ndarray) -> None:
        """Start from how much likelier toxic texts are to hold a word or beginning than others.

        What too few texts hold is cleared and kept out of training.
        """
        texts = np.zeros((2, BUCKETS + 1))
        for a, b, kind in zip(at, at[1:], toxic):
            texts[kind, np.unique(rows[np.unique(words[a:b])])] += 1
        shares = (texts + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
        self.table[:, 0] = np.log(shares[1] / shares[0]) / 4
        self.filters[0, ::2] = 1
        self.known = texts.sum(axis=0) >= LEAST_TEXTS
        self.known[-1] = False
        self.table[~self.known] = 0

    def _step(self, texts: list[np.ndarray], toxic: np.ndarray, rows: np.ndarray, learned: dict) -> None:
        """One gradient step of the mean log loss; rates shrink with what a weight has learned (Adagrad)."""
        held, inverse = np.unique(np.concatenate(texts), return_inverse=True)
        ends = np.cumsum([len(t) for t in texts])
        embedded = self.embed(rows[held])
        parts = embedded @ self.filters
        found = [self.strongest(t, parts) for t in np.split(inverse, ends[:-1])]
        answers = np.maximum(np.array([sums for sums, _ in found]) + self.bias, 0)
        error = (_sigmoid((answers * self.out).sum(axis=(1, 2)) + self.out_bias) - toxic) / len(toxic)
        back = error[:, None, None] * self.out * (answers > 0)
        # How far each distinct word's part in each filter is to blame for the error.
        text, place, filter_ = np.nonzero(back)
        at = np.array([places for _, places in found])[text, place, filter_] + np.append(0, ends)[text]
        kind, share = filter_ // FILTERS, back[text, place, filter_]
        blame = np.zeros_like(parts)
        column = 0
        for k, width in enumerate(WIDTHS):
            for ahead in range(width):
                own = (kind == k) & (at + ahead < ends[text])
                np.add.at(blame.reshape(-1), inverse[at[own] + ahead] * blame.shape[1] + column + filter_[own] % FILTERS, share[own])
                column += FILTERS
        busy = np.flatnonzero(blame.any(axis=1))
        own = rows[held[busy]]
        each = np.repeat(blame[busy] @ self.filters.T / (own >= 0).sum(axis=1, keepdims=True), own.shape[1], axis=0)
        own = own.reshape(-1)
        each, own = each[self.known[own]], own[self.known[own]]
        if len(own):
            order = np.argsort(own, kind="stable")
            touched, first = np.unique(own[order], return_index=True)
            total = np.add.reduceat(each[order], first)
            learned["table"][touched] += total**2
            self.table[touched] -= RATE * total / np.sqrt(learned["table"][touched])
        for name, slope in (
            ("filters", embedded.T @ blame),
            ("bias", back.sum(axis=(0, 1))),
            ("out", (error[:, None, None] * answers).sum(axis=0)),
            ("out_bias", error.sum(keepdims=True)),
        ):
            learned[name] += slope**2
            setattr(self, name, (getattr(self, name) - RATE * slope / np.sqrt(learned[name])).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The threshold with the highest F1 score, halfway to the next lower score."""
    if not toxic.any():
        return otherwise
    order = np.argsort(-scores)
    ranked, right = scores[order], np.cumsum(toxic[order])
    f1 = 2 * right / (np.arange(1, len(ranked) + 1) + right[-1])
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # equal scores fall on the same side
    last = int(f1.argmax())
    return float((ranked[last] + (ranked[last + 1] if last + 1 < len(ranked) else 0)) / 2)


def _train(table: pa.Table) -> pa.Table:
    table = table.sort_by([("place", "ascending"), ("text", "ascending")]).combine_chunks()
    texts, toxic = table["text"].combine_chunks(), table["toxic"].to_numpy()
    back = np.arange(len(toxic)) % HELD_BACK == HELD_BACK - 1
    network = ToxicityNetwork()
    network.fit(texts.filter(pa.array(~back)), toxic[~back])
    if back.any():
        network.set_thresholds(network.scores(texts.filter(pa.array(back))), toxic[back], np.array(table["lang"].to_pylist(), object)[back])
    return pa.table({"network": [zlib.compress(pickle.dumps(network), 1)]})


def train(docs: DataFrame, labels: DataFrame, lang: str = "lang", training_rows: int = TRAINING_ROWS) -> ToxicityNetwork | None:
    """Fit a network on up to ``training_rows`` labelled texts of ``TRAINING_BYTES`` at most.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either are not used, and
    of contradicting labels 1 counts. Which texts are used depends on their ids alone.
    The languages in column ``lang`` serve to set thresholds, not to score. Where all
    labels are alike, or there are none, there is nothing to learn: the result is None.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "toxicity")
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(lang).cast("string").alias("lang"))
    texts = texts.where(F.octet_length("text") <= TRAINING_BYTES)
    # The sample is chosen by ids, so that texts outside it are never moved.
    chosen = texts.select("doc_id").join(known, "doc_id").distinct().withColumn("place", F.xxhash64("doc_id"))
    chosen = chosen.orderBy("place", "doc_id").limit(training_rows)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("place", "text", "lang", "toxic")
    sample.orderBy("place", "text").limit(training_rows).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    if sample.agg(F.count_distinct("toxic")).first()[0] < 2:
        return None
    sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_train, "network binary").write.parquet(f"{folder}/network")
    return pickle.loads(zlib.decompress(spark.read.parquet(f"{folder}/network").first()[0]))


def score(docs: DataFrame, network: ToxicityNetwork | None, lang: str = "lang") -> DataFrame:
    """How likely each document is toxic, judged by its whole text alone.

    Returns ``doc_id``, ``score`` (0 to 1), ``threshold`` (that of the document's language,
    or the common one where a language is null or has none) and ``toxic`` (whether the
    score reaches it), one row per input row. Null and empty texts are texts without
    words. Without a network all scores are 0 and no document is toxic.
    """
    spark = docs.sparkSession
    if network is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(1.0).alias("threshold"), F.lit(False).alias("toxic"))
    ship_package(spark)
    shared = spark.sparkContext.broadcast(zlib.compress(pickle.dumps(network), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(zlib.decompress(shared.value))
        for batch in slices(batches, "text"):
            scores = own.scores(batch.column("text")).astype(np.float64)
            thresholds = np.array([own.thresholds.get(x, own.threshold) for x in batch.column("lang").to_pylist()], np.float64)
            columns = [batch.column("doc_id"), pa.array(scores), pa.array(thresholds), pa.array(scores >= thresholds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "threshold", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    return rows.mapInArrow(run, f"doc_id {kind}, score double, threshold double, toxic boolean")


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels were left aside, for measuring accuracy.
    ``predicted`` asks for a score of 0.7 in every language; ``toxic`` follows the thresholds.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "threshold", "toxic"
    )
