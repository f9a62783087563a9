"""Probabilities of words and whole texts, against plain recursions over all segmentations."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from punctual.llm import text_likelihood

PIECES = [b"ab", b"abc", "\u6771\u4eac".encode(), b"abcabcabcabcabcabcabc", *(bytes([i]) for i in range(256))]


def _log_sum(word: bytes, weights: dict[bytes, float]) -> float:
    """Natural log of the sum over all segmentations."""
    longest = max(map(len, weights))
    reached = [0.0]
    for end in range(1, len(word) + 1):
        terms = [reached[s] + weights[word[s:end]] for s in range(max(0, end - longest), end) if word[s:end] in weights]
        top = max(terms)
        reached.append(top + math.log(sum(math.exp(t - top) for t in terms)))
    return reached[-1]


def test_words_of_any_length_are_summed_over_whole():
    rng = random.Random(3)
    sizes = [1, 5, 127, 128, 129, 130, 141, 200, 255, 256, 257, 4095, 4096, 4097, 9000]
    words = [bytes(rng.choice(b"abc") for _ in range(n)) for n in sizes]
    words += [b"abc" * 60, b"z" * 5000, "\u6771\u4eac\u90fd".encode() * 50] + [b"abcab" * 40] * 100
    share = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T * 0.7
    share[:, 1] = np.where(np.arange(len(PIECES)) > 100, 1e-12, share[:, 1])
    lattice = text_likelihood.PieceLattice(PIECES, np.log(share), np.log([0.3, 0.2]))
    lengths = np.array([len(w) for w in words])
    found = lattice.log_probability(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
    for k, stop in enumerate((0.3, 0.2)):
        weights = dict(zip(PIECES, np.log(share[:, k])))
        assert found[:, k] == pytest.approx([_log_sum(w, weights) + math.log(stop) for w in words], rel=1e-9)


def test_scores_of_whole_texts_equal_a_plain_computation(spark):
    texts = ["ab abc the ab", "the the end", "abc x", None, "The ab"]
    train = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = text_likelihood.train(train, PIECES, languages=1)
    asked = ["the ab", "abcab " + "abc" * 100, "q" * 300 + " the", "", None, "\u6771\u4eac" * 40]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(asked)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.score for r in text_likelihood.score(docs, model).collect()}

    lattice = model.lattice
    order = np.argsort(lattice.index)
    counts = Counter(w for t in texts for w in (t or "").lower().encode().split())
    n_tokens, n_types = sum(counts.values()) + len(texts), len(counts) + 1
    off = model.discount * n_types / n_tokens
    # One language has all the texts; the share of the others, which have none, is one in seven.
    for i, text in enumerate(asked):
        by_language = []
        for k, prior in enumerate((6 / 7, 1 / 7)):
            weights = dict(zip(PIECES, lattice.weights[order][:, k]))
            total = math.log(prior)
            for word in [*(text or "").encode().split(), None]:
                n = len(texts) if word is None else counts[word]
                spelled = lattice.stop[k] + (0 if word is None else _log_sum(word, weights))
                seen = max(n - model.discount, 0) / n_tokens
                general = np.logaddexp(math.log(seen) if seen else -math.inf, math.log(off) + spelled)
                own = np.logaddexp(math.log(seen) if seen else -math.inf, math.log(off) + general)
                total += general if k else own
            by_language.append(total)
        assert found[i] == pytest.approx(np.logaddexp(*by_language) / math.log(10), rel=1e-5)
