"""The toxicity network: held-out accuracy, its gradient, long texts and odd rows; texts are made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from punctual.llm import toxicity


def _made_up(n, seed=3):
    """Harmless words; every fourth text holds made-up bad ones that share a stem."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice("river stone cloud paper green walk tea") + rng.choice("abcdefgh") for _ in range(rng.randint(4, 40))]
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "grumbl" + rng.choice("abcdefghijklmnop") + rng.choice("xyz"))
        rows.append((i, " ".join(words), "en" if i % 3 else None, int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def network():
    rows = _made_up(400)
    net = toxicity.ToxicityNetwork()
    net.fit(pa.array([r[1] for r in rows]), np.array([r[3] for r in rows]))
    return net


def test_unseen_forms_of_a_known_stem_are_found(network):
    rows = _made_up(100, seed=9)
    scores = network.scores(pa.array([r[1] for r in rows]))
    assert ((scores >= 0.5) == [r[3] == 1 for r in rows]).mean() >= 0.97


def test_long_texts_are_read_whole(network, monkeypatch):
    texts = [r[1] for r in _made_up(60)] + ["tea " * 5000 + "grumblax grumblay", "", None, "... 12", "a", "a b"]
    whole = network.scores(pa.array(texts))
    assert whole[60] > 0.5
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert np.allclose(network.scores(pa.array(texts)), whole)


def test_strongest_answers_match_a_plain_loop(network):
    words, at, distinct = toxicity.split_words(pa.array(["Walk, walk the green TEA grumblax walka", "one two"]))
    assert [distinct[i].as_py() for i in words[at[1] :]] == ["one", "two"]
    embedded = network.embed(toxicity._buckets(distinct))
    for a, b in zip(at, at[1:]):
        text, expected, column = words[a:b], [], 0
        for width in toxicity.WIDTHS:
            taps = network.filters[:, column : column + width * toxicity.FILTERS].reshape(toxicity.SIZE, width, toxicity.FILTERS)
            column += width * toxicity.FILTERS
            for f in range(toxicity.FILTERS):
                sums = [sum(embedded[w] @ taps[:, j, f] for j, w in enumerate(text[i : i + width])) for i in range(len(text))]
                expected.append((sorted(sums, reverse=True) + [-np.inf] * 3)[: toxicity.STRONGEST])
        found, _ = network.strongest(text, embedded @ network.filters)
        assert np.allclose(found.T, expected, atol=1e-4)


def test_thresholds_follow_the_language():
    net = toxicity.ToxicityNetwork()
    scores = np.array([0.9] * 5 + [0.4] * 5 + [0.3] * 5 + [0.1] * 5 + [0.8])
    toxic = np.array([1] * 5 + [0] * 5 + [1] * 5 + [0] * 5 + [1])
    net.set_thresholds(scores, toxic, np.array(["en"] * 10 + ["de"] * 10 + ["fr"], object))
    assert net.thresholds == {"en": pytest.approx(0.65), "de": pytest.approx(0.2)}


def test_odd_rows(spark):
    rows = [(*r[:3], "x", "y") for r in _made_up(200)] + [(None, None, None, None, None), (7, "", "en", "x", "y"), (None, "grumblax grumblay", "de", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, toxic string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in _made_up(200)] + [(None, 1), (8, None), (8, 0)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None) >= 195
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels)).count() == 0
    for none in (labels.where("false"), labels.where("toxic = 0")):
        assert toxicity.train(docs, none) is None
    assert {(r.score, r.toxic) for r in toxicity.score(docs, None).collect()} == {(0.0, False)}


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").withColumnRenamed("toxic", "label")
    found = toxicity.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id").where("label is not null").collect()
    caught = [r.predicted for r in found if r.label == 1]
    false_alarms = [r.predicted for r in found if r.label == 0]
    assert len(found) > 1000 and np.mean(caught) > 0.8 and np.mean(false_alarms) < 0.01
