"""The quality classifier in sessions and on labels that leave it little to learn from; rows made up here."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from punctual.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, bad int"


def _rows(n):
    return [(i, None if i == 7 else "buy now !!" if i % 3 == 0 else f"a calm sentence about river {i}", "en", None) for i in range(n)]


def test_scoring_after_the_session_observed_a_query(spark):
    docs = spark.createDataFrame(_rows(60), SCHEMA)
    seen = Observation()
    docs.observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 60
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(40)] + [(None, 1), (50, None)], LABELS)
    kept = {r.doc_id: r.kept for r in quality.judge(docs, quality.train(docs, labels)).collect()}
    assert len(kept) == 60 and all(kept[i] == (i % 3 != 0) for i in range(40, 60))


def test_nothing_to_learn_keeps_every_document(spark):
    docs = spark.createDataFrame(_rows(9), SCHEMA)
    for labels in ([], [(i, 0) for i in range(9)], [(i, 1) for i in range(9)], [(99, 1), (1, 0)]):
        model = quality.train(docs, spark.createDataFrame(labels, LABELS))
        assert model is None
        assert [r.kept for r in quality.judge(docs, model).collect()] == [True] * 9


def test_few_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, ""), (2, "word"), (None, None)], "doc_id long, text string").selectExpr(
        "*", "'en' as lang", "cast(null as string) as source"
    )
    model = quality.train(docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS))
    assert quality.judge(docs, model).count() == 3
    assert quality.judge(docs.where("false"), model).count() == 0
