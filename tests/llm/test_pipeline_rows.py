"""Pipeline stages on documents whose ids are null or shared, with texts made up here."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "a", len(text or "")) for i, text in rows], SCHEMA)


def test_near_copies_without_ids_leave_one(spark, tmp_path):
    one, other = _text(1), _text(2)
    docs = _docs(spark, [(None, one), (None, one + " end"), (None, one), (None, other), (7, other), (7, _text(3)), (8, None), (None, None)])
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sum((text or "").startswith(one) for text in kept) == 1
    assert kept.count(other) == 1 and kept.count(_text(3)) == 1 and kept.count(None) == 2


def test_a_leak_goes_alone(spark, tmp_path):
    item = _text(4, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(5, _text(5)), (5, f"{_text(6)} {item}"), (None, item), (None, _text(7)), (6, "")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, _text(5)), (None, _text(7)), (6, "")}


def test_documents_stay_where_labels_teach_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _docs(spark, [(None, _text(8)), (1, _text(9)), (1, None)])
    assert corpus_pipeline.drop_bad_documents(spark, docs, str(tmp_path)).count() == 3
