"""Corpus operators on small rows made up here, against brute force, round trips and odd input."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from punctual.llm import (
    decontamination,
    mixture,
    near_duplicates,
    nearest_vectors,
    page_text,
    quality,
    repeated_passages,
    shards,
    text_likelihood,
    web_archives,
)
from punctual.llm.graph import connected_components
from punctual.llm.words import word_hashes
from punctual.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, chunk string, row string"


def _prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("lorem ipsum dolor sit amet et in ut sed do".split()) + str(rng.randrange(60)) for _ in range(n)]


def _texts() -> list[tuple]:
    """Ids and texts: near copies, shared passages, ties, nulls, blanks, one long text, one long word."""
    rng = random.Random(5)
    base, passage = _prose(rng, 120), _prose(rng, 70)
    rows = [(i, " ".join(base[: 100 + i % 20] + _prose(rng, i % 7))) for i in range(30)]
    rows += [(100 + i, " ".join(_prose(rng, 40) + passage[i:] + _prose(rng, 30))) for i in range(12)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One"), (204, "one"), (205, "é   É"), (206, "x" * 300_000)]
    rows += [(207, " ".join(_prose(rng, 20_000))), (208, rows[0][1].upper()), (209, rows[0][1]), (None, rows[0][1]), (None, None)]
    rows += [(100, rows[30][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][k % 3], "x", "y") for k, (i, t) in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_word_hashes_tell_words_apart():
    texts = ["a b  c", "", None, "The  the\nx", "c" * 2_500_000 + " a b", " z", "é é a\x0bb"]
    hashes, at = word_hashes(pa.array(texts))
    words = [w for t in texts for w in _words(t)]
    assert len(words) == len(hashes) and at.tolist() == np.cumsum([0, *(len(_words(t)) for t in texts)]).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (60, 61), (5, 5), (80, 80), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {**{i: 0 for i in [*range(41), 100]}, 60: 60, 61: 60, 80: 80}


@pytest.mark.parametrize("length, task_shingles", [(2, None), (5, None), (2, 300), (5, 1000)])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, length, task_shingles):
    if task_shingles:
        # Groups of candidates are then too large for one task.
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", task_shingles)
    rows, sets = _texts(), []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = defaultdict(lambda: None)
    for (i, _), g in zip(rows, group):
        if i is not None:
            first[g] = i if first[g] is None else min(first[g], i)
    expected = Counter((i, len(s), first[g], i == first[g]) for (i, _), s, g in zip(rows, sets, group))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, length).collect())) == expected


def test_repeated_passages_equal_brute_force(docs):
    rows, first = _texts(), {}
    for i, text in rows:
        w = _words(text)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    expected = Counter()
    for i, text in rows:
        w, gone = _words(text), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < (math.inf if i is None else i):
                gone.update(range(k, k + 50))
        expected[i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)] += 1
    assert Counter(map(tuple, repeated_passages.without_repeated_passages(docs).collect())) == expected
    assert any(n for _, _, _, n in expected)


def test_covers_hold_every_difference():
    for period, cover in repeated_passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    weights = np.log([0.2, 0.1, 0.2, 0.1, 0.1])
    lattice = text_likelihood.PieceLattice(pieces, weights[:, None], np.log([0.3]))

    def total(word: bytes) -> float:
        return sum(math.exp(w) * total(word[len(p) :]) for p, w in zip(pieces, weights) if word.startswith(p)) if word else 1.0

    words = [b"a", b"ababa", b"bbab", b"abaabab"]
    size = np.array([len(w) for w in words])
    found = lattice.log_probability(np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size)[:, 0]
    assert np.allclose(found, [math.log(0.3 * total(w)) for w in words])


def test_text_likelihood_counts_and_prefers_known_prose(docs, empty):
    pieces = [bytes([b]) for b in range(256)] + [b"lorem", b"ipsum"]
    model = text_likelihood.train(docs.where("doc_id < 150"), pieces)
    rows = text_likelihood.score(docs, model).collect()
    assert len(rows) == len(_texts())
    by_id = {r.doc_id: r for r in rows}
    assert by_id[200].n_tokens == 1 and by_id[200].n_known == 1 and by_id[206].n_known == 1
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    # Where all words are known; the base score gives every unknown word the same share, however spelled.
    assert by_id[209].n_known == by_id[209].n_tokens and by_id[209].score > by_id[209].base_score
    assert text_likelihood.score(empty, model).count() == 0
    assert all(math.isfinite(r.score) for r in text_likelihood.score(docs, text_likelihood.train(empty, pieces)).collect())


def test_mixture_reaches_targets(docs, empty):
    rows = mixture.mix_sources(docs, weights=(5, 2, 1)).collect()
    assert len(rows) == len(_texts()) and all(r.taken == r.size * len(r.shards) <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in rows))
    longest = max(r.size for r in rows if r.size < 10_000)
    assert all(abs(taken[s] - target[s]) <= longest or target[s] > 10_000 for s in target)
    drawn = mixture.draw_mixture(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(len(r.shards) for r in rows)
    assert mixture.mix_sources(empty).count() == 0


def test_shards_are_whole_even_and_repeatable(docs, empty):
    rows = shards.into_shards(docs, 5, bucket_bytes=20_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(_texts())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(5)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(rows) == Counter(shards.into_shards(docs, 5, bucket_bytes=20_000).collect())
    assert shards.into_shards(empty, 5).count() == 0


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, docs):
    rng = random.Random(9)
    item, other = _prose(rng, 40), _prose(rng, 30)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    near = item[:39] + ["changed"]
    texts = [(1, _prose(rng, 9) + item + _prose(rng, 9)), (2, near), (3, item[:20]), (4, _prose(rng, 90)), (None, other)]
    rows = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in texts] + [(5, None), (6, "")], "doc_id long, text string")
    found = decontamination.contaminated(rows, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(1, 1, 9), (2, 1, 0), (None, 2, 0)}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_despite_a_changed_word_or_quotation_marks(spark):
    rng = random.Random(4)
    items = {n: rng.sample(sorted({*_prose(rng, 400)}), n) for n in (10, 15, 30)}
    texts, expected = [], set()
    for n, item in items.items():
        variants = [item[:k] + ["extraordinarily"] + item[k + 1 :] for k in range(n)]
        variants += [[f"“{item[0]}", *item[1:-1], f"{item[-1]}.”"], [f'("{item[0]},', *item[1:-1], f'{item[-1]}")'], ["-", *item, "-"]]
        for words in variants:
            expected.add((len(texts), n))
            texts.append((len(texts), " ".join(_prose(rng, 20) + words + _prose(rng, 20))))
        # The same words in another order, but for five in a row, are another text.
        texts.append((len(texts), " ".join(item[:5] + item[:4:-1])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (700, 8))
    vectors[:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (900, None), (901, [None] * 8), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {tuple(r) for r in nearest_vectors.top_products(table, table.where("vec_id % 50 = 0"), k=5).collect()}
    expected = set()
    for q in range(0, 700, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert found == expected


def test_web_archives_round_trip(spark):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a/\r\nx", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "http://é.example/ü?q=a%20b", None), (None, "u", long)]
    folder = run_folder(spark, "archives-test")
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, path string")
    whole = web_archives.write_archives(table, folder)
    rows = web_archives.read_archives(web_archives.normalise_archives(whole, folder), folder).collect()
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in rows}
    expected = set()
    for i, _, html in pages:
        data = (html or "").encode()
        refers = 2 if html == long and i != 2 else None
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else data))
    assert {r.page_id: r.url for r in rows} == {i: (url or "").replace("\r\n", "%0D%0A") for i, url, _ in pages}
    assert {(*r[:5], r[5] or (None if r[3] == "revisit" else b"")) for r in found} == expected


def test_normaliser_reports_a_truncated_record():
    source = io.BytesIO(gzip.compress(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"))
    with pytest.raises(EOFError):
        web_archives.normalise(source, io.BytesIO())


# A page made up for this test.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<ul class=menu><li><a href=/>Home</a><li><a href=/n>News</a></ul>{}<h1>A &amp; B</h1><p>First   sentence,
with a clause.<br>And more.<p>Second <b>paragraph</b>; long enough, surely.{}<div class="cookie-notice">We use cookies.</div>
<div id="comments"><p>Great post!</p></div><form>Name</form><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("around", [("<article>", "</article>"), ("<div>", "</div>")])
def test_page_text(around):
    expected = "A & B\n\nFirst sentence, with a clause. And more.\n\nSecond paragraph; long enough, surely."
    assert page_text.main_text(PAGE.format(*around)) == expected


def test_page_text_of_odd_pages(spark):
    pages = [(1, None), (None, ""), (2, "plain words"), (3, "<p" * 50_000), (4, "<div>" * 3000 + "deep. text")]
    table = spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(table).collect()}
    assert found[1] == found[None] == ("", 0) and found[2] == ("plain words", 11) and found[4][0] == "deep. text"


def test_pipeline_keeps_clean_documents(spark):
    """Held-out labels: the classifier learns from all but every fourth labelled document."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = quality.bad_labels(spark.read.parquet(f"{tables}/labels.parquet"))
    model = quality.train(docs, labels.where("doc_id % 4 != 1"))
    judged = quality.judge(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id").collect()
    right = sum(r.kept != bool(r.bad) for r in judged)
    assert right >= 0.9 * len(judged)
    out = corpus_pipeline.run(spark, tables)
    assert {*docs.columns, "shard", "slot"} == set(out.columns) and out.count() > 0
