"""Finding benchmark items in training documents by SimHash fingerprints of windows.

Windows as long as an item are laid over a document wherever it shares a shingle
of five words with any item. Their SimHash fingerprints meet those of the items
of that length in a multi-index: fingerprints that differ in at most ``RADIUS``
bits agree in at least one of ``RADIUS + 1`` blocks. The pairs found are compared
on their words and pairs of words. Only built-in functions touch the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder

SHINGLE = 5
#: Bits that a window's fingerprint may differ in. One changed word in eight, about
#: the most that still counts as a match, moves some ten of the 64 bits with a
#: deviation of three, so that this is more than three deviations off.
RADIUS = 20
BITS = 64 // (RADIUS + 1)
#: Punctuation before or behind a word; marks that stand alone are words.
EDGES = r"(?<!\S)[\p{P}`]++(?=\S)|(?<=[^\s\p{P}`])[\p{P}`]++(?!\S)"


def _words(text: str) -> Column:
    """Lower-case words: runs of anything but ASCII white space, without punctuation at their edges."""
    spaces = " \t\n\x0b\f\r"
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), EDGES, "")
    return F.split(F.btrim(bare, F.lit(spaces)), r"[\x20\x09-\x0D]+")


def _shingle_hashes() -> Column:
    """A hash for each run of five ``words``, in order."""
    run = ", ".join(f"words[i + {k}]" for k in range(SHINGLE))
    return F.expr(
        f"if(size(words) < {SHINGLE}, array(), transform(sequence(0, size(words) - {SHINGLE}), i -> xxhash64({run})))"
    )


def _fingerprint() -> Column:
    """SimHash of ``words``: each bit is that of most of the words' hashes.

    The hashes are an argument of the outer function, so that they are computed
    once rather than for every bit.
    """
    return F.expr(
        """transform(
             array(transform(words, w -> xxhash64(w))),
             hashes -> aggregate(
               sequence(0, 63), 0L,
               (bits, b) -> bits | if(
                 aggregate(hashes, 0L, (n, h) -> n + 2 * (shiftrightunsigned(h, b) & 1L) - 1L) > 0,
                 shiftleft(1L, b), 0L)))[0]"""
    )


def _blocks(fingerprint: str) -> Column:
    return F.expr(
        f"transform(sequence(0, {RADIUS}), b -> shiftrightunsigned({fingerprint}, {BITS} * b) & {(1 << BITS) - 1}L)"
    )


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fingerprint", _fingerprint())


def _short_shingles(words: str) -> Column:
    """The distinct words and pairs of neighbouring words."""
    return F.expr(
        f"array_distinct(concat({words}, transform(slice({words}, 2, size({words})), "
        f"(w, i) -> concat_ws(' ', {words}[i], w))))"
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``start`` (the word at which
    the item begins, from 0), one row per pair with its best match. Similarity is
    that of the sets of words and pairs of neighbouring words, a pair counting
    twice: what both share over what the larger set has. Pairs of document and
    item below ``similarity`` are left out, as are those without five words in a
    row in common. One changed word leaves any item of ten words or more a match.

    Words are runs of anything but ASCII white space, in lower case and without
    punctuation at their edges. Items of fewer than five words, null or empty, match nothing, nor do such documents. A
    document without an id is reported with a null one; rows that share an id
    are reported together. Other columns are ignored.

    What is broadcast is up to Spark: the items' shingles are stored first, so
    that their size is known when the join is planned.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SHINGLE)
    items = items.withColumn("length", F.size("words"))
    items.select("length", F.posexplode(_shingle_hashes()).alias("offset", "shingle")).distinct().coalesce(
        1
    ).write.parquet(f"{folder}/shingles")
    _with_fingerprint(items).coalesce(1).write.parquet(f"{folder}/items")
    known = spark.read.parquet(f"{folder}/shingles")
    items = spark.read.parquet(f"{folder}/items")

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    shingles = texts.select("row", _words("text").alias("words")).select(
        "row", F.posexplode(_shingle_hashes()).alias("place", "shingle")
    )
    shingles.join(known, "shingle").select(
        "row", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "length"
    ).distinct().write.parquet(f"{folder}/windows")
    starts = spark.read.parquet(f"{folder}/windows")

    found = texts.join(starts, "row").select(
        "row", "doc_id", "start", "length", F.slice(_words("text"), F.col("start") + 1, F.col("length")).alias("words")
    )
    windows = _with_fingerprint(found).select("*", F.posexplode(_blocks("fingerprint")).alias("block", "bits"))
    index = items.select(
        "item_id",
        "length",
        F.col("words").alias("item_words"),
        F.col("fingerprint").alias("item_fingerprint"),
        F.posexplode(_blocks("fingerprint")).alias("block", "bits"),
    )
    changed = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair that agrees in several blocks counts in the first of them.
    earlier = F.expr(
        f"exists(sequence(0, {RADIUS}), b -> b < block and "
        f"(shiftrightunsigned(fingerprint ^ item_fingerprint, {BITS} * b) & {(1 << BITS) - 1}L) = 0)"
    )
    pairs = windows.join(index, ["length", "block", "bits"]).where((F.bit_count(changed) <= RADIUS) & ~earlier)
    pairs = pairs.withColumns({"ours": _short_shingles("words"), "theirs": _short_shingles("item_words")})
    weight = "aggregate({}, 0L, (n, s) -> n + if(contains(s, ' '), 2L, 1L))"
    share = F.expr(
        f"{weight.format('array_intersect(ours, theirs)')} / "
        f"greatest({weight.format('ours')}, {weight.format('theirs')})"
    )
    return (
        pairs.select("doc_id", "item_id", "start", share.alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start"))
    )


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
