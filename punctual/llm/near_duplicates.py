"""Near-duplicate documents by HyperMinHash sketches, banding and full-set checks.

Every document becomes a set of word shingles. A sketch keeps, per bucket, the
smallest hash that the bucket's own function gives any shingle, stored as its
count of leading zeros and the mantissa bits behind them (16 bits in all). Bands
of registers nominate documents that may be alike; nominated documents are then
compared, first by the sketches' estimate and then on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.graph import connected_components
from punctual.llm.words import mix, shingle_set, slices, word_hashes
from punctual.session import read_table, run_folder, ship_package

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Shingles compared in one task; larger groups of candidates are compared band by band.
BLOCK_SHINGLES = 1_500_000
#: An estimate this far below the threshold rules a pair out: five standard deviations or more.
MARGIN = 0.2

_odd = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_FACTORS = (_odd >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = _odd.astype(np.uint32)[:, None]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes: leading zeros, then mantissa."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i : i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = np.maximum((fraction - 0.5) * (2 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((32 - exponent) << MANTISSA_BITS).astype(np.uint16) | mantissa


def estimate(one: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less those equal by chance.

    Two different minima share a register when they have the same leading zeros
    and mantissa; for sets of n and m elements that has a chance of about
    ``0.72 * n * m / (n + m)**2 / 2**MANTISSA_BITS``.
    """
    equal = (others == one).mean(axis=1)
    chance = 0.72 * n * sizes / (n + sizes) ** 2.0 / (1 << MANTISSA_BITS)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in registers.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _sets(batches: Iterator[pa.RecordBatch], length: int):
    """Each slice of a batch with its documents' shingle sets."""
    for part in slices(batches, "text"):
        words, at = word_hashes(part.column("text"), lower=True)
        yield part, [shingle_set(words[a:b], length) for a, b in zip(at, at[1:])]


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a set, whatever the order of its elements."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def _as_lists(rows: list[np.ndarray], kind) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: ``doc_id``, ``row`` (hash of id and text), ``n_shingles``, ``node`` (hash of its set), band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, shingle):
            bands = [_band_keys(sketch(s)).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    part.column("row"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    _as_lists(bands, pa.int64()),
                ],
                ["doc_id", "row", "n_shingles", "node", "bands"],
            )

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        run, "doc_id long, row long, n_shingles long, node long, bands array<long>"
    )


def _candidate_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The full shingle set of each document as bytes, beside its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for part, sets in _sets(batches, shingle):
            # Repeated rows were all found; one of them will do.
            own = []
            for i, node in enumerate(part.column("node").to_pylist()):
                if node not in sent and len(sets[i]) and _set_key(sets[i]) == node:
                    sent.add(node)
                    own.append(i)
            rest = part.select(["node", "candidates"]).take(pa.array(own, pa.int64()))
            shingles = pa.array([sets[i].tobytes() for i in own], pa.binary())
            yield pa.RecordBatch.from_arrays([*rest.columns, shingles], ["node", "candidates", "shingles"])

    return docs.select("node", "candidates", "text").mapInArrow(run, "node long, candidates long, shingles binary")


def _links_in_cell(percent: int):
    """Links that connect whatever is connected among the sets of one cell."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        registers = np.stack([sketch(s) for s in sets])
        left = np.arange(len(sets))
        links = []
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                x = queue.pop()
                # Sets of very different sizes can't be alike; the estimate rules out most others.
                small, large = np.minimum(sizes[left], sizes[x]), np.maximum(sizes[left], sizes[x])
                near = 100 * small >= percent * large
                near[near] = (
                    estimate(registers[x], registers[left[near]], sizes[x], sizes[left[near]])
                    >= percent / 100 - MARGIN
                )
                at = left[near]
                if not len(at):
                    continue
                joined = np.concatenate([sets[i] for i in at])
                found = np.searchsorted(sets[x], joined)
                found[found == sizes[x]] = 0
                same = np.add.reduceat(
                    (sets[x][found] == joined).astype(np.int64), np.cumsum([0, *sizes[at][:-1]])
                )
                alike = 100 * same >= percent * (sizes[at] + sizes[x] - same)
                links += [(nodes[x], nodes[i]) for i in at[alike]]
                queue += list(at[alike])
                near[near] = alike
                left = left[~near]
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _n_blocks(shingles) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES)


def _block(n_blocks) -> Column:
    """The block of a document among ``n_blocks``."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def _large_group_links(keys: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that connect whatever is connected in groups beyond one task.

    ``keys`` has a row for each document and band (``node``, ``n``, ``band``), ``sets``
    the documents' shingles. First, documents are compared with the smallest of each
    of their bands, which joins most copies at a cost that grows with their number.
    Then only bands that still hold several components are compared, and there the
    largest component only with the others, never with itself.
    """
    spark = keys.sparkSession
    firsts = keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    tied = keys.join(firsts, "band").where("node != first").select("first", "node", "n").distinct()
    sizes = tied.groupBy("first").agg(_n_blocks(F.sum("n")).alias("blocks"))
    cells = (
        tied.join(sizes, "first")
        .select("first", _block(F.col("blocks")).alias("block"), "node")
        .union(sizes.select("first", F.explode(F.expr("sequence(0, blocks - 1)")), "first"))
    )
    cells.join(sets, "node").groupBy("first", "block").applyInArrow(
        _links_in_cell(percent), "u long, v long"
    ).write.parquet(f"{folder}/tied")
    near_first = spark.read.parquet(f"{folder}/tied")

    joined = keys.join(connected_components(near_first), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    open_bands = (
        joined.groupBy("band", "component")
        .agg(F.sum("n").alias("n"))
        .groupBy("band")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("components"))
        .where("components > 1")
        .select(
            "band",
            F.col("main.component").alias("main"),
            _n_blocks(F.col("n") - F.col("main.n")).alias("others"),
            _n_blocks(F.col("main.n")).alias("mains"),
        )
    )
    # Blocks of the other components come first; a block of the largest meets only those.
    is_main = F.col("component") == F.col("main")
    block = F.when(is_main, F.col("others") + _block(F.col("mains"))).otherwise(_block(F.col("others")))
    last = F.when(is_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    cells = (
        joined.join(open_bands, "band")
        .select("band", "node", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node")
    )
    rest = cells.join(sets, "node").groupBy("band", "low", "high").applyInArrow(
        _links_in_cell(percent), "u long, v long"
    )
    return near_first.union(rest)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    document is the set of its distinct runs of ``shingle`` words, or its whole
    word sequence if that is shorter. Documents are linked when their sets'
    Jaccard similarity, taken on the full sets, is ``percent`` hundredths or
    more. A pair at 0.8 is missed by all bands with a chance of
    6 in 100,000.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, its own included) and ``kept`` (whether that is the
    document itself). Null, empty and blank texts have no shingles and are
    components of their own. Rows without a doc_id count as the last of their
    component, which has a null id, and keeps them all, if no member has one. Repeated
    rows come out repeated. Other columns are ignored.

    Documents with equal sets meet in one grouped minimum and are compared once.
    In a band, each document is tied to the smallest with its key, which yields
    one row per document and band however large the group. Connected candidates
    are then compared with each other, in one task where they fit, else band by band
    in cells of bounded size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    sketches(docs, shingle).write.parquet(f"{folder}/sketches")
    drawn = spark.read.parquet(f"{folder}/sketches")

    texts = drawn.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    keys = texts.select("node", F.explode("bands").alias("band"))
    firsts = keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    tied = keys.join(firsts, "band").where("node != first").select("node", "first").distinct()
    connected_components(tied).write.parquet(f"{folder}/candidates")
    groups = spark.read.parquet(f"{folder}/candidates")

    members = groups.join(texts.select("node", "row", "n"), "node")
    members.groupBy("component").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_SHINGLES).select(
        "component"
    ).write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")

    def sets(chosen: DataFrame) -> DataFrame:
        chosen = chosen.select("node", "row", F.col("component").alias("candidates"))
        return _candidate_sets(docs.select("text", F.xxhash64("doc_id", "text").alias("row")).join(chosen, "row"), shingle)

    any_large = not large.isEmpty()
    small = members.join(large, "component", "left_anti") if any_large else members
    links = sets(small).groupBy("candidates").applyInArrow(_links_in_cell(percent), "u long, v long")
    if any_large:
        members = members.join(large, "component")
        sets(members).select("node", "shingles").write.parquet(f"{folder}/sets")
        keys.join(members.select("node", "n"), "node").write.parquet(f"{folder}/keys")
        links = links.union(
            _large_group_links(
                spark.read.parquet(f"{folder}/keys"), spark.read.parquet(f"{folder}/sets"), percent, folder
            )
        )
    linked = connected_components(links)

    classes = texts.select("node", "first_id").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("node", "component_id")
    out = drawn.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2)
