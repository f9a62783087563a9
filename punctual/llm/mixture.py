"""Mixing document sources to target weights.

Each source is cut into blocks of documents in a random order. A target above a
source's size repeats its blocks; a target below it takes the first ones. A tree
then splits the blocks taken among output shards: every node hands half of its
shards a random part of its blocks, drawn without replacement, so the numbers per
source follow a multivariate hypergeometric law and add up exactly. Only built-in
functions touch the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks per output shard, before repeats.
BLOCKS_PER_SHARD = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """``sizes`` (source, size, n_rows) with each source's ``target``, in words.

    The sources, in order of their code points with null last, take the weights
    in turn and share the sum of all sizes. No target exceeds ``most_repeats``
    times the source's size; the others share what is left over by weight. That
    ends at one level of words per weight, found here from the running sums of
    the sources in the order in which they fill up.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_turn = sizes.withColumn("index", F.row_number().over(turn) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("index") % len(weights) + 1)
    filling = Window.orderBy("full_at", "index")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    return (
        by_turn.withColumns({"weight": weight, "most": most_repeats * F.col("size")})
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(whole))
        .select("index", "source", "size", "n_rows", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _next_stretch(sized: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take documents behind ``after`` until one is too long for what is left of ``gap``.

    Documents longer than the whole gap are passed over. Returns ``index``,
    ``after``, ``gap``, ``stop`` (the place of the document that was too long, or 2 if
    none was) and ``missing``, what is left of the gap.
    """
    behind = sized.join(gaps, "index").where("draw > after and size <= gap")
    running = Window.partitionBy("index").orderBy("block")
    ends = (
        behind.groupBy("index", "after", "gap", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(running))
        .groupBy("index", "after", "gap")
        .agg(
            F.max("until").alias("all"),
            F.min(F.when(F.col("until") > F.col("gap"), F.struct("block", (F.col("until") - F.col("words")).alias("before")))).alias("end"),
        )
    )
    ends = ends.select("index", "after", "gap", "all", "end.*")
    # Only the block in which the gap closes is read document by document.
    until = F.col("before") + F.sum("size").over(Window.partitionBy("index").orderBy("draw"))
    fits = F.col("until") <= F.col("gap")
    stops = (
        behind.join(ends.select("index", "block", "before"), ["index", "block"])
        .withColumn("until", until)
        .groupBy("index")
        .agg(
            F.min(F.when(~fits, F.col("draw"))).alias("stop"),
            F.max(F.when(fits, F.col("until")).otherwise(F.col("before"))).alias("taken"),
        )
    )
    return ends.join(stops, "index", "left").select(
        "index",
        "after",
        "gap",
        F.coalesce("stop", F.lit(2.0)).alias("stop"),
        (F.col("gap") - F.coalesce("taken", "all")).alias("missing"),
    )


def _last_pass(sized: DataFrame, rest: DataFrame, folder: str) -> DataFrame:
    """What a source's last, partial pass takes: ``index``, ``stretches``, ``filled``.

    The pass goes through all documents in order and takes each that still fits.
    It is a list of stretches, each with the gap that its documents must fit;
    ``filled`` are the blocks in which it takes words. Every stretch ends at a
    document that fitted the gap before, so the gaps shrink fast and few are needed.
    """
    spark = sized.sparkSession
    gaps = rest.where("rest > 0").select("index", F.lit(-1.0).alias("after"), F.col("rest").alias("gap"))
    paths: list[str] = []
    while not gaps.isEmpty():
        paths.append(f"{folder}/stretches-{len(paths)}")
        _next_stretch(sized, gaps).coalesce(1).write.parquet(paths[-1])
        gaps = spark.read.parquet(paths[-1]).where("stop < 2 and missing >= 1").select(
            "index", F.col("stop").alias("after"), F.col("missing").alias("gap")
        )
    stretch = "index int, after double, gap double, stop double"
    found = spark.read.schema(stretch).parquet(*paths) if paths else spark.createDataFrame([], stretch)
    taken = sized.where("size > 0").join(found, "index").where("draw > after and draw < stop and size <= gap")
    filled = taken.select("index", "block").distinct().groupBy("index").agg(F.collect_list("block").alias("filled"))
    return found.groupBy("index").agg(F.collect_list(F.struct("after", "gap", "stop")).alias("stretches")).join(filled, "index")


def _split_among_shards(copies: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Deal every row of ``copies`` (index, block, pass) to a shard, by the splitting tree."""
    totals = copies.groupBy("index").count()
    quotas = F.array_sort(F.collect_list(F.struct("index", F.col("count").cast("int").alias("n"))))
    # A node: its shards, and its blocks as one source index for each.
    nodes = totals.coalesce(1).agg(quotas.alias("quotas")).select(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("width"),
        F.flatten(F.transform("quotas", lambda q: F.array_repeat(q["index"], q["n"]))).alias("drawn"),
    )
    for level in range((n_shards - 1).bit_length()):
        half = F.expr("width div 2")
        part = F.expr("cast(size(drawn) * (width div 2) div width as int)")
        nodes = nodes.withColumn("drawn", F.shuffle("drawn", F.lit(seed + level))).select(
            F.explode(
                F.array(
                    F.struct("shard", half.alias("width"), F.slice("drawn", 1, part).alias("drawn")),
                    F.struct(
                        (F.col("shard") + half).alias("shard"),
                        (F.col("width") - half).alias("width"),
                        F.slice("drawn", part + 1, F.size("drawn")).alias("drawn"),
                    ),
                )
            ).alias("node")
        ).select("node.*").where("width > 0")
    # The quotas of a source, shard after shard, meet its blocks in a random order.
    dealt = nodes.select("shard", F.explode("drawn").alias("index"))
    numbered = Window.partitionBy("index")
    dealt = dealt.withColumn("place", F.row_number().over(numbered.orderBy("shard")))
    order = numbered.orderBy(F.xxhash64(F.lit(seed), "block", "pass"), "block", "pass")
    return copies.withColumn("place", F.row_number().over(order)).join(dealt, ["index", "place"])


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    n_shards: int = 24,
    seed: int = 17,
) -> DataFrame:
    """What a mixture of all sources takes of each document.

    Sizes are numbers of words (runs of anything but ASCII white space). See
    ``source_targets`` for the sources' shares. Returns the columns of ``docs``
    and ``size``, ``source_size``, ``target`` (the source's), ``shards`` (an output
    shard for each copy taken; empty if none is) and ``taken`` (size times copies);
    columns of these names are replaced. One row comes out for each that came in.
    A null source is a source of its own. Null, empty and blank texts have size 0
    and are taken along. Rows are told apart by ``doc_id`` and ``text``; repeated
    ones are taken together. Runs with the same seed agree.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixture")
    new = ("size", "source_size", "target", "shards", "taken")
    rows = docs.select(*(docs[c] for c in docs.columns if c.lower() not in new))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    # A place in [0, 1) for each row; blocks are equal stretches of it.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))

    rows.select("source", size.alias("size"), draw.alias("draw")).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(1)
    source_targets(sizes, weights, most_repeats).withColumns(
        {
            "blocks": F.ceil(share * BLOCKS_PER_SHARD * n_shards),
            "passes": passes.cast("int"),
            "rest": F.col("target") - passes * F.col("size"),
        }
    ).coalesce(1).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    block = F.floor(F.col("_draw") * F.col("_source.blocks")).cast("int")
    placed = sized.join(sources.select("index", "source", "blocks"), sized["source"].eqNullSafe(sources["source"])).select(
        "index", F.floor(F.col("draw") * F.col("blocks")).cast("int").alias("block"), "size", "draw"
    )
    ends = _last_pass(placed, sources.select("index", "rest"), folder)
    sources.join(ends, "index", "left").coalesce(1).write.parquet(f"{folder}/ends")
    ended = spark.read.parquet(f"{folder}/ends")

    n_copies = F.col("passes") + F.when(F.array_contains("filled", F.col("block")), 1).otherwise(0)
    copies = ended.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("at")).withColumn(
        "block", F.col("at").cast("int")
    ).where(n_copies > 0).select("index", "block", F.explode(F.sequence(F.lit(1), n_copies)).alias("pass"))
    _split_among_shards(copies, n_shards, seed).groupBy("index", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("block_shards")
    ).coalesce(1).write.parquet(f"{folder}/blocks")
    dealt = spark.read.parquet(f"{folder}/blocks").select(F.struct("index", "block", "block_shards").alias("_dealt"))

    source = ended.select(F.struct("*").alias("_source"))
    # The caller's row travels as one struct, so that none of its names can clash.
    out = rows.select(F.struct("*").alias("_row"), size.alias("_size"), draw.alias("_draw")).join(
        source, F.col("_row.source").eqNullSafe(F.col("_source.source"))
    )
    out = out.join(
        dealt, (F.col("_source.index") == F.col("_dealt.index")) & (block == F.col("_dealt.block")), "left"
    )
    last = F.expr("exists(_source.stretches, x -> _draw > x.after and _draw < x.stop and _size <= x.gap)")
    n = F.col("_source.passes") + F.when(last, 1).otherwise(0)
    shards = F.slice(F.coalesce("_dealt.block_shards", F.array().cast("array<int>")), F.lit(1), n)
    return out.select(
        "_row.*",
        F.col("_size").alias("size"),
        F.col("_source.size").alias("source_size"),
        F.col("_source.target").alias("target"),
        shards.alias("shards"),
        (F.col("_size") * F.size(shards)).alias("taken"),
    )


def draw_mixture(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixture itself: the columns of ``docs``, a row for each copy taken.

    The copies of an output shard lie in several parts, each in random order; the number
    of parts grows with the session's shuffle partitions. Takes the options of ``mix_sources``.
    """
    mixed = mix_sources(docs, seed=seed, **options)
    row = F.struct(*(mixed[c] for c in docs.columns if c in mixed.columns)).alias("row")
    copies = mixed.select(row, F.explode("shards").alias("shard"))
    place = F.xxhash64(F.lit(seed), "shard", "row.doc_id", "row.text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition("shard", F.pmod(place, F.lit(parts))).sortWithinPartitions("shard", place).select("row.*")


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mixture of the sources takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")
