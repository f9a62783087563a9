"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has two columns of longs, one row per link in either direction.
    Each pass hangs the neighbours of a node on the smallest of them, larger
    ones first and smaller ones then, until the links form stars; their number
    never exceeds that of the input. A pass is written to the shared folder, so
    a lost executor repeats one pass at most. Nulls link nothing; a link of a
    node with itself makes it a component of its own.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    u, v = (F.col(c) for c in links.columns)
    ends = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    current = ends.where(u.isNotNull() & v.isNotNull()).distinct()
    current.write.parquet(f"{folder}/0")
    step, before = 0, None
    while True:
        current = spark.read.parquet(f"{folder}/{step}")
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v >= u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select("u", F.col("m").alias("v")).union(
            joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        step += 1
        small.distinct().write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}").agg(
            F.count("*"), F.bit_xor(F.xxhash64("u", "v"))
        ).first()
        if now == before:
            break
        before = now
    stars = spark.read.parquet(f"{folder}/{step}").select(
        F.col("u").alias("node"), F.col("v").alias("component")
    )
    centres = stars.select(F.col("component").alias("node"), "component")
    return stars.union(centres).groupBy("node").agg(F.min("component").alias("component"))
