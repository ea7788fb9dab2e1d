"""Groups of rows that may be alike, and connected components, at any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(``node``, ``component``): the smallest node that each node of ``edges`` reaches.

    ``edges`` has long columns ``a`` and ``b``.  Each round ties all neighbours of a
    node to the smallest one, first the larger neighbours, then the smaller, which
    halves paths; minima combine before the shuffle and no task holds a component.
    Rounds are written under ``folder``, so a lost executor repeats one at most.
    """
    spark = edges.sparkSession
    now = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now.write.parquet(f"{folder}/0")
    now, before, turn = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
        tied.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def candidate_clusters(keyed: DataFrame, folder: str) -> DataFrame:
    """(``node``, ``cluster``) for all nodes that share a key, directly or through others.

    ``keyed`` has ``node`` and ``keys``, an array.  A key ties its nodes to the
    smallest of them, so it makes as many edges as it has nodes, never all pairs.
    """
    rows = keyed.select("node", F.explode("keys").alias("key"))
    low = rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    edges = rows.join(low, "key").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return connected_components(edges, folder).withColumnRenamed("component", "cluster")


def deal_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Deal (``node``, ``cluster``, ``weight``) rows to tasks of about ``limit`` weight.

    Small clusters share a task.  A larger one is cut into blocks, and each pair of
    blocks gets a task of its own, so all pairs of its nodes meet.  Adds ``task``,
    ``first`` and ``second`` (the blocks that meet there) and ``block`` (the node's own).
    """
    sizes = members.groupBy("cluster").agg(F.sum("weight").alias("_w"))
    total = sizes.agg(F.sum("_w")).first()[0] or 0
    tasks = max(1, -(-int(total) * 2 // limit))
    blocks = F.ceil(F.col("_w") / limit).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    dealt = members.join(sizes, "cluster").withColumn("_blocks", F.greatest(blocks, F.lit(1))).withColumn("block", own)
    task = F.when(F.col("_blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.col("cluster"))
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"task": task, "first": F.least("block", "_other"), "second": F.greatest("block", "_other")})
        .drop("_w", "_blocks", "_other", "weight")
    )
