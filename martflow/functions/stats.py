"""Exact order statistics that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_cuts(df: DataFrame, c: str, probs, accuracy: int = 10_000) -> Column:
    """Exact nearest-rank percentiles of ``c``: for each p, the smallest value
    with at least a share p of the non-null values at or below it.

    A mergeable approximate sketch (``percentile_approx``, rank error at most
    1/accuracy) brackets each cut; only the distinct values inside the
    brackets are then counted exactly.  No task ever holds the full set of
    distinct values, and ties collapse into one histogram row.

    Returns a lazy ``array`` column (a scalar subquery) in the order of ``probs``.
    """
    x = F.col(c)
    probs = [float(p) for p in probs]
    margin = 2.0 / accuracy
    lows = [max(p - margin, 0.0) for p in probs]
    highs = [min(p + margin, 1.0) for p in probs]
    vals = df.select(x.alias("v")).filter(F.col("v").isNotNull())
    summary = vals.agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", lows + highs, accuracy).alias("b"),
    )
    k = len(probs)
    brackets = summary.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(i) for i in range(k)]).alias("i"),
                F.array(*[F.lit(p) for p in probs]).alias("p"),
                F.slice("b", 1, k).alias("lo"),
                F.slice("b", k + 1, k).alias("hi"),
            )
        ).alias("z"),
        "n",
    ).select("z.i", "z.p", "z.lo", "z.hi", F.ceil(F.col("z.p") * F.col("n")).alias("target"))
    below = vals.join(F.broadcast(brackets), F.col("v") < F.col("lo")).groupBy("i").agg(F.count("*").alias("below"))
    inside = (
        vals.join(F.broadcast(brackets), F.col("v").between(F.col("lo"), F.col("hi")))
        .groupBy("i", "v")
        .agg(F.count("*").alias("cnt"))
    )
    w = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        inside.join(brackets.select("i", "target"), "i")
        .join(below, "i", "left")
        .withColumn("cum", F.coalesce("below", F.lit(0)) + F.sum("cnt").over(w))
        .filter(F.col("cum") >= F.greatest(F.col("target"), F.lit(1)))
        .groupBy("i")
        .agg(F.min("v").alias("v"))
    )
    return picked.agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "v"))), lambda s: s["v"])).scalar()
