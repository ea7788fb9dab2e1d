"""Interleave sources so that every prefix of the corpus holds the target mix."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm.ranks import BUCKETS, hash_bucket, rank_in_group
from martflow.sources import Tables

SLOTS = 100_000
MAX_SLOTS = 1_000_000
MAX_SOURCES = 200
BLOCK_ROWS = 64
TEMPERATURE = 0.7

_PLAN = T.StructType(
    [
        T.StructField("_source", T.StringType()),
        T.StructField("_share", T.IntegerType()),
        T.StructField("_slots", T.ArrayType(T.IntegerType())),
    ]
)


def integer_shares(weights: dict[str, float], slots: int = SLOTS) -> dict[str, int]:
    """Weights as whole numbers of a period of ``slots``, by largest remainder.

    Weights too small for a slot lengthen the period, up to ``MAX_SLOTS``.  One that
    still has none gets a slot added to the period, so no other source gives one up.
    """
    if not weights:
        return {}
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total = sum(weights.values())
    slots = max(slots, int(min(MAX_SLOTS, total / min(weights.values()) + 1)))
    exact = {k: slots * w / total for k, w in weights.items()}
    shares = {k: int(x) for k, x in exact.items()}
    rest = sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))
    for k in rest[: slots - sum(shares.values())]:
        shares[k] += 1
    return {k: max(n, 1) for k, n in shares.items()}


def pfair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """One period of the fair schedule: the slots of each source's blocks.

    Block ``j`` (from 1) of a source with ``c`` of ``q`` slots is released at
    ``floor((j-1)q/c)`` and due by ``ceil(jq/c)``.  Each slot takes the released
    block with the earliest deadline.  The shares fill the period exactly, so
    every deadline is met and a source is never a whole block ahead or behind.
    The schedule repeats after ``q`` slots; its size depends on the resolution of
    the weights alone, not on the data.
    """
    period = sum(shares.values())
    waiting = [(0, k, 1) for k in sorted(shares)]
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {k: [] for k in shares}
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-j * period // shares[k]), k, j))
        _, k, j = heapq.heappop(ready)
        slots[k].append(now)
        if j < shares[k]:
            heapq.heappush(waiting, (j * period // shares[k], k, j + 1))
    return slots


def source_name(source: str) -> Column:
    """A source as text; null is the empty string."""
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def tempered_weights(
    docs: DataFrame, source: str = "source", temperature: float = TEMPERATURE, most: int = MAX_SOURCES
) -> dict[str, float]:
    """Target weights that lift small sources: row counts to the power ``temperature``.

    The ``most`` largest sources are named; the weights of all others are summed
    under the name ``*``.  A null source is named by the empty string.
    """
    counts = docs.groupBy(source_name(source).alias("s")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.filter("s != '*'").orderBy(F.desc("n"), "s").limit(most).collect()
    weights = {r.s: float(r.n) ** temperature for r in top}
    others = counts.filter(~F.col("s").isin(*weights)) if weights else counts
    rest = others.agg(F.sum(F.pow("n", F.lit(temperature)))).first()[0]
    return weights | ({"*": rest} if rest else {})


def _rank_together(ranked: DataFrame, temperature: float) -> DataFrame:
    """Rank the rows of many sources in one order that holds them by their own weights.

    ``ranked`` has each row's place in its source.  A source's rows follow each other
    at steps of one by its weight, from a start that its name decides.
    """
    size = F.col("_in_size").cast("double")
    # A source's weight, and the rows, summed over sources: each row brings its part.
    weight, rows = ranked.agg(F.sum(F.pow(size, F.lit(temperature - 1))), F.count(F.lit(1))).first()
    start = (F.xxhash64("_source").cast("double") / 2.0**64) + 0.5
    at = (F.col("_in_rank") + start) / F.pow(size, F.lit(temperature))
    # No slice gets more than about one of BUCKETS parts of the rows.
    parts = BUCKETS * (weight or 1.0) / max(rows, 1)
    spread = ranked.withColumns({"_at": at, "_name": F.col("_source")}).withColumns(
        {"_slice": F.floor(F.col("_at") * parts), "_source": F.lit("*")}
    )
    together = rank_in_group(spread.drop("_in_rank", "_in_size"), "_source", "_slice", ["_at", "_name", "_h", "_key"], "_in")
    return together.drop("_at", "_name")


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    seed: int = 29,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Give every row its place in a mix of the sources by target weight.

    The rows of a source, shuffled by a seeded hash of ``key``, form blocks of
    ``block_rows``; the fair schedule gives each block a slot.  Reading the rows
    by (``mix_slot``, ``mix_place``), the blocks taken from a source differ from its
    weight by less than one, and one more for each ``SLOTS`` blocks of the mix that
    its share had to be rounded in, while all sources last; when one ends, its
    slots stay empty and the others keep their proportions.  Every row is kept once.

    ``weights`` names sources as text, a null source as ``""`` and all unnamed ones
    together as ``*``, which they share by their row counts to the power
    ``temperature``; a source that it doesn't cover at all is placed after the
    mix, with null ``mix_slot``.  Repeated rows and null keys are rows like any
    others.  Columns of ``docs`` named ``mix_slot`` or ``mix_place`` are replaced.
    """
    spark = docs.sparkSession
    shares = integer_shares(weights)
    plan = spark.createDataFrame([(k, shares[k], s) for k, s in pfair_slots(shares).items()], _PLAN)
    own = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    rows = docs.select(
        F.struct(*own).alias("_row"),
        source_name(source).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_h"),
        F.col(key).alias("_key"),
    ).withColumn("_slice", hash_bucket("_h"))
    ranked = rank_in_group(rows, "_source", "_slice", ["_h", "_key"], "_in")
    if "*" in shares:
        named = F.col("_source").isin(*[k for k in shares if k != "*"])
        ranked = ranked.filter(named).unionByName(_rank_together(ranked.filter(~named), temperature))
    block = F.expr(f"_in_rank div {block_rows}")
    # The plan has one row per weight, MAX_SOURCES or so, and one number per slot of a period.
    placed = ranked.withColumn("_block", block).join(F.broadcast(plan), "_source", "left")
    slot = F.expr(f"_block div _share * {sum(shares.values())} + element_at(_slots, int(_block % _share) + 1)")
    return placed.select(
        "_row.*", slot.alias("mix_slot"), F.expr(f"int(_in_rank % {block_rows})").alias("mix_place")
    )


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = Tables(spark, path).documents
    mixed = mix_sources(docs.select("doc_id", "source"), tempered_weights(docs))
    return mixed.select("doc_id", "source", "mix_slot", "mix_place")
