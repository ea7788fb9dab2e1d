"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.ranks import BUCKETS, hash_bucket, rank_in_group
from martflow.sources import Tables


def stratified_shards(
    docs: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 17
) -> DataFrame:
    """Put every row into one of ``shards`` shards by proportional interleaving.

    The rows of each stratum are shuffled by a seeded hash of ``key`` and ranked;
    sorting all rows by their fractional rank spreads every stratum evenly, and
    cutting that order into equal runs gives shards whose row counts differ by
    one at most and whose mixtures match the whole.  Adds ``shard`` and ``slot``,
    the gapless position inside the shard.

    A null stratum is a stratum of its own.  Null and repeated keys are rows like
    any others; repeated rows keep one place each.  An empty table stays empty.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    keyed = docs.select(
        F.struct(*own).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_h"),
        F.col(key).alias("_key"),
    ).withColumn("_slice", hash_bucket("_h"))
    ranked = rank_in_group(keyed, "_stratum", "_slice", ["_h", "_key"], "_in")
    spread = (
        ranked.withColumn("_part", (F.col("_in_rank") + 0.5) / F.col("_in_size"))
        .withColumn("_slice", F.floor(F.col("_part") * BUCKETS).cast("int"))
        .withColumn("_all", F.lit(0))
    )
    placed = rank_in_group(spread, "_all", "_slice", ["_part", "_stratum", "_h", "_key"], "_at")
    shard = F.expr(f"int(_at_rank * {shards} div _at_size)")
    first = F.expr(f"(_shard * _at_size + {shards - 1}) div {shards}")
    return placed.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").alias("shard"), (F.col("_at_rank") - first).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    shards = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    shards.write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, path: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    The law of the layout is equal row counts; the order is new for another
    number of shards, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = Tables(spark, path).documents.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return stratified_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
