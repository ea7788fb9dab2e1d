"""Exact ranks inside groups of any size, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def hash_bucket(h: str) -> Column:
    """One of ``BUCKETS`` equal slices of the 64-bit hash in column ``h``, in
    the order in which the hashes of a slice sort as signed numbers."""
    return F.floor((F.col(h).cast("double") / 2.0**64 + 0.5) * BUCKETS).cast("int")


def rank_in_group(df: DataFrame, group: str, bucket: str, order: list[str], prefix: str) -> DataFrame:
    """Add ``<prefix>_rank`` (from 0) and ``<prefix>_size`` per value of ``group``.

    ``bucket`` must rise with ``order``; rows are ranked inside a bucket, and the
    counts of the buckets before it are added.  No task sorts a whole group, so
    one group may hold any share of the rows as long as its buckets are even.
    ``group`` and ``bucket`` must not be null.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        df.groupBy(group, bucket)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(f"{prefix}_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn(f"{prefix}_size", F.sum("_n").over(Window.partitionBy(group)))
        .drop("_n")
    )
    local = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order))
    return (
        df.join(counts, [group, bucket])
        .withColumn(f"{prefix}_rank", F.col(f"{prefix}_before") + local - 1)
        .drop(f"{prefix}_before")
    )
