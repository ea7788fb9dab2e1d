"""Trailing-window aggregates that never put one key's whole history in a task.

A per-key window such as "payments of this customer in the 24 hours before"
is usually written as a range frame over ``PARTITION BY key``.  When one key
holds a large share of all rows, that partition is sorted by a single task.
Here the time axis is cut into buckets as long as the window.  A bucket holds
its own rows plus the previous bucket's rows shifted forward by one window
length; for a row at t, the window is its own bucket's rows up to t plus the
shifted rows beyond t.  A window partition therefore spans at most two window
lengths of one key, and every row is copied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def trailing_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    out: str,
    value: Column | None = None,
    micros: int | None = None,
    months: int | None = None,
    include_lower: bool = False,
    include_current: bool = True,
) -> DataFrame:
    """Add column ``out``: the sum of ``value`` (default 1, a count) over rows
    of the same non-null ``key`` whose time lies in the trailing window.

    The window is ``micros`` microseconds or ``months`` calendar months long.
    ``include_lower`` closes it at t - window; ``include_current`` closes it
    at t (rows at exactly t, including the row itself).  Rows with a NULL key
    get NULL.  ``id_col`` must identify rows.
    """
    if (micros is None) == (months is None):
        raise ValueError("give exactly one of micros or months")
    val = value.cast("decimal(38,6)") if value is not None else F.lit(1)
    base = df.filter(F.col(key).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(key).alias("_k"), F.col(time_col).alias("_ts"), val.alias("_v")
    )
    if micros is not None:
        bucket = F.expr(f"unix_micros(_ts) div {int(micros)}")
        shifted_ts = F.timestamp_micros(F.unix_micros("_ts") + F.lit(int(micros)))
    else:
        bucket = F.floor(_month_index(F.col("_ts")) / F.lit(int(months)))
        shifted_ts = F.col("_ts") + F.make_ym_interval(F.lit(0), F.lit(int(months)))
    own = base.select("_id", "_k", F.unix_micros("_ts").alias("_t"), bucket.alias("_b"), "_v", F.lit(True).alias("_own"))
    shifted = base.select(
        F.lit(None).cast(base.schema["_id"].dataType).alias("_id"),
        "_k",
        F.unix_micros(shifted_ts).alias("_t"),
        (bucket + 1).alias("_b"),
        "_v",
        F.lit(False).alias("_own"),
    )
    both = own.unionByName(shifted)
    part = Window.partitionBy("_k", "_b")
    upto = part.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    before = part.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    own_v = F.when(F.col("_own"), F.col("_v")).otherwise(F.lit(0))
    sh_v = F.when(~F.col("_own"), F.col("_v")).otherwise(F.lit(0))
    own_part = F.sum(own_v).over(upto if include_current else before)
    sh_total = F.sum(sh_v).over(part)
    sh_part = sh_total - F.coalesce(F.sum(sh_v).over(before if include_lower else upto), F.lit(0))
    counted = (
        both.select("_id", "_own", (F.coalesce(own_part, F.lit(0)) + sh_part).alias(out))
        .filter(F.col("_own"))
        .select(F.col("_id").alias(id_col), out)
    )
    return df.join(counted, id_col, "left")
