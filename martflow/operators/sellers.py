"""Sellers: the thirty-day scorecard with tiers and suspensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, ratio

# Score parts and their weights.  The 25 points of seller response (rate 15, time
# 10) are not in the order data; they are shared out in proportion.
SCORE_WEIGHTS = {"on_time": 30.0, "cancellation": 20.0, "returns": 15.0, "rating": 10.0}
# Tiers by the score that they must exceed or, for all but the first, reach.
TIERS = (("star", 90.0), ("preferred", 75.0), ("standard", 60.0))
LOWEST_TIER = "under_observation"


def seller_scorecard(
    orders: DataFrame,
    lines: DataFrame,
    returns: DataFrame,
    reviews: DataFrame,
    as_of: Column,
    days: int = 30,
    on_time_days: int = 5,
    suspend_below: float = 40.0,
    suspend_after: int = 3,
) -> DataFrame:
    """Per seller over the ``days`` before ``as_of``: on-time delivery
    (delivered within ``on_time_days`` of the order), cancellation rate,
    return rate (returned over sold units) and mean approved rating, combined
    into a 0-100 score; parts without data drop out and the rest are
    re-weighted.  A seller is suspended whose score was below ``suspend_below``
    in each of the last ``suspend_after`` periods of ``days``; a period without
    orders breaks the run.

    Every fact is reduced to one row per seller and period before the joins.
    """
    key = ["seller_id", "period"]
    period = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), as_of) / (days * 86_400_000_000)).cast("int")
    recent = (F.col("created_at") < as_of) & (F.col("created_at") > as_of - F.make_interval(days=F.lit(days * suspend_after)))
    o = orders.filter(recent).select("order_id", "status", "created_at", "delivered_at", period.alias("period"))
    sl = distinct_lines(lines).filter(F.col("seller_id").isNotNull()).join(o, "order_id")
    delivered = F.col("delivered_at").isNotNull()
    on_time = delivered & (F.col("delivered_at") <= F.col("created_at") + F.make_interval(days=F.lit(on_time_days)))
    per_order = sl.groupBy(*key, "order_id").agg(
        F.first("status").alias("status"), F.max(delivered.cast("int")).alias("delivered"), F.max(on_time.cast("int")).alias("on_time")
    )
    o_m = per_order.groupBy(*key).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.sum("delivered").alias("delivered"),
        F.sum("on_time").alias("on_time"),
    )
    u_m = sl.groupBy(*key).agg(F.sum("quantity").alias("units"))
    ret = returns.select("item_id", F.col("quantity").alias("returned")).join(sl.select("item_id", *key), "item_id")
    r_m = ret.groupBy(*key).agg(F.sum("returned").alias("returned"))
    prod_seller = sl.select("product_id", *key).distinct()
    rv = reviews.filter((F.col("status") == "approved") & recent).select("product_id", "rating", period.alias("period"))
    v_m = rv.join(prod_seller, ["product_id", "period"]).groupBy(*key).agg(F.avg("rating").alias("rating"))
    j = o_m.join(u_m, key).join(r_m, key, "left").join(v_m, key, "left")
    parts = {
        "on_time": ratio("on_time", "delivered"),
        "cancellation": 1.0 - ratio("cancelled", "orders"),
        "returns": F.greatest(1.0 - ratio(F.coalesce("returned", F.lit(0)), "units"), F.lit(0.0)),
        "rating": F.col("rating") / 5.0,
    }
    num = sum(F.coalesce(p * SCORE_WEIGHTS[k], F.lit(0.0)) for k, p in parts.items())
    den = sum(F.when(p.isNotNull(), F.lit(SCORE_WEIGHTS[k])).otherwise(F.lit(0.0)) for k, p in parts.items())
    score = F.try_divide(num * 100.0, den)
    tier = F.lit(LOWEST_TIER)
    for name, cut in reversed(TIERS):
        reached = F.col("score") > cut if name == TIERS[0][0] else F.col("score") >= cut
        tier = F.when(reached, F.lit(name)).otherwise(tier)
    scored = j.withColumn("score", score)
    low = scored.groupBy("seller_id").agg(F.count_if(F.col("score") < suspend_below).alias("low"))
    return (
        scored.filter("period = 0")
        .join(low, "seller_id")
        .select(
            "seller_id",
            F.col("orders").cast("long"),
            ratio("on_time", "delivered").alias("on_time_rate"),
            ratio("cancelled", "orders").alias("cancellation_rate"),
            ratio(F.coalesce("returned", F.lit(0)), "units").alias("return_rate"),
            F.col("rating").cast("double").alias("average_rating"),
            "score",
            tier.alias("tier"),
            (F.col("low") == suspend_after).alias("suspended"),
        )
    )
