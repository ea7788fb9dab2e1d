"""Returns: eligibility, refund amounts, return analytics and abuse risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, half_up, is_revenue, money, ratio, seconds_between, top_category
from martflow.functions.windows import trailing_sum

DAY_US = 86_400_000_000


def eligibility(
    returns: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    restricted=("Beauty",),
    window_days: int = 30,
    max_returns: int = 3,
) -> DataFrame:
    """Reasons a return line fails, in order: not the buyer's own order, not
    delivered, past the window, restricted category, too many returns."""
    o = orders.select("order_id", F.col("customer_id").alias("buyer"), "delivered_at")
    firsts = returns.groupBy("order_id", "return_id").agg(F.min("requested_at").alias("first_req"))
    ranks = firsts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("order_id").orderBy("first_req", "return_id"))
    ).select("return_id", "order_id", "rank")
    j = (
        returns.join(o, "order_id", "left")
        .join(products.select("product_id", top_category().alias("category")), "product_id", "left")
        .join(ranks, ["order_id", "return_id"], "left")
    )
    limit = F.make_dt_interval(F.lit(window_days))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("customer_id").isNull() | ~F.coalesce(F.col("customer_id") == F.col("buyer"), F.lit(False)), F.lit("not_owner")),
            F.when(F.col("delivered_at").isNull(), F.lit("not_delivered")),
            F.when(F.col("requested_at") > F.col("delivered_at") + limit, F.lit("window_passed")),
            F.when(F.col("category").isin(*restricted), F.lit("restricted_category")),
            F.when(F.col("rank") > max_returns, F.lit("too_many_returns")),
        )
    )
    return j.select("return_line_id", "return_id", (F.size(reasons) == 0).alias("eligible"), reasons.alias("reasons"))


SELLER_FAULT_REASONS = ("defective", "wrong_item", "damaged", "not_as_described")
# Refund share by condition of the returned item (others, and unknown, refund in full).
CONDITION_FACTORS = (("new", 1.0), ("opened", 1.0), ("used", 0.7), ("damaged", 0.5))


def refund_amounts(returns: DataFrame, payments: DataFrame, change_of_mind_factor: float = 0.85) -> DataFrame:
    """Refund per return line, capped cumulatively at the order's captured amount.

    Lines are refunded in ``return_line_id`` order; with a running sum of the
    computed refunds C, a line gets min(cap, C_i) - min(cap, C_(i-1)), which is
    the greedy sequential rule without a loop.
    """
    cond = F.lit(1.0)
    for name, f in reversed(CONDITION_FACTORS):
        cond = F.when(F.col("condition_received") == name, F.lit(f)).otherwise(cond)
    factor = F.when(F.col("return_reason").isin(*SELLER_FAULT_REASONS), F.lit(1.0)).otherwise(
        cond * F.when(F.col("return_reason") == "change_of_mind", F.lit(change_of_mind_factor)).otherwise(F.lit(1.0))
    )
    factor = F.when(F.col("return_type") == "exchange", F.lit(0.0)).otherwise(factor)
    base = F.col("unit_price") * F.col("quantity")
    computed = money(half_up(base * factor.cast("decimal(9,6)")))
    captured = (
        payments.filter(F.col("status").isin("captured", "partially_refunded", "refunded"))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("captured"))
    )
    j = returns.select("return_line_id", "order_id", computed.alias("computed")).join(captured, "order_id", "left")
    cap = F.greatest(F.coalesce("captured", F.lit(0)), F.lit(0))
    w = Window.partitionBy("order_id").orderBy("return_line_id")
    upto = F.sum("computed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior = F.coalesce(F.sum("computed").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    refund = F.greatest(F.least(cap, upto) - F.least(cap, prior), F.lit(0))
    return j.select(
        "return_line_id", "order_id", "computed", money(refund).alias("refund")
    ).withColumn("capped", F.col("refund") < F.col("computed"))


def analytics(returns: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return rate, refund cost, processing time and top reason per top-level category."""
    cats = products.select("product_id", top_category().alias("cat"))
    unknown = F.coalesce("cat", F.lit("(unknown)")).alias("category")
    sold = (
        distinct_lines(lines)
        .join(orders.filter(is_revenue()).select("order_id"), "order_id")
        .join(cats, "product_id", "left")
        .groupBy(unknown)
        .agg(F.count_distinct("item_id").alias("sold_lines"))
    )
    r = returns.join(cats, "product_id", "left").select(
        unknown,
        "item_id",
        "refund_amount",
        "return_reason",
        F.when(F.col("refunded_at").isNotNull(), seconds_between("refunded_at", "requested_at") / 86400.0).alias("days"),
    )
    returned = r.groupBy("category").agg(
        F.count_distinct("item_id").alias("returned_lines"),
        F.sum("refund_amount").alias("refund_cost"),
        F.avg("days").alias("avg_processing_days"),
    )
    reasons = (
        r.groupBy("category", "return_reason")
        .agg(F.count("*").alias("n"))
        .groupBy("category")
        .agg(F.min_by("return_reason", F.struct((-F.col("n")).alias("n"), "return_reason")).alias("top_reason"))
    )
    j = sold.join(returned, "category", "full").join(reasons, "category", "left")
    return j.select(
        "category",
        F.coalesce("sold_lines", F.lit(0)).cast("long").alias("sold_lines"),
        F.coalesce("returned_lines", F.lit(0)).cast("long").alias("returned_lines"),
        ratio(F.coalesce("returned_lines", F.lit(0)), "sold_lines").alias("return_rate"),
        money(F.coalesce("refund_cost", F.lit(0))).alias("refund_cost"),
        "avg_processing_days",
        "top_reason",
    )


# Risk weights: (factor, points).
RISK_WEIGHTS = (("return_rate", 30), ("frequency", 25), ("value", 20), ("reason", 10), ("condition", 15))


def return_risk(
    returns: DataFrame,
    orders: DataFrame,
    weights=RISK_WEIGHTS,
    rate_limit: float = 0.3,
    recent_returns: int = 3,
    recent_days: int = 30,
    value_limit: float = 5_000_000,
) -> DataFrame:
    """Abuse score per return from the customer's return rate, recent frequency,
    value, reason and condition; approve below 30, reject above 70."""
    wt = dict(weights)
    per_return = returns.groupBy("return_id").agg(
        F.min_by(F.struct("customer_id", "requested_at"), F.struct("requested_at", "return_line_id")).alias("first"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("value"),
        F.bool_or(F.col("return_reason") == "change_of_mind").alias("mind"),
        F.bool_or(F.col("condition_received").isin("used", "damaged")).alias("worn"),
    ).select("return_id", F.col("first.customer_id").alias("customer_id"), F.col("first.requested_at").alias("requested_at"), "value", "mind", "worn")
    returned_orders = returns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("returned_orders")
    )
    bought = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("orders"))
    rate = returned_orders.join(bought, "customer_id", "left").select(
        "customer_id", ratio("returned_orders", "orders").alias("rate")
    )
    recent = trailing_sum(
        per_return, "customer_id", "requested_at", "return_id", "recent", micros=recent_days * DAY_US, include_lower=True
    )
    j = recent.join(rate, "customer_id", "left")
    score = (
        F.when(F.col("customer_id").isNotNull() & (F.col("rate") > rate_limit), wt["return_rate"]).otherwise(0)
        + F.when(F.col("customer_id").isNotNull() & (F.col("recent") >= recent_returns), wt["frequency"]).otherwise(0)
        + F.when(F.col("value") > value_limit, wt["value"]).otherwise(0)
        + F.when(F.col("mind"), wt["reason"]).otherwise(0)
        + F.when(F.col("worn"), wt["condition"]).otherwise(0)
    )
    j = j.withColumn("score", F.least(score, F.lit(100)).cast("int"))
    return j.select(
        "return_id",
        "customer_id",
        money("value").alias("value"),
        "score",
        F.when(F.col("score") < 30, "approve").when(F.col("score") <= 70, "review").otherwise("reject").alias("decision"),
    )
