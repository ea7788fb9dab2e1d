"""Promotions: redemption limits, campaign reporting and coupon issuing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, is_revenue, money


def _code() -> F.Column:
    return F.upper(F.trim("coupon_code"))


def enforce_limits(orders: DataFrame, per_customer_limit: int = 1, total_limit: int = 1000) -> DataFrame:
    """Accept coupon redemptions in time order up to a per-customer and a total limit per code.

    While a code is under its total limit, exactly the redemptions ranked
    within the customer's first ``per_customer_limit`` are accepted, and the
    code's first ``total_limit`` of those are the accepted ones.  Both are
    top-k selections (``row_number() <= k``), which Spark limits per map task
    before the shuffle, so a very popular code never sorts all its rows in
    one task.  A customer whose early redemptions met the total limit gets
    ``total`` (not ``per_customer``) on later ones, since nothing of theirs
    was accepted.
    """
    cust = F.coalesce(
        F.col("customer_id").cast("string"),
        F.when(F.col("guest_email").isNotNull(), F.concat(F.lit("g:"), F.lower(F.trim("guest_email")))),
        F.concat(F.lit("o:"), F.col("order_id").cast("string")),
    )
    red = orders.filter(
        F.col("coupon_code").isNotNull() & (F.trim("coupon_code") != "") & (F.col("status") != "failed")
    ).select("order_id", _code().alias("coupon_code"), cust.alias("cust"), "created_at")
    order = [F.col("created_at"), F.col("order_id")]
    per_cust = Window.partitionBy("coupon_code", "cust").orderBy(*order)
    ranked = red.withColumn("cust_rank", F.row_number().over(per_cust))
    candidates = ranked.filter(F.col("cust_rank") <= per_customer_limit)
    per_code = Window.partitionBy("coupon_code").orderBy(*order)
    accepted = (
        candidates.withColumn("use_number", F.row_number().over(per_code))
        .filter(F.col("use_number") <= total_limit)
        .select("order_id", "use_number", "coupon_code", "cust")
    )
    cust_accepted = accepted.groupBy("coupon_code", "cust").agg(F.count("*").alias("n_acc"))
    out = (
        ranked.join(accepted.select("order_id", "use_number"), "order_id", "left")
        .join(cust_accepted, ["coupon_code", "cust"], "left")
        .withColumn("n_acc", F.coalesce("n_acc", F.lit(0)))
    )
    ok = F.col("use_number").isNotNull()
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when((F.col("cust_rank") > per_customer_limit) & (F.col("n_acc") >= per_customer_limit), "per_customer")
        .otherwise("total")
    )
    return out.select(
        "order_id", "coupon_code", ok.alias("accepted"), reason.alias("reason"), F.col("use_number").cast("int")
    )


def campaign_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per coupon code and currency: uses, customers, voucher discount, GMV and revenue.

    The voucher discount is the order discount beyond the lines' own discounts.
    """
    line_disc = distinct_lines(lines).groupBy("order_id").agg(F.sum("discount_amount").alias("line_discount"))
    o = orders.filter(F.col("coupon_code").isNotNull() & (F.trim("coupon_code") != "")).join(
        line_disc, "order_id", "left"
    )
    return (
        o.groupBy(_code().alias("coupon_code"), "currency")
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(F.col("discount_amount") - F.coalesce("line_discount", F.lit(0))).alias("voucher_discount"),
            F.sum("total_amount").alias("gmv"),
            F.sum(F.when(is_revenue(), F.col("total_amount")).otherwise(0)).alias("revenue"),
        )
        .select(
            "coupon_code",
            "currency",
            F.col("uses").cast("long"),
            F.col("customers").cast("long"),
            money("voucher_discount").alias("voucher_discount"),
            money("gmv").alias("gmv"),
            money("revenue").alias("revenue"),
        )
    )


def issue_coupons(customers: DataFrame, promotion: str, secret: str) -> DataFrame:
    """One reproducible code per audience member: the first 10 hex digits of a
    keyed SHA-256, widened to 16 digits for every holder of a colliding code."""
    audience = customers.filter(
        (F.col("status") == "active") & F.col("deleted_at").isNull() & F.coalesce("marketing_consent", F.lit(False))
    )
    digest = F.upper(F.sha2(F.concat(F.lit(f"{secret}:{promotion}:"), F.col("customer_id").cast("string")), 256))
    coded = audience.select("customer_id", digest.alias("h")).withColumn("short", F.substring("h", 1, 10))
    clashes = coded.groupBy("short").agg(F.count("*").alias("n")).filter("n > 1").select("short", F.lit(True).alias("clash"))
    return coded.join(clashes, "short", "left").select(
        "customer_id",
        F.lit(promotion).alias("promotion"),
        F.when(F.col("clash"), F.substring("h", 1, 16)).otherwise(F.col("short")).alias("code"),
    )
