"""Finance: payment metrics and risk, settlement reconciliation, tax reporting,
seller payouts and redaction of stored gateway responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, half_up, is_revenue, money, ratio, top_category, ts
from martflow.functions.windows import trailing_sum

SETTLED_STATUSES = ("captured", "partially_refunded", "refunded")


def payment_metrics(payments: DataFrame) -> DataFrame:
    """Success, failure and refund rates per month, method and provider."""
    s = F.col("status")
    agg = payments.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("month"), "payment_method", "payment_provider"
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(s.isin(*SETTLED_STATUSES)).alias("succeeded"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s.isin("refunded", "partially_refunded")).alias("refunded"),
    )
    return agg.select(
        "month",
        "payment_method",
        "payment_provider",
        *[F.col(c).cast("long") for c in ("attempts", "succeeded", "failed", "refunded")],
        ratio("succeeded", "attempts").alias("success_rate"),
        ratio("failed", "attempts").alias("failure_rate"),
        ratio("refunded", "succeeded").alias("refund_rate"),
    )


def reconcile_settlements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Captured payments against gateway settlement lines, per transaction id.

    Both sides are summed per id before the full outer join, so repeated
    settlement lines and duplicate payment ids never multiply rows.
    """
    paid = (
        payments.filter(F.col("status").isin(*SETTLED_STATUSES) & F.col("gateway_transaction_id").isNotNull())
        .groupBy("gateway_transaction_id")
        .agg(F.sum("amount").alias("payment_amount"))
    )
    settled = settlements.groupBy("gateway_transaction_id").agg(
        F.sum("settled_amount").alias("settled_amount"), F.count("*").alias("line_count")
    )
    j = paid.join(settled, "gateway_transaction_id", "full")
    p, s = F.col("payment_amount"), F.col("settled_amount")
    status = (
        F.when(p.isNotNull() & s.isNotNull() & (p == s), "matched")
        .when(p.isNotNull() & s.isNotNull(), "amount_mismatch")
        .when(s.isNotNull(), "gateway_only")
        .otherwise("pending_settlement")
    )
    return j.select(
        "gateway_transaction_id",
        money(p).alias("payment_amount"),
        money(s).alias("settled_amount"),
        money(F.coalesce(s, F.lit(0)) - F.coalesce(p, F.lit(0))).alias("difference"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        status.alias("status"),
    )


def settlement_alert(reconciled: DataFrame, threshold: float = 10_000_000) -> DataFrame:
    """One row: the total absolute difference and whether it exceeds ``threshold``."""
    return reconciled.agg(F.sum(F.abs("difference")).alias("total_abs_difference")).select(
        money(F.coalesce("total_abs_difference", F.lit(0))).alias("total_abs_difference"),
        (F.coalesce("total_abs_difference", F.lit(0)) > threshold).alias("alert"),
    )


def tax_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly taxable amount and tax by country, province, currency and effective rate."""
    o = orders.filter(is_revenue()).select("order_id", "created_at", "shipping_country", "shipping_province", "currency")
    j = distinct_lines(lines).join(o, "order_id")
    taxable = F.col("total_price") - F.col("discount_amount")
    rate = F.when(taxable != 0, half_up(F.col("tax_amount") / taxable, 4)).cast("decimal(9,4)")
    return (
        j.select(
            F.trunc(F.to_date("created_at"), "month").alias("month"),
            "shipping_country",
            "shipping_province",
            "currency",
            rate.alias("tax_rate"),
            taxable.alias("taxable"),
            "tax_amount",
            "order_id",
        )
        .groupBy("month", "shipping_country", "shipping_province", "currency", "tax_rate")
        .agg(
            F.sum("taxable").alias("taxable_amount"),
            F.sum("tax_amount").alias("tax_amount"),
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
        .select(
            "month",
            "shipping_country",
            "shipping_province",
            "currency",
            "tax_rate",
            money("taxable_amount").alias("taxable_amount"),
            money("tax_amount").alias("tax_amount"),
            F.col("lines").cast("long"),
            F.col("orders").cast("long"),
        )
    )


def seller_payouts(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    as_of,
    commission_rates: dict[str, float] | None = None,
    default_commission: float = 0.10,
    fee_rate: float = 0.02,
    maturity_days: int = 7,
) -> DataFrame:
    """Net payout per seller and currency from completed orders.

    Commission (by top-level category) and processing fee are rounded per
    line; a line is held while its order has an open return, payable once
    ``maturity_days`` have passed since completion, else pending.
    """
    now = ts(as_of)
    done = orders.filter((F.col("status") == "completed") & (F.col("completed_at") <= now)).select(
        "order_id", "currency", "completed_at"
    )
    open_returns = (
        returns.filter(F.col("status").isin("requested", "approved", "received"))
        .select("order_id")
        .distinct()
        .withColumn("held", F.lit(True))
    )
    rate = F.lit(default_commission).cast("decimal(9,6)")
    for cat, r in (commission_rates or {}).items():
        rate = F.when(F.col("category") == cat, F.lit(r).cast("decimal(9,6)")).otherwise(rate)
    j = (
        distinct_lines(lines)
        .join(done, "order_id")
        .join(products.select("product_id", top_category().alias("category")), "product_id", "left")
        .join(open_returns, "order_id", "left")
    )
    gross = F.col("total_price") - F.col("discount_amount")
    j = j.select(
        "seller_id",
        "currency",
        gross.alias("gross"),
        half_up(gross * rate).alias("commission"),
        half_up(gross * F.lit(fee_rate).cast("decimal(9,6)")).alias("fee"),
        F.when(F.col("held").isNotNull(), "held")
        .when(F.col("completed_at") + F.make_dt_interval(F.lit(maturity_days)) <= now, "payable")
        .otherwise("pending")
        .alias("state"),
    ).withColumn("net", F.col("gross") - F.col("commission") - F.col("fee"))
    z = F.lit(0)
    return (
        j.groupBy("seller_id", "currency")
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("commission").alias("commission"),
            F.sum("fee").alias("fee"),
            F.sum(F.when(F.col("state") == "payable", F.col("net")).otherwise(z)).alias("payable_net"),
            F.sum(F.when(F.col("state") == "pending", F.col("net")).otherwise(z)).alias("pending_net"),
            F.sum(F.when(F.col("state") == "held", F.col("net")).otherwise(z)).alias("held_net"),
        )
        .select("seller_id", "currency", *[money(c).alias(c) for c in ("gross", "commission", "fee", "payable_net", "pending_net", "held_net")])
    )


# Default risky countries for payment screening.
RISKY_COUNTRIES = ("NG", "RU")


def velocity_flags(
    payments: DataFrame,
    risky_countries=RISKY_COUNTRIES,
    amount_limit: float = 10_000,
    max_per_day: int = 10,
    weight: int = 40,
    block_above: int = 75,
) -> DataFrame:
    """Fraud score per payment from amount, country and 24-hour velocity."""
    counted = trailing_sum(payments, "customer_id", "created_at", "payment_id", "n24", micros=86_400_000_000)
    factors = F.array_compact(
        F.array(
            F.when(F.col("amount") > amount_limit, F.lit("high_amount")),
            F.when(F.upper(F.trim("country_code")).isin(*risky_countries), F.lit("risky_country")),
            F.when(F.col("n24") > max_per_day, F.lit("velocity")),
        )
    )
    return counted.select("payment_id", factors.alias("factors")).select(
        "payment_id",
        (F.size("factors") * weight).cast("int").alias("score"),
        "factors",
        F.when(F.size("factors") * weight > block_above, "block").otherwise("allow").alias("decision"),
    )


def redact_gateway_responses(payments: DataFrame) -> DataFrame:
    """Mask ``card.last4`` in stored gateway responses.

    The response is parsed and the value replaced at its path, so braces inside
    texts, nested objects and other ``card`` objects can neither hide the digits
    nor be masked by mistake.  Responses without a text at ``card.last4`` are
    returned as stored; those that don't parse as an object become null.
    """
    v = F.try_parse_json("gateway_response")
    is_obj = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    has_last4 = F.schema_of_variant(F.try_variant_get(v, "$.card.last4", "variant")) == "STRING"

    def replaced(path: str, key: str, value: Column) -> Column:
        fields = F.try_variant_get(v, path, "map<string,variant>")
        return F.to_variant_object(F.transform_values(fields, lambda k, x: F.when(k == key, value).otherwise(x)))

    masked = replaced("$", "card", replaced("$.card", "last4", F.parse_json(F.lit('"****"'))))
    ok = F.coalesce(is_obj, F.lit(False))
    hit = ok & F.coalesce(has_last4, F.lit(False))
    return payments.select(
        "payment_id",
        F.when(hit, F.to_json(masked)).when(ok, F.col("gateway_response")).alias("gateway_response_masked"),
        hit.alias("was_masked"),
    )


def reconcile_payouts(ledger: DataFrame, disbursements: DataFrame) -> DataFrame:
    """What each seller was owed for a week against what was paid, per currency.

    Owed is released escrow less commission, fees and penalties booked in the week,
    and nothing where deductions exceed it.
    """
    keys = ["seller_id", "week_start", "currency"]
    signed = F.when(F.col("kind") == "escrow_released", F.col("amount")).otherwise(-F.col("amount"))
    owed = ledger.withColumn("week_start", F.to_date(F.date_trunc("week", "booked_at"))).groupBy(*keys)
    owed = owed.agg(money(F.greatest(F.sum(signed), F.lit(0))).alias("owed"))
    paid = disbursements.groupBy(*keys).agg(money(F.sum("amount")).alias("paid"))
    none = money(F.lit(0))
    both = owed.join(paid, keys, "full").withColumns({"owed": F.coalesce("owed", none), "paid": F.coalesce("paid", none)})
    difference = F.col("paid") - F.col("owed")
    status = F.when(difference < 0, "underpaid").when(difference > 0, "overpaid").otherwise("matched")
    return both.select(*keys, "owed", "paid", money(difference).alias("difference"), status.alias("status"))
