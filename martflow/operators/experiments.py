"""Experiments: sticky variant assignment and results with a two-proportion z-test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id, is_revenue, norm_type, ratio
from martflow.operators.fulfillment import md5_bucket

# Default variants: (name, share of traffic in percent), in bucket order.
DEFAULT_VARIANTS = (("control", 50), ("treatment", 50))
BUCKETS = 10_000


def variant_of(bucket: Column, variants=DEFAULT_VARIANTS) -> Column:
    """Variants take consecutive ranges of the 10,000 buckets, weight x 100 wide."""
    out = F.lit(None).cast("string")
    hi = 0
    ranges = []
    for name, pct in variants:
        ranges.append((hi, hi + pct * 100, name))
        hi += pct * 100
    for lo, up, name in reversed(ranges):
        out = F.when((bucket >= lo) & (bucket < up), F.lit(name)).otherwise(out)
    return out


def assignment_bucket(experiment: str, unit: Column) -> Column:
    return md5_bucket(F.concat(F.lit(f"{experiment}:"), unit.cast("string")), BUCKETS).cast("int")


def assign(customers: DataFrame, experiment: str = "hp_banner", variants=DEFAULT_VARIANTS) -> DataFrame:
    """Every customer's reproducible variant: a hash of the experiment and customer id."""
    b = assignment_bucket(experiment, F.col("customer_id"))
    return customers.select(
        "customer_id", F.lit(experiment).alias("experiment"), b.alias("bucket"), variant_of(b, variants).alias("variant")
    )


def results(
    events: DataFrame,
    orders: DataFrame,
    experiment: str = "hp_banner",
    variants=DEFAULT_VARIANTS,
    min_days: int = 14,
    max_days: int = 28,
    min_users: int = 10_000,
    z_crit: float = 1.96,
) -> DataFrame:
    """Conversion and VND order value per variant against control, with a
    pooled two-sided z-test and a runtime and sample-size gate."""
    m = F.try_parse_json("metadata")
    exp = F.when(F.schema_of_variant(F.try_variant_get(m, "$.exp", "variant")) == "STRING", F.try_variant_get(m, "$.exp", "string"))
    exposed = (
        events.filter(F.col("user_id").isNotNull() & (exp == experiment))
        .groupBy("user_id")
        .agg(F.min("occurred_at").alias("exposed_at"))
        .withColumn("variant", variant_of(assignment_bucket(experiment, F.col("user_id")), variants))
    )
    o = orders.filter(is_revenue() & F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("user_id"), "created_at", "currency", "total_amount"
    )
    conv = exposed.join(o, "user_id").filter(F.col("created_at") >= F.col("exposed_at"))
    per_user = conv.groupBy("user_id").agg(F.lit(True).alias("converted"))
    vnd = conv.filter(F.col("currency") == "VND")
    aov = vnd.groupBy("variant").agg(F.avg(F.col("total_amount").cast("double")).alias("aov_vnd"))
    arms = (
        exposed.join(per_user, "user_id", "left")
        .groupBy("variant")
        .agg(F.count("*").alias("users"), F.count_if(F.col("converted").isNotNull()).alias("converters"))
        .join(aov, "variant", "left")
        .withColumn("conversion", F.col("converters") / F.col("users"))
    )
    control_name = variants[0][0]
    ctl = arms.filter(F.col("variant") == control_name)
    runtime = exposed.agg((F.unix_micros(F.max("exposed_at")) - F.unix_micros(F.min("exposed_at"))).alias("r")).scalar()
    j = (
        arms.withColumn("c_users", ctl.agg(F.max("users")).scalar())
        .withColumn("c_conv", ctl.agg(F.max("converters")).scalar())
        .withColumn("c_rate", ctl.agg(F.max("conversion")).scalar())
    )
    pooled = (F.col("converters") + F.col("c_conv")) / (F.col("users") + F.col("c_users"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("users") + 1 / F.col("c_users")))
    is_ctl = F.col("variant") == control_name
    z = F.when(~is_ctl & (se > 0), (F.col("conversion") - F.col("c_rate")) / se)
    sig = F.abs(z) >= z_crit
    day = 86_400_000_000
    winner = sig & (F.col("conversion") > F.col("c_rate")) & (runtime >= min_days * day) & (F.col("users") >= min_users) & (F.col("c_users") >= min_users)
    decision = F.when(is_ctl, F.lit(None).cast("string")).when(winner, "winner").when(runtime > max_days * day, "inconclusive").otherwise("running")
    return j.select(
        "variant",
        F.col("users").cast("long"),
        F.col("converters").cast("long"),
        "conversion",
        "aov_vnd",
        z.alias("z"),
        F.when(z.isNotNull(), sig).alias("significant"),
        decision.alias("decision"),
    )


def hourly_guardrail_metrics(events: DataFrame, payments: DataFrame, experiment: str, variants=DEFAULT_VARIANTS) -> DataFrame:
    """Per hour and variant: checkout attempts and errors, search latency
    (95th percentile, approximate), and payments and failed payments.

    Users take their variant from the same hash as :func:`assign`.  A payment
    belongs to the user whose purchase event names its order; the order-to-user
    map is a distinct projection, joined on ``order_id`` (both sides shuffle).
    """
    ev = dedupe_by_id(events).withColumn("event_type", norm_type()).filter(F.col("user_id").isNotNull())
    ev = ev.withColumn("variant", variant_of(assignment_bucket(experiment, F.col("user_id")), variants))
    ev = ev.withColumn("hour", F.date_trunc("hour", "occurred_at"))
    latency = F.try_variant_get(F.try_parse_json("metadata"), "$.latency_ms", "double")
    ev_m = ev.groupBy("hour", "variant").agg(
        F.count_if(F.col("event_type").isin("checkout", "checkout_error")).alias("checkouts"),
        F.count_if(F.col("event_type") == "checkout_error").alias("checkout_errors"),
        F.percentile_approx(F.when(F.col("event_type") == "search", latency), 0.95, 10_000).cast("double").alias("latency_p95"),
    )
    owners = ev.filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull()).select("order_id", "variant").distinct()
    pay = dedupe_by_id(payments, "payment_id", ("updated_at",)).join(owners, "order_id").withColumn(
        "hour", F.date_trunc("hour", "created_at")
    )
    pay_m = pay.groupBy("hour", "variant").agg(
        F.count("*").alias("payments"), F.count_if(F.col("status") == "failed").alias("failed_payments")
    )
    z = F.lit(0)
    return ev_m.join(pay_m, ["hour", "variant"], "full_outer").select(
        "hour",
        "variant",
        F.coalesce("checkouts", z).cast("long").alias("checkouts"),
        F.coalesce("checkout_errors", z).cast("long").alias("checkout_errors"),
        "latency_p95",
        F.coalesce("payments", z).cast("long").alias("payments"),
        F.coalesce("failed_payments", z).cast("long").alias("failed_payments"),
    )


def guardrails(
    metrics: DataFrame,
    control: str = "control",
    min_checkouts: int = 20,
    max_error_ratio: float = 2.0,
    max_added_latency_ms: float = 200.0,
    max_payment_failure_increase: float = 0.01,
) -> DataFrame:
    """Each treatment hour against control in the same hour.

    ``stop`` when the checkout error rate exceeds ``max_error_ratio`` times
    control's (with at least ``min_checkouts`` attempts in both), or the search
    latency control's by more than ``max_added_latency_ms``; ``pause`` when the
    payment failure rate exceeds control's by more than
    ``max_payment_failure_increase``; else ``continue``.  ``first_stop`` marks the first stopping
    hour of each variant: the point at which the experiment is halted.
    """
    c = metrics.filter(F.col("variant") == control).select(
        "hour",
        F.col("checkouts").alias("c_checkouts"),
        ratio("checkout_errors", "checkouts").alias("control_error_rate"),
        F.col("latency_p95").alias("control_latency_p95"),
        F.col("payments").alias("c_payments"),
        ratio("failed_payments", "payments").alias("control_payment_failure_rate"),
    )
    t = metrics.filter((F.col("variant") != control) & F.col("variant").isNotNull()).select(
        "hour",
        "variant",
        "checkouts",
        ratio("checkout_errors", "checkouts").alias("error_rate"),
        "latency_p95",
        "payments",
        ratio("failed_payments", "payments").alias("payment_failure_rate"),
    )
    j = t.join(c, "hour", "left")
    enough = (F.col("checkouts") >= min_checkouts) & (F.coalesce("c_checkouts", F.lit(0)) >= min_checkouts)
    enough_pay = (F.col("payments") >= min_checkouts) & (F.coalesce("c_payments", F.lit(0)) >= min_checkouts)
    err = enough & (F.col("error_rate") > F.col("control_error_rate") * max_error_ratio)
    payf = enough_pay & (F.col("payment_failure_rate") - F.col("control_payment_failure_rate") > max_payment_failure_increase)
    slow = F.coalesce(F.col("latency_p95") > F.col("control_latency_p95") + max_added_latency_ms, F.lit(False))
    action = F.when(F.coalesce(err, F.lit(False)) | slow, "stop").when(F.coalesce(payf, F.lit(False)), "pause").otherwise("continue")
    out = j.select(
        "hour", "variant", "error_rate", "control_error_rate", "latency_p95", "control_latency_p95",
        "payment_failure_rate", "control_payment_failure_rate", action.alias("action"),
    )
    w = Window.partitionBy("variant").orderBy("hour")
    stops = F.sum(F.when(F.col("action") == "stop", 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.withColumn("first_stop", (F.col("action") == "stop") & (stops == 1))
