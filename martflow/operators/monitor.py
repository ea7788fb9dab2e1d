"""Monitoring: data-quality checks, event-loss detection, metric anomalies and
feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id, norm_type, ratio, seconds_between, ts

HOUR_US = 3_600_000_000


def data_quality(orders: DataFrame, lines: DataFrame, payments: DataFrame, products: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Named checks with the rows checked and the rows failing, one row each."""

    def dup_rows(df: DataFrame, key: str, name: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count("*").alias("n"))
        return counts.agg(
            F.lit(name).alias("check_name"),
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("failed"),
        )

    def orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias(key)).distinct().withColumn("_found", F.lit(True))
        return df.select(key).join(keys, key, "left").agg(
            F.lit(name).alias("check_name"),
            F.count("*").alias("total"),
            F.count_if(F.col("_found").isNull()).alias("failed"),
        )

    def rows_where(df: DataFrame, bad, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("check_name"), F.count("*").alias("total"), F.count_if(bad).alias("failed"))

    fresh = events.agg(
        F.lit("events_fresh").alias("check_name"),
        F.lit(1).cast("long").alias("total"),
        F.when(
            F.max("received_at").isNull() | (F.max("received_at") < ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(1))), 1
        )
        .otherwise(0)
        .alias("failed"),
    )
    parts = [
        dup_rows(orders, "order_id", "orders_id_unique"),
        dup_rows(lines, "item_id", "lines_id_unique"),
        orphans(lines, "order_id", orders, "order_id", "lines_order_exists"),
        orphans(lines, "product_id", products, "product_id", "lines_product_exists"),
        rows_where(lines, F.col("quantity") <= 0, "lines_quantity_positive"),
        rows_where(orders, F.col("total_amount") < 0, "orders_total_nonnegative"),
        orphans(payments, "order_id", orders, "order_id", "payments_order_exists"),
        rows_where(events, F.col("event_id").isNull() | (F.trim("event_id") == ""), "events_id_present"),
        fresh,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
    ).withColumn("passed", F.col("failed") == 0)


def event_loss(events: DataFrame, drop: float = 0.8, days: int = 7) -> DataFrame:
    """Event types whose daily count falls below ``drop`` x their mean over the
    ``days`` preceding calendar days (missing days count as zero)."""
    ev = dedupe_by_id(events, columns=("event_type", "occurred_at")).select(
        norm_type().alias("event_type"), F.to_date("occurred_at").alias("day")
    )
    counts = ev.groupBy("event_type", "day").agg(F.count("*").alias("count"))
    first_day = ev.agg(F.min("day")).scalar()
    last_day = ev.agg(F.max("day")).scalar()
    grid = (
        counts.select("event_type")
        .distinct()
        .select("event_type", F.explode(F.sequence(first_day, last_day)).alias("day"))
    )
    w = Window.partitionBy("event_type").orderBy("day")
    filled = grid.join(counts, ["event_type", "day"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    judged = filled.withColumn("baseline", F.avg("count").over(w.rowsBetween(-days, -1))).withColumn(
        "n_prior", F.count("*").over(w.rowsBetween(-days, -1))
    )
    return judged.filter(
        (F.col("n_prior") == days) & (F.col("baseline") > 0) & (F.col("count") < drop * F.col("baseline"))
    ).select("event_type", "day", F.col("count").cast("long"), F.col("baseline").cast("double"))


def anomalies(events: DataFrame, bucket_minutes: int = 15, history: int = 96, threshold: float = 3.0) -> DataFrame:
    """15-minute metric values whose z-score against the preceding buckets exceeds the threshold."""
    step = bucket_minutes * 60_000_000
    ev = dedupe_by_id(events, columns=("event_type", "revenue", "occurred_at")).withColumn("event_type", norm_type())
    b = F.timestamp_micros(F.expr(f"unix_micros(occurred_at) div {step}") * step)
    per = ev.groupBy(b.alias("bucket_start")).agg(
        F.count_if(F.col("event_type").isin("page_view", "product_view")).cast("double").alias("page_views"),
        F.count_if(F.col("event_type") == "purchase").cast("double").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("revenue"))), F.lit(0)).cast("double").alias("gmv"),
    )
    lo = per.agg(F.min("bucket_start")).scalar()
    hi = per.agg(F.max("bucket_start")).scalar()
    metrics = per.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col("bucket_start"), F.col(m).alias("value")) for m in ("page_views", "purchases", "gmv")]
            )
        ).alias("x")
    ).select("x.*")
    grid = (
        metrics.select("metric")
        .distinct()
        .select("metric", F.explode(F.sequence(lo, hi, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(bucket_minutes)))).alias("bucket_start"))
    )
    filled = grid.join(metrics, ["metric", "bucket_start"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    w = Window.partitionBy("metric").orderBy("bucket_start").rowsBetween(-history, -1)
    stats = (
        filled.withColumn("mean", F.avg("value").over(w))
        .withColumn("stddev", F.stddev_samp("value").over(w))
        .withColumn("n", F.count("*").over(w))
        .filter((F.col("n") == history) & (F.col("stddev") > 0))
        .withColumn("z", (F.col("value") - F.col("mean")) / F.col("stddev"))
    )
    return stats.filter(F.abs("z") > threshold).select("metric", "bucket_start", "value", "mean", "stddev", "z")


def feed_health(tracking: DataFrame, domain: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Per feed and hour of arrival: rows, missing ids, repeats and delivery lag
    (nearest-rank percentile and maximum)."""

    def feed(df: DataFrame, name: str, event_time: str) -> DataFrame:
        order = [F.col("received_at")] + [
            F.col(c).asc_nulls_last() for c in df.columns if c not in ("event_id", "received_at")
        ]
        w = Window.partitionBy("event_id").orderBy(*order)
        with_id = df.filter(F.col("event_id").isNotNull()).withColumn("_rn", F.row_number().over(w))
        without_id = df.filter(F.col("event_id").isNull()).withColumn("_rn", F.lit(None).cast("int"))
        ranked = with_id.unionByName(without_id)
        return ranked.select(
            F.lit(name).alias("feed"),
            F.date_trunc("hour", "received_at").alias("hour"),
            (F.col("event_id").isNull() | (F.trim("event_id") == "")).alias("missing"),
            (F.col("_rn") > 1).alias("repeat"),
            seconds_between("received_at", event_time).alias("lag"),
        )

    rows = feed(tracking, "tracking", "occurred_at").unionByName(feed(domain, "domain", "event_time"))
    agg = rows.groupBy("feed", "hour").agg(
        F.count("*").alias("rows"),
        F.count_if("missing").alias("missing_id"),
        F.count_if(F.coalesce("repeat", F.lit(False))).alias("repeats"),
        F.max("lag").alias("lag_max_seconds"),
    )
    wh = Window.partitionBy("feed", "hour").orderBy("lag")
    pct = (
        rows.filter(F.col("lag").isNotNull())
        .withColumn("_rn", F.row_number().over(wh))
        .withColumn("_n", F.count("*").over(Window.partitionBy("feed", "hour")))
        .filter(F.col("_rn") == F.greatest(F.ceil(F.col("_n") * percentile), F.lit(1)))
        .select("feed", "hour", F.col("lag").alias("lag_p95_seconds"))
    )
    return agg.join(pct, ["feed", "hour"], "left").select(
        "feed",
        "hour",
        F.col("rows").cast("long"),
        F.col("missing_id").cast("long"),
        F.col("repeats").cast("long"),
        "lag_p95_seconds",
        "lag_max_seconds",
    )


ALERT_METRICS = ("payment_failure_rate", "cancellation_rate", "orders")


def evaluate_alerts(rules: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every window in which a rule's metric lies strictly beyond its threshold.

    ``rules`` is a small table of ``rule_id``, ``metric``, ``window_minutes``,
    ``comparison`` (above or below), ``threshold`` and ``severity``.  The facts are
    counted once per window length, before they meet the rules.  Windows count from
    1970; a share over nothing never fires, and order counts are zero in the empty
    windows between the first and the last order.  An unknown metric is an error.
    """
    asked = rules.select("metric", "window_minutes", "comparison").distinct().collect()
    if unknown := {r.metric for r in asked} - set(ALERT_METRICS):
        raise ValueError(f"unknown alert metrics: {sorted(unknown)}")
    if wrong := {r.comparison for r in asked} - {"above", "below"}:
        raise ValueError(f"unknown comparisons: {sorted(map(str, wrong))}")

    def per_window(facts: DataFrame, minutes: int, bad: str) -> DataFrame:
        seconds = 60 * minutes
        start = F.floor(F.unix_micros("created_at") / F.lit(seconds * 1_000_000)) * seconds
        counted = facts.groupBy(start.cast("long").alias("at"))
        return counted.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == bad).alias("bad"))

    found = []
    for metric, minutes in sorted({(r.metric, r.window_minutes) for r in asked}):
        if metric == "payment_failure_rate":
            values = per_window(payments, minutes, "failed").select("at", (F.col("bad") / F.col("n")).alias("value"))
        elif metric == "cancellation_rate":
            values = per_window(orders, minutes, "cancelled").select("at", (F.col("bad") / F.col("n")).alias("value"))
        else:
            counts = per_window(orders, minutes, "cancelled")
            ends = counts.agg(F.min("at").alias("a"), F.max("at").alias("b"))
            every = ends.filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b", F.lit(60 * minutes).cast("long"))).alias("at"))
            values = every.join(counts, "at", "left").select("at", F.coalesce("n", F.lit(0)).cast("double").alias("value"))
        found.append(values.withColumns({"metric": F.lit(metric), "window_minutes": F.lit(minutes)}))
    if not found:
        found = [rules.select(F.lit(0).cast("long").alias("at"), F.lit(0.0).alias("value"), "metric", "window_minutes")]
    values = found[0]
    for more in found[1:]:
        values = values.unionByName(more)
    above = (F.col("comparison") == "above") & (F.col("value") > F.col("threshold"))
    below = (F.col("comparison") == "below") & (F.col("value") < F.col("threshold"))
    return values.join(rules, ["metric", "window_minutes"]).filter(above | below).select(
        F.col("rule_id").cast("long"),
        F.timestamp_seconds("at").alias("window_start"),
        "metric",
        "value",
        F.col("threshold").cast("double"),
        "severity",
    )


def support_sla(tickets: DataFrame) -> DataFrame:
    """Ticket volume, response and resolution times, and satisfaction by channel and agent.

    Rows with a null ``agent_id`` and ``scope`` ``channel`` cover a whole channel;
    tickets that nobody answered count there and under the agent ``null`` of scope
    ``agent``.  Times are mean hours over the tickets that have them.
    """
    from_creation = {
        "first_response_hours": seconds_between("first_response_at", "created_at") / 3600,
        "resolution_hours": seconds_between("resolved_at", "created_at") / 3600,
    }
    solved = F.col("resolved_at").isNotNull()
    named = tickets.withColumn("channel", F.lower(F.trim("channel")))
    return (
        named.groupingSets([[F.col("channel")], [F.col("channel"), F.col("agent_id")]], "channel", "agent_id")
        .agg(
            F.when(F.grouping("agent_id") == 1, "channel").otherwise("agent").alias("scope"),
            F.count(F.lit(1)).alias("tickets"),
            *(F.avg(hours).alias(name) for name, hours in from_creation.items()),
            ratio(F.count_if(solved & (F.col("contacts") == 1)), F.count_if(solved)).alias("first_contact_resolution"),
            F.avg("satisfaction").alias("satisfaction"),
        )
    )
