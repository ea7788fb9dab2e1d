"""Live metrics, business alerts and online users from streaming feeds.

``live_metrics`` and ``metric_alerts`` need exact distinct counts and
window-to-window comparisons, which streaming aggregations cannot keep.  Each
micro-batch therefore writes its new (deduplicated, on-time) rows to its own
folder of a slim store partitioned by day.  ``live_metrics`` recomputes the months
it touched from that store and replaces those partitions of its table (dynamic
partition overwrite); ``metric_alerts`` appends the windows that have closed.  All
writes are idempotent, so a replayed batch changes nothing.  ``online_users`` is a true streaming aggregation (sliding
windows with a mergeable distinct-count sketch) whose updated rows are
upserted by window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id, money, norm_type, ratio
from martflow.functions.events import payload, vstr
from martflow.sources.store import write_partitions
from martflow.streaming.ingest import stored

MAX_LATENESS_US = 48 * 3_600_000_000
BUCKET_US = 15 * 60_000_000


def on_time(events: DataFrame, event_time: str = "occurred_at") -> DataFrame:
    """Rows received at most 48 hours after they happened."""
    return events.filter(F.unix_micros("received_at") - F.unix_micros(event_time) <= MAX_LATENESS_US)


def store_facts(facts: DataFrame, batch_id: int, store: str) -> list:
    """Store the facts whose event id no earlier batch has, and return all days of ``facts``.

    Each batch has its own folder.  A batch that is replayed after a stop writes
    it anew and names the same days again, so nothing is stored twice, rows
    without an id included, and no day misses its update.
    """
    spark = facts.sparkSession
    facts = facts.persist()
    days = [r[0] for r in facts.select("day").distinct().collect()]
    seen = stored(spark, store, ["event_id", "batch_id"])
    fresh = facts
    if seen is not None:
        fresh = facts.join(seen.filter(F.col("batch_id") < batch_id), "event_id", "left_anti")
    # A few files per day and batch instead of one per task and day: rows of a
    # day spread over (shuffle partitions / 8) writers, keyed by event id.
    writers = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    spread = F.pmod(F.xxhash64("event_id"), F.lit(writers))
    folder = f"{store}/batch_id={batch_id}"
    fresh.repartition("day", spread).write.mode("overwrite").partitionBy("day").parquet(folder)
    facts.unpersist()
    return days


def tracking_facts(events: DataFrame) -> DataFrame:
    """On-time, deduplicated clickstream rows reduced to what the live views need."""
    ev = dedupe_by_id(on_time(events)).withColumn("event_type", norm_type())
    m = F.try_parse_json("metadata")
    return ev.select(
        "event_id",
        "event_type",
        "session_id",
        "order_id",
        "revenue",
        "occurred_at",
        F.try_variant_get(m, "$.results", "double").alias("results"),
        F.to_date("occurred_at").alias("day"),
    )


def daily_metrics(facts: DataFrame) -> DataFrame:
    """GMV, orders, page views, sessions and conversion per UTC day."""
    purchase = F.col("event_type") == "purchase"
    agg = facts.groupBy("day").agg(
        F.sum(F.when(purchase, F.col("revenue"))).alias("gmv"),
        F.count_distinct(F.when(purchase, F.col("order_id"))).alias("orders"),
        F.count_if(F.col("event_type").isin("page_view", "product_view")).alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return agg.select(
        "day",
        money(F.coalesce("gmv", F.lit(0))).alias("gmv"),
        F.col("orders").cast("long"),
        F.col("page_views").cast("long"),
        F.col("sessions").cast("long"),
        ratio("orders", "sessions").alias("conversion"),
    )


def _month_days(days) -> list:
    """Every day of the months that contain ``days``.

    The small derived outputs (daily metrics, alerts) are partitioned by
    month: a touched day rewrites its month, which keeps those outputs to a
    dozen partitions a year instead of hundreds of one-row files.
    """
    out = set()
    for m in {d.replace(day=1) for d in days}:
        d = m
        while d.month == m.month:
            out.add(d)
            d += datetime.timedelta(days=1)
    return sorted(out)


def run_live_metrics(stream: DataFrame, store: str, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep daily live metrics current; the default trigger refreshes every 30 seconds
    (``availableNow`` processes what is there and stops)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        days = store_facts(tracking_facts(batch), batch_id, store)
        if days:
            span = _month_days(days)
            facts = batch.sparkSession.read.parquet(store).filter(F.col("day").isin(span))
            daily = daily_metrics(facts).withColumn("m", F.trunc("day", "month"))
            write_partitions(daily.repartition("m"), out, ["m"])

    (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
        .awaitTermination()
    )


def payment_facts(events: DataFrame) -> DataFrame:
    """On-time, deduplicated payment.processed events with their status."""
    ev = dedupe_by_id(on_time(events.filter(F.col("event_type") == "payment.processed"), "event_time"))
    return ev.select(
        "event_id",
        vstr(payload(), "status").alias("status"),
        F.col("event_time").alias("occurred_at"),
        F.to_date("event_time").alias("day"),
    )


def _bucket(c: str) -> F.Column:
    return F.timestamp_micros(F.expr(f"unix_micros({c}) div {BUCKET_US}") * BUCKET_US)


# Alert rules: (name, threshold).
ALERT_THRESHOLDS = (("gmv_drop", 0.7), ("zero_result_searches", 0.2), ("checkout_errors", 0.01), ("payment_failures", 0.05))


def window_alerts(tracking: DataFrame, payments: DataFrame) -> DataFrame:
    """Alerts per 15-minute window from clickstream and payment facts."""
    th = dict(ALERT_THRESHOLDS)
    t = tracking.withColumn("window_start", _bucket("occurred_at")).groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("revenue"))), F.lit(0)).cast("double").alias("gmv"),
        F.count_if(F.col("event_type") == "search").alias("searches"),
        F.count_if((F.col("event_type") == "search") & (F.col("results") == 0)).alias("zero"),
        F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
        F.count_if(F.col("event_type") == "checkout_error").alias("errors"),
    )
    prev = t.select((F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_start"), F.col("gmv").alias("prev_gmv"))
    p = payments.withColumn("window_start", _bucket("occurred_at")).groupBy("window_start").agg(
        F.count("*").alias("payments"), F.count_if(F.col("status") == "failed").alias("failed")
    )
    j = t.join(p, "window_start", "full").join(prev, "window_start", "left")
    z = F.lit(0)
    gmv_ratio = ratio(F.coalesce("gmv", z), "prev_gmv")
    zero_share = ratio("zero", "searches")
    err_share = ratio("errors", "checkouts")
    fail_share = ratio("failed", "payments")
    alerts = F.array_compact(
        F.array(
            F.when((F.col("prev_gmv") > 0) & (gmv_ratio < th["gmv_drop"]), F.struct(F.lit("gmv_drop").alias("alert"), gmv_ratio.alias("value"))),
            F.when(zero_share > th["zero_result_searches"], F.struct(F.lit("zero_result_searches").alias("alert"), zero_share.alias("value"))),
            F.when(err_share > th["checkout_errors"], F.struct(F.lit("checkout_errors").alias("alert"), err_share.alias("value"))),
            F.when(fail_share > th["payment_failures"], F.struct(F.lit("payment_failures").alias("alert"), fail_share.alias("value"))),
        )
    )
    thresholds = F.create_map(*[x for name, v in ALERT_THRESHOLDS for x in (F.lit(name), F.lit(v))])
    return (
        j.filter(F.col("gmv").isNotNull() | F.col("payments").isNotNull())
        .select("window_start", F.explode(alerts).alias("a"))
        .select("window_start", "a.alert", "a.value", thresholds[F.col("a.alert")].alias("threshold"))
    )


def alert_facts(spark: SparkSession, store: str, since=None) -> tuple[DataFrame, DataFrame]:
    """The stored clickstream and payment facts from the day of ``since`` on."""
    kept = []
    for feed, columns in (
        ("tracking", "event_type string, revenue decimal(18,2), occurred_at timestamp, results double, day date"),
        ("payments", "status string, occurred_at timestamp, day date"),
    ):
        none = spark.createDataFrame([], columns)
        facts = stored(spark, f"{store}/{feed}", none.columns)
        kept.append(none if facts is None else facts if since is None else facts.filter(F.col("day") >= F.to_date(F.lit(since))))
    return kept[0], kept[1]


def closed_until(spark: SparkSession, arrivals: str, before_batch: int | None = None):
    """Start of the first window that may still change; null while one feed has brought nothing.

    Rows count only up to 48 hours after they happened, so a window is closed once
    both feeds have brought rows that arrived that long after its end.
    """
    seen = stored(spark, arrivals, ["tracking_at", "domain_at", "batch_id"])
    if seen is None:
        return None
    if before_batch is not None:
        seen = seen.filter(F.col("batch_id") < before_batch)
    latest = seen.agg(F.max("tracking_at").alias("t"), F.max("domain_at").alias("d"))
    both = F.when(F.col("t").isNotNull() & F.col("d").isNotNull(), F.least("t", "d"))
    return latest.select(both.alias("at")).select(_bucket("at - INTERVAL 48 HOURS")).first()[0]


def alerts_from(spark: SparkSession, store: str, since) -> DataFrame:
    """Alerts of the windows from ``since`` on (all windows without it)."""
    before = since and since - datetime.timedelta(minutes=15)
    alerts = window_alerts(*alert_facts(spark, store, before))
    return alerts if since is None else alerts.filter(F.col("window_start") >= F.lit(since))


def run_metric_alerts(
    tracking_stream: DataFrame, domain_stream: DataFrame, store: str, out: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Append the alerts of each 15-minute window to ``out`` once the window is closed.

    Both feeds run as one stream.  Each batch stores its facts and the latest arrival of
    either feed, and writes the windows that closed since the batch before to a folder of
    its own.  A replayed batch writes the same folder again; no other is touched.
    """
    feeds = tracking_stream.select(F.struct("*").alias("tracking")).unionByName(
        domain_stream.select(F.struct("*").alias("domain")), allowMissingColumns=True
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tracking, domain = (batch.filter(F.col(f).isNotNull()).select(f"{f}.*") for f in ("tracking", "domain"))
        store_facts(tracking_facts(tracking), batch_id, f"{store}/tracking")
        store_facts(payment_facts(domain), batch_id, f"{store}/payments")
        latest = batch.agg(F.max("tracking.received_at").alias("tracking_at"), F.max("domain.received_at").alias("domain_at"))
        latest.write.mode("overwrite").parquet(f"{store}/arrivals/batch_id={batch_id}")
        since = closed_until(spark, f"{store}/arrivals", batch_id)
        until = closed_until(spark, f"{store}/arrivals", batch_id + 1)
        if until is not None and until != since:
            closed = alerts_from(spark, store, since).filter(F.col("window_start") < F.lit(until))
            closed.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    (
        feeds.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )


def current_alerts(spark: SparkSession, store: str, out: str) -> DataFrame:
    """The appended alerts of closed windows, and those of open windows as they stand now."""
    now = alerts_from(spark, store, closed_until(spark, f"{store}/arrivals"))
    closed = stored(spark, out, now.columns)
    return now if closed is None else closed.unionByName(now)


def online_users_stream(stream: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct signed-in users in 5-minute windows sliding every minute."""
    return (
        on_time(stream)
        .filter(F.col("user_id").isNotNull())
        .withWatermark("occurred_at", "48 hours")
        .groupBy(F.window("occurred_at", "5 minutes", "1 minute"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "users")
    )


def run_online_users(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Write each batch's updated windows to its own folder (replays overwrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    (
        online_users_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )


def latest_windows(updates: DataFrame) -> DataFrame:
    """The last written value of each window."""
    return (
        updates.groupBy("window_start")
        .agg(F.max_by(F.struct("window_end", "users"), "batch_id").alias("w"))
        .select("window_start", F.col("w.window_end").alias("window_end"), F.col("w.users").cast("long").alias("users"))
    )
