"""Shopper journeys from the clickstream: activity, funnels, carts, checkout
drop-off, attribution, recently viewed products and sessions.

Every operator starts from :func:`clean_events`: repeats of an event id count
once (the earliest arrival wins) and event types are trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id, norm_type, ratio, seconds_between

FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")
DAY_US = 86_400_000_000


def by_time() -> Column:
    """Event order: time, then event id (rows without an id last)."""
    return F.struct("occurred_at", F.col("event_id").isNull().alias("no_id"), "event_id")


def clean_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicated clickstream with normalized ``event_type``; with ``columns``, only
    those besides the event's id, type and arrival."""
    needed = ("event_type", *columns) if columns else None
    return dedupe_by_id(events, columns=needed).withColumn("event_type", norm_type())


def _meta(c: str = "metadata") -> Column:
    return F.try_parse_json(F.col(c))


def _meta_str(v: Column, field: str) -> Column:
    """A metadata field, only when it is a JSON string."""
    sub = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def active_users(events: DataFrame) -> DataFrame:
    """Exact daily active users, page views, sessions, bounce rate and session length.

    A session's day-slice is its rows on that UTC day.  Two aggregates share
    one scan: one per day, one per (day, session) that is then rolled up.
    """
    ev = clean_events(events, "user_id", "session_id", "occurred_at").withColumn("day", F.to_date("occurred_at"))
    daily =ev.groupBy("day").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(F.col("event_type").isin("page_view", "product_view")).alias("page_views"),
    )
    slices = (
        ev.filter(F.col("session_id").isNotNull())
        .groupBy("day", "session_id")
        .agg(F.count("*").alias("n"), F.min("occurred_at").alias("lo"), F.max("occurred_at").alias("hi"))
        .groupBy("day")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("n") == 1).alias("bounced"),
            F.avg(seconds_between("hi", "lo")).alias("avg_session_seconds"),
        )
    )
    return daily.join(slices, "day", "left").select(
        "day",
        F.col("dau").cast("long"),
        F.col("page_views").cast("long"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        ratio("bounced", "sessions").alias("bounce_rate"),
        "avg_session_seconds",
    )


def daily_user_sketches(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """One mergeable HyperLogLog sketch of signed-in users per UTC day."""
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy(F.to_date("occurred_at").alias("day"))
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Daily and monthly approximate active users, months merged from the daily sketches."""
    days = sketches.select(
        F.lit("day").alias("grain"),
        F.col("day").alias("period_start"),
        F.hll_sketch_estimate("sketch").cast("long").alias("users"),
    )
    months = (
        sketches.groupBy(F.trunc("day", "month").alias("period_start"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            F.lit("month").alias("grain"),
            "period_start",
            F.hll_sketch_estimate("sketch").cast("long").alias("users"),
        )
    )
    return days.unionByName(months)


def stage_funnel(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Distinct sessions reaching each stage in any order, with stage-to-stage rates."""
    ev = clean_events(events, "session_id").filter(F.col("session_id").isNotNull() & F.col("event_type").isin(*steps))
    per_session = ev.groupBy("session_id").agg(
        *[F.bool_or(F.col("event_type") == s).alias(f"s{i}") for i, s in enumerate(steps, 1)]
    )
    counts = per_session.agg(*[F.count_if(f"s{i}").alias(f"s{i}") for i in range(1, len(steps) + 1)])
    stack = ", ".join(f"{i}, '{s}', s{i}" for i, s in enumerate(steps, 1))
    rows = counts.selectExpr(f"stack({len(steps)}, {stack}) AS (step_index, step, sessions)")
    w = Window.orderBy("step_index")
    return rows.select(
        F.col("step_index").cast("int"),
        "step",
        F.col("sessions").cast("long"),
        ratio("sessions", F.lag("sessions").over(w)).alias("rate_from_previous"),
        ratio("sessions", F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias(
            "rate_from_first"
        ),
    )


def ordered_funnel(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Ordered funnel per device: each step must follow the step before it.

    t1 is the session's first ``page_view``; tk the first step-k row at or
    after t(k-1).  Each step is one aggregate over that step's rows joined to
    the per-session times so far: only rows of one event type are shuffled
    per step, and partial aggregation absorbs very large sessions.
    """
    ev = clean_events(events, "session_id", "device_type", "occurred_at").filter(F.col("session_id").isNotNull())
    sessions = ev.groupBy("session_id").agg(
        F.min_by("device_type", by_time()).alias("device")
    )
    reached = (
        ev.filter(F.col("event_type") == steps[0]).groupBy("session_id").agg(F.min("occurred_at").alias("t1"))
    )
    for k in range(2, len(steps) + 1):
        prev = f"t{k - 1}"
        step_rows = ev.filter(F.col("event_type") == steps[k - 1]).select("session_id", "occurred_at")
        nxt = (
            step_rows.join(reached.select("session_id", prev), "session_id")
            .filter(F.col("occurred_at") >= F.col(prev))
            .groupBy("session_id")
            .agg(F.min("occurred_at").alias(f"t{k}"))
        )
        reached = reached.join(nxt, "session_id", "left")
    per_session = sessions.join(reached, "session_id", "left").withColumn(
        "device", F.coalesce("device", F.lit("unknown"))
    )
    aggs = [F.count(F.col("t1")).alias("n1")]
    for k in range(2, len(steps) + 1):
        aggs.append(F.count(F.col(f"t{k}")).alias(f"n{k}"))
        aggs.append(F.avg(seconds_between(f"t{k}", f"t{k - 1}")).alias(f"a{k}"))
    per_device = per_session.groupBy("device").agg(*aggs)
    none = F.lit(None).cast("double")
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("step_index"),
                F.lit(s).alias("step"),
                F.col(f"n{k}").cast("long").alias("sessions"),
                (ratio(f"n{k}", f"n{k - 1}") if k > 1 else none).alias("conversion"),
                (F.col(f"a{k}") if k > 1 else none).alias("avg_seconds_from_previous"),
            )
            for k, s in enumerate(steps, 1)
        ]
    )
    return per_device.select("device", F.inline(rows))


def _day_bucket(c: str | Column, days: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(c) / F.lit(days * DAY_US))


def cart_abandonment(events: DataFrame, timeout_hours: int = 24) -> DataFrame:
    """Carts (sessions with an add to cart) with no purchase by the same visitor
    within ``timeout_hours`` of the first add.

    The purchase lookup is a bucketed interval join: carts and purchases meet
    on (visitor, time bucket) with the purchase copied into its bucket and the
    one before, so only purchases near a cart are ever compared with it.  Buckets
    are whole days and never shorter than the timeout.
    """
    days = max(1, -(-timeout_hours // 24))
    ev = clean_events(events)
    adds = ev.filter((F.col("event_type") == "add_to_cart") & F.col("session_id").isNotNull())
    carts = adds.groupBy("session_id").agg(
        F.min("occurred_at").alias("first_add_at"),
        F.min_by("user_id", F.when(F.col("user_id").isNotNull(), by_time())).alias(
            "user_id"
        ),
        F.array_sort(F.collect_set("product_id")).alias("products"),
    )
    carts = carts.withColumn(
        "visitor",
        F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))).otherwise(
            F.concat(F.lit("s:"), F.col("session_id"))
        ),
    ).withColumn("bucket", _day_bucket("first_add_at", days))
    purchases = ev.filter(F.col("event_type") == "purchase").select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))),
                    F.when(F.col("session_id").isNotNull(), F.concat(F.lit("s:"), F.col("session_id"))),
                )
            )
        ).alias("visitor"),
        F.col("occurred_at").alias("bought_at"),
    )
    purchases = purchases.withColumn("b0", _day_bucket("bought_at", days)).select(
        "visitor", "bought_at", F.explode(F.array(F.col("b0"), F.col("b0") - 1)).alias("bucket")
    )
    limit = F.make_dt_interval(F.lit(0), F.lit(timeout_hours))
    c, p = carts.alias("c"), purchases.alias("p")
    bought = c.join(
        p,
        (F.col("c.visitor") == F.col("p.visitor"))
        & (F.col("c.bucket") == F.col("p.bucket"))
        & (F.col("p.bought_at") >= F.col("c.first_add_at"))
        & (F.col("p.bought_at") <= F.col("c.first_add_at") + limit),
        "left_semi",
    ).select("session_id", F.lit(True).alias("bought"))
    return carts.join(bought, "session_id", "left").select(
        "session_id",
        "user_id",
        "first_add_at",
        "products",
        F.col("bought").isNull().alias("abandoned"),
    )


def checkout_dropoff_errors(events: DataFrame) -> DataFrame:
    """Sessions that began checkout and never purchased afterwards, by the error that followed."""
    ev = clean_events(events).filter(
        F.col("session_id").isNotNull() & F.col("event_type").isin("checkout", "purchase", "checkout_error")
    )
    first = ev.filter(F.col("event_type") == "checkout").groupBy("session_id").agg(
        F.min("occurred_at").alias("first_checkout")
    )
    later = (
        ev.filter(F.col("event_type") != "checkout")
        .join(first, "session_id")
        .filter(F.col("occurred_at") >= F.col("first_checkout"))
        .withColumn("err", F.lower(F.trim(_meta_str(_meta(), "error"))))
        .groupBy("session_id")
        .agg(
            F.bool_or(F.col("event_type") == "purchase").alias("bought"),
            F.min_by(
                "err", F.when(F.col("event_type") == "checkout_error", by_time())
            ).alias("error"),
        )
    )
    dropped = (
        first.join(later, "session_id", "left")
        .filter(~F.coalesce("bought", F.lit(False)))
        .select("session_id", F.coalesce("error", F.lit("no_error")).alias("error"))
    )
    per_error = dropped.groupBy("error").agg(F.count("*").alias("sessions"))
    total = dropped.agg(F.count("*")).scalar()
    return per_error.select("error", F.col("sessions").cast("long"), ratio("sessions", total).alias("share"))


def attribution(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Conversions and revenue credited to marketing sources under first-touch,
    last-touch and linear models.

    Touchpoints meet conversions in a bucketed interval join on (user, 30-day
    bucket), so a conversion is compared only with touchpoints of its own
    lookback window, never with a user's whole history.
    """
    ev = clean_events(events).filter(F.col("user_id").isNotNull())
    touch = (
        ev.withColumn("source", F.lower(F.trim(_meta_str(_meta(), "utm_source"))))
        .filter(F.col("source").isNotNull() & (F.col("source") != ""))
        .select("user_id", F.col("occurred_at").alias("tp_at"), F.col("event_id").alias("tp_id"), "source")
    )
    conv = (
        ev.filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
        .withColumn("rn", F.row_number().over(Window.partitionBy("order_id").orderBy("occurred_at", F.col("event_id").asc_nulls_last())))
        .filter("rn = 1")
        .select("order_id", "user_id", F.col("occurred_at").alias("conv_at"), F.col("revenue").cast("double").alias("revenue"))
        .withColumn("bucket", _day_bucket("conv_at", lookback_days))
    )
    touch_b = touch.withColumn("b0", _day_bucket("tp_at", lookback_days)).select(
        "*", F.explode(F.array(F.col("b0"), F.col("b0") + 1)).alias("bucket")
    )
    window = F.make_dt_interval(F.lit(lookback_days))
    pairs = conv.join(touch_b, ["user_id", "bucket"]).filter(
        (F.col("tp_at") >= F.col("conv_at") - window) & (F.col("tp_at") <= F.col("conv_at"))
    )
    order_key = F.struct("tp_at", F.col("tp_id").isNull(), "tp_id")
    per_conv = pairs.groupBy("order_id").agg(
        F.min_by("source", order_key).alias("first"),
        F.max_by("source", order_key).alias("last"),
        F.count("*").alias("n"),
    )
    linear = (
        pairs.groupBy("order_id", "source")
        .agg(F.count("*").alias("k"))
        .join(per_conv.select("order_id", "n"), "order_id")
        .select("order_id", "source", (F.col("k") / F.col("n")).alias("credit"))
    )
    base = conv.join(per_conv, "order_id", "left")
    none = F.lit("none")
    credits = (
        base.select("revenue", F.lit("first").alias("model"), F.coalesce("first", none).alias("source"), F.lit(1.0).alias("credit"))
        .unionByName(
            base.select("revenue", F.lit("last").alias("model"), F.coalesce("last", none).alias("source"), F.lit(1.0).alias("credit"))
        )
        .unionByName(
            base.filter(F.col("n").isNull()).select("revenue", F.lit("linear").alias("model"), none.alias("source"), F.lit(1.0).alias("credit"))
        )
        .unionByName(
            linear.join(conv.select("order_id", "revenue"), "order_id").select(
                "revenue", F.lit("linear").alias("model"), "source", "credit"
            )
        )
    )
    return credits.groupBy("model", "source").agg(
        F.sum("credit").alias("conversions"),
        F.sum(F.col("credit") * F.col("revenue")).alias("revenue"),
    )


def recently_viewed(events: DataFrame, n: int = 10) -> DataFrame:
    """Each signed-in user's ``n`` most recently viewed distinct products."""
    views = (
        clean_events(events)
        .filter((F.col("event_type") == "product_view") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.max("occurred_at").alias("last_viewed_at"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("last_viewed_at"), "product_id")
    return (
        views.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "product_id", "last_viewed_at")
    )


def visitor_key() -> Column:
    """The user, else the tracker session; null where a row has neither."""
    return F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))).when(
        F.col("session_id").isNotNull(), F.concat(F.lit("s:"), F.col("session_id"))
    )


def sessionize(events: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Sessions from an inactivity gap per visitor (user, else tracker session).

    A new session starts when the gap to the visitor's previous row is
    strictly greater than ``gap_minutes``.

    One visitor may hold a large share of all rows, so the timeline is not
    sorted per visitor.  It is cut into (visitor, hour) chunks: sessions are
    numbered inside each chunk with ``lag`` and a running sum, then a small
    per-chunk summary (first and last time, local session count) says whether
    a chunk's first session continues the previous chunk's last one, which
    gives every local session its global number.  Partial sessions are then
    merged by that number.
    """
    ev = clean_events(events, "user_id", "session_id", "occurred_at")
    gap_us = gap_minutes * 60_000_000
    ev = (
        ev.withColumn("visitor_key", visitor_key())
        .filter(F.col("visitor_key").isNotNull())
        .withColumn("chunk", F.floor(F.unix_micros("occurred_at") / F.lit(chunk_minutes * 60_000_000)))
    )
    w = Window.partitionBy("visitor_key", "chunk").orderBy("occurred_at")
    gap = F.unix_micros("occurred_at") - F.unix_micros(F.lag("occurred_at").over(w))
    local = ev.withColumn("new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0)).withColumn(
        "local_index", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    parts = local.groupBy("visitor_key", "chunk", "local_index").agg(
        F.min("occurred_at").alias("lo"),
        F.max("occurred_at").alias("hi"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_type").isin("page_view", "product_view")).alias("page_views"),
        F.bool_or(F.col("event_type") == "purchase").alias("has_purchase"),
    )
    chunks = parts.groupBy("visitor_key", "chunk").agg(
        F.min("lo").alias("first_at"), F.max("hi").alias("last_at"), F.max("local_index").alias("n_local")
    )
    wc = Window.partitionBy("visitor_key").orderBy("chunk")
    prev_last = F.lag("last_at").over(wc)
    chunks = chunks.withColumn(
        "cont",
        F.when(
            prev_last.isNotNull() & (F.unix_micros("first_at") - F.unix_micros(prev_last) <= gap_us), 1
        ).otherwise(0),
    )
    chunks = chunks.withColumn(
        "before",
        F.coalesce(
            F.sum(F.col("n_local") - F.col("cont")).over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    numbered = parts.join(chunks.select("visitor_key", "chunk", "cont", "before"), ["visitor_key", "chunk"])
    numbered = numbered.withColumn("session_index", F.col("before") + F.col("local_index") - F.col("cont"))
    return (
        numbered.groupBy("visitor_key", "session_index")
        .agg(
            F.min("lo").alias("session_start"),
            F.max("hi").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
            F.bool_or("has_purchase").alias("has_purchase"),
        )
        .select(
            "visitor_key",
            F.col("session_index").cast("int"),
            "session_start",
            "session_end",
            F.col("events").cast("long"),
            F.col("page_views").cast("long"),
            "has_purchase",
            F.floor(seconds_between("session_end", "session_start")).cast("long").alias("duration_seconds"),
        )
    )
