"""Notifications: wishlist alerts, and the limits that every message must keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, money
from martflow.functions.events import domain_events, vint, vnum, vstr, vtext
from martflow.functions.folds import fold_groups

QUIET_FROM, QUIET_TO = 22, 8
PUSHES_A_DAY = 3
COOLDOWN_HOURS = 72
LEAST_DROP = 0.05


class Cooldown:
    """Sends a message only when enough time has passed since the last one sent."""

    def __init__(self, micros: int):
        self.micros = micros
        self.last: int | None = None

    def push(self, at: int, request_id: int) -> list[tuple]:
        free = self.last is None or at - self.last >= self.micros
        if free:
            self.last = at
        return [(request_id, free)]

    def finish(self) -> list[tuple]:
        return []


def _opted_out(channel: Column, category: Column) -> Column:
    choice = F.concat(F.lower(channel), F.lit(":"), F.lower(category))
    return F.coalesce(F.array_contains("opted_out", choice), F.lit(False))


def throttle(requests: DataFrame, settings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Decide on every requested message: ``sent``, or the first rule that holds it back.

    ``opted_out``: the customer declined that channel for the category.
    ``quiet_hours``: a push between 22:00 and 8:00, or the customer's own hours, by the
    clock of ``zone``.  ``cooldown``: a restock notice for the SKU and channel within 72
    hours of the last one sent.  ``daily_limit``: three marketing pushes a day.
    Messages held back by an earlier rule don't count towards a later one.
    """
    own = settings.select("customer_id", "opted_out", "quiet_from_hour", "quiet_to_hour")
    local = F.from_utc_timestamp("requested_at", zone)
    first, last = F.coalesce("quiet_from_hour", F.lit(QUIET_FROM)), F.coalesce("quiet_to_hour", F.lit(QUIET_TO))
    hour = F.hour(local)
    within = F.when(first <= last, (hour >= first) & (hour < last)).otherwise((hour >= first) | (hour < last))
    asked = requests.join(own, "customer_id", "left").select(
        *requests.columns,
        F.when(_opted_out(F.col("channel"), F.col("category")), "opted_out")
        .when((F.col("channel") == "push") & within, "quiet_hours")
        .alias("held"),
        F.to_date(local).alias("day"),
    )
    restock = asked.filter("held IS NULL AND category = 'restock'").select(
        "customer_id", "sku", "channel", F.unix_micros("requested_at").alias("at"), "request_id"
    )
    micros = COOLDOWN_HOURS * 3_600_000_000
    schema = "customer_id long, sku string, channel string, request_id long, free boolean"
    cooled = fold_groups(restock, ["customer_id", "sku", "channel"], ["at", "request_id"], schema, lambda: Cooldown(micros))
    pushes = asked.filter("held IS NULL AND category = 'marketing' AND channel = 'push'")
    today = Window.partitionBy("customer_id", "day").orderBy("requested_at", "request_id")
    over = pushes.select("request_id", (F.row_number().over(today) <= PUSHES_A_DAY).alias("allowed"))
    return (
        asked.join(cooled.select("request_id", "free"), "request_id", "left")
        .join(over, "request_id", "left")
        .select(
            *requests.columns,
            F.coalesce(
                "held", F.when(~F.col("free"), "cooldown"), F.when(~F.col("allowed"), "daily_limit"), F.lit("sent")
            ).alias("decision"),
        )
    )


def wishlist_matches(
    wishes: DataFrame,
    changes: DataFrame,
    products: DataFrame,
    settings: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Restocks and price drops of wished SKUs that their customers should hear of.

    A restock lifts a warehouse's stock from zero.  A price drop is at least 5%
    and below every price that the customer was told before.  Only changes after the
    wish count, a repeated wish counts once from its first time, and none after the
    customer bought the SKU.  ``channels`` holds push and email unless declined.
    """
    ev = domain_events(changes, ("stock.updated", "price.updated"))
    v = F.col("v")
    stocked = ev.filter("event_type = 'stock.updated'").select(
        vstr(v, "sku").alias("sku"),
        F.lit("restock").alias("reason"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
        "event_time",
        (vint(v, "previous_quantity") <= 0).alias("from"),
        (vint(v, "quantity") > 0).alias("to"),
    )
    stocked = stocked.filter("from AND to").drop("from", "to")
    skus = products.select("product_id", "sku")
    cheaper = ev.filter("event_type = 'price.updated'").select(
        vtext(v, "product_id").try_cast("long").alias("product_id"),
        F.lit("price_drop").alias("reason"),
        money(vnum(v, "price")).alias("price"),
        money(vnum(v, "previous_price")).alias("previous"),
        "event_time",
    )
    cheaper = cheaper.filter(F.col("price") <= F.col("previous") * (1 - LEAST_DROP)).join(skus, "product_id")
    news = stocked.unionByName(cheaper.select(stocked.columns))
    wished = wishes.groupBy("customer_id", "sku").agg(F.min("added_at").alias("added_at"))
    placed = orders.filter(~F.col("status").isin("cancelled", "failed")).select("order_id", "customer_id", "created_at")
    bought = distinct_lines(lines).select("order_id", "sku").join(placed, "order_id")
    bought = bought.join(wished, ["customer_id", "sku"]).filter("created_at >= added_at")
    bought = bought.groupBy("customer_id", "sku").agg(F.min("created_at").alias("bought_at"))
    told = Window.partitionBy("customer_id", "sku", "reason").orderBy(F.col("event_time"), F.desc("price"))
    lowest = F.min("price").over(told.rowsBetween(Window.unboundedPreceding, -1))
    category = F.when(F.col("reason") == "restock", "restock").otherwise("marketing")
    channels = F.filter(F.array(F.lit("push"), F.lit("email")), lambda c: ~_opted_out(c, category))
    return (
        wished.join(bought, ["customer_id", "sku"], "left")
        .join(news, "sku")
        .filter("event_time > added_at AND (bought_at IS NULL OR event_time < bought_at)")
        .withColumn("lowest", lowest)
        .filter("reason = 'restock' OR lowest IS NULL OR price < lowest")
        .join(settings.select("customer_id", "opted_out"), "customer_id", "left")
        .select("customer_id", "sku", "reason", "price", "event_time", channels.alias("channels"))
        .filter(F.size("channels") > 0)
    )
