"""Shipping: carrier choice, delivery coverage and warehouse selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines
from martflow.operators.inventory import available

EARTH_KM = 6371.0
# A little less than the true length, so that no warehouse at the rim is missed.
KM_PER_DEGREE = 111.0
ROAD_FACTOR = 1.3
ROAD_KM_PER_HOUR = 50.0


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half_lat, half_lon = (b - a) / 2, (F.radians(lon2) - F.radians(lon1)) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def rate_shop(packages: DataFrame, orders: DataFrame, rates: DataFrame, prefer: str = "cheapest") -> DataFrame:
    """The carrier rate of every package; nulls where no rate allows it.

    A rate must be enabled, serve the order's country, hold the package's weight
    (above the lower bound, up to the upper), offer the service that the customer
    chose, if any, and for free shipping the order must reach its least amount, given
    in VND.  A package without a weight fits only rates without an upper bound.
    ``prefer`` takes the ``cheapest`` or the ``fastest`` one, then the other, then the lowest id.
    """
    if prefer not in ("cheapest", "fastest"):
        raise ValueError(f"unknown preference {prefer!r}")
    order = ["price", "transit_days", "rate_id"] if prefer == "cheapest" else ["transit_days", "price", "rate_id"]
    value = F.when(F.col("currency") == "VND", F.col("total_amount")).alias("order_amount")
    sent = packages.join(orders.select("order_id", F.col("shipping_country").alias("country_code"), value), "order_id")
    offers = rates.filter("is_enabled").withColumnRenamed("service", "offered")
    fits = (
        "(weight_to_grams IS NULL OR weight_grams <= weight_to_grams)"
        " AND (weight_grams IS NULL OR weight_grams > weight_from_grams)"
        " AND (service IS NULL OR service = offered)"
        " AND (rate_kind != 'free' OR order_amount >= coalesce(min_order_amount, 0))"
    )
    rate = F.struct("rate_id", "carrier", F.col("offered").alias("service"), "rate_kind", "price", "transit_days")
    best = (
        sent.join(offers, "country_code")
        .filter(fits)
        .groupBy("package_id")
        .agg(F.min_by(rate, F.struct(*order)).alias("r"), F.count(F.lit(1)).alias("choices"))
    )
    return packages.join(best, "package_id", "left").select(
        "package_id", "order_id", "warehouse_id", "r.*", F.coalesce("choices", F.lit(0)).alias("choices")
    )


def delivery_coverage(destinations: DataFrame, warehouses: DataFrame, radius_km: float = 300.0) -> DataFrame:
    """Active warehouses within ``radius_km`` of each destination, ranked by time, then cost.

    Both sides meet by bands of latitude as wide as the radius, each warehouse
    standing in its own and the two next to it.  Roads are 1.3 times as long as the
    straight line; hours are the drive and the warehouse's handling.  Destinations
    without coordinates are covered by none.
    """
    band = radius_km / KM_PER_DEGREE
    at = F.floor(F.col("wh_latitude") / band)
    depots = (
        warehouses.filter("is_active")
        .select("warehouse_id", "handling_hours", "cost_per_order", F.col("latitude").alias("wh_latitude"), F.col("longitude").alias("wh_longitude"))
        .withColumn("band", F.explode(F.sequence(at - 1, at + 1)))
    )
    straight = distance_km("latitude", "longitude", "wh_latitude", "wh_longitude")
    near = (
        destinations.withColumn("band", F.floor(F.col("latitude") / band))
        .join(depots, "band")
        .withColumn("straight_km", straight)
        .filter(F.col("straight_km") <= radius_km)
        .withColumn("road_km", F.col("straight_km") * ROAD_FACTOR)
        .withColumn("hours", F.col("road_km") / ROAD_KM_PER_HOUR + F.col("handling_hours"))
    )
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy("hours", "cost_per_order", "warehouse_id"))
    return near.select(
        "order_id",
        "warehouse_id",
        F.round("road_km", 3).alias("road_km"),
        F.round("hours", 3).alias("hours"),
        "cost_per_order",
        rank.alias("choice"),
    )


def select_warehouses(
    orders: DataFrame, lines: DataFrame, stock: DataFrame, warehouses: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Warehouses to fill each open order line from, best score first.

    The score is 0.4 a kilometre under 1000, up to 30 for stock coverage, up to 10 for
    low operating cost, and 2 for the preferred warehouse.  Every line sees the
    same stock.  What no warehouse holds is a row without a warehouse; an unknown
    place counts as 1000 km away.
    """
    waiting = orders.filter(F.col("status").isin("pending", "confirmed", "processing")).select("order_id")
    demand = (
        distinct_lines(lines)
        .filter("quantity > 0")
        .join(waiting, "order_id")
        .join(destinations, "order_id", "left")
        .select("item_id", "sku", "quantity", "latitude", "longitude", "preferred_warehouse_id")
    )
    held = stock.groupBy("sku", "warehouse_id").agg(F.sum(F.greatest(available(), F.lit(0))).alias("held")).filter("held > 0")
    places = warehouses.filter("is_active").select(
        "warehouse_id", "operating_cost_ratio", F.col("latitude").alias("wh_latitude"), F.col("longitude").alias("wh_longitude")
    )
    km = F.coalesce(distance_km("latitude", "longitude", "wh_latitude", "wh_longitude"), F.lit(1000.0))
    score = (
        (1000 - km) * 0.4
        + F.least(F.col("held") / F.col("quantity"), F.lit(1.0)) * 30
        + (1 - F.col("operating_cost_ratio")) * 10
        + F.when(F.col("warehouse_id") == F.col("preferred_warehouse_id"), 2).otherwise(0)
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "warehouse_id")
    before = F.coalesce(F.sum("held").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = (
        demand.join(held, "sku")
        .join(places, "warehouse_id")
        .withColumn("score", F.round(score, 6))
        .withColumn("taken", F.least("held", F.col("quantity") - before))
        .filter("taken > 0")
        .select("item_id", "warehouse_id", "score", F.col("taken").cast("long").alias("quantity"))
    )
    got = filled.groupBy("item_id").agg(F.sum("quantity").alias("got"))
    missing = F.col("quantity") - F.coalesce("got", F.lit(0))
    short = demand.join(got, "item_id", "left").select(
        "item_id", F.lit(None).cast("long").alias("warehouse_id"), F.lit(None).cast("double").alias("score"), missing.alias("quantity")
    )
    return filled.unionByName(short.filter("quantity > 0"))
