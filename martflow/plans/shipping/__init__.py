"""Shipping jobs: carrier rates, delivery coverage and fulfilment warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import shipping as op
from martflow.sources import Tables


def rate_shop(spark: SparkSession, path: str, prefer: str = "cheapest") -> DataFrame:
    """The carrier rate chosen for every package."""
    t = Tables(spark, path)
    packages, rates = t.records("service_records")("packages"), t.records("reference_records")("carrier_rates")
    return op.rate_shop(packages, t.shop_orders, rates, prefer)


def delivery_coverage(spark: SparkSession, path: str, radius_km: float = 300.0) -> DataFrame:
    """Warehouses within reach of every order's destination."""
    t = Tables(spark, path)
    return op.delivery_coverage(t.records("service_records")("order_destinations"), t.warehouses, radius_km)


def select_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Warehouses that fill the open order lines."""
    t = Tables(spark, path)
    places = t.records("service_records")("order_destinations")
    return op.select_warehouses(t.shop_orders, t.order_lines, t.stock_levels, t.warehouses, places)
