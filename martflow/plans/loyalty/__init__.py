"""Loyalty jobs: the points ledger, balances and monthly tier changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.core import ts
from martflow.operators import loyalty as op
from martflow.sources import Tables

AS_OF = "2025-07-01"


def loyalty_points(spark: SparkSession, path: str) -> DataFrame:
    """Welcome and order points ledger."""
    t = Tables(spark, path)
    return op.points_ledger(t.shoppers, t.shop_orders, t.order_lines, t.catalog_products)


def loyalty_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Monthly tier changes per customer."""
    return op.tiers(Tables(spark, path).shop_orders)


def loyalty_balances(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Points balance and next expiry per customer at ``as_of``."""
    t = Tables(spark, path)
    kept = t.records("service_records")
    return op.balances(kept("loyalty_earnings"), kept("loyalty_redemptions"), t.shop_orders, ts(as_of))


def loyalty_program_summary(spark: SparkSession, path: str) -> DataFrame:
    """Members, points and tiers of the loyalty programme per month."""
    t = Tables(spark, path)
    kept = t.records("service_records")
    return op.program_summary(kept("loyalty_earnings"), kept("loyalty_redemptions"), t.shop_orders)
