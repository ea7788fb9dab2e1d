"""Notification jobs: wishlist alerts and message limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import notifications as op
from martflow.sources import Tables


def notification_throttle(spark: SparkSession, path: str) -> DataFrame:
    """Every requested message with the decision to send it or hold it back."""
    kept = Tables(spark, path).records("service_records")
    return op.throttle(kept("notification_requests"), kept("notification_settings"))


def wishlist_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Restocks and price drops to tell customers of."""
    t = Tables(spark, path)
    kept = t.records("service_records")
    changes = t.records("reference_records")("change_events")
    return op.wishlist_matches(
        kept("wishlist_items"), changes, t.catalog_products, kept("notification_settings"), t.shop_orders, t.order_lines
    )
