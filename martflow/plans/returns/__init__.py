"""Return jobs: eligibility, refund amounts, analytics and abuse risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import returns as op
from martflow.sources import Tables


def return_eligibility(spark: SparkSession, path: str, restricted=("Beauty",)) -> DataFrame:
    """Eligibility and failure reasons per return line."""
    t = Tables(spark, path)
    return op.eligibility(t.return_requests, t.shop_orders, t.catalog_products, restricted)


def refund_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Refund per return line, capped at the captured amount."""
    t = Tables(spark, path)
    return op.refund_amounts(t.return_requests, t.payments)


def return_analytics(spark: SparkSession, path: str) -> DataFrame:
    """Return rate, refund cost, processing time and top reason per category."""
    t = Tables(spark, path)
    return op.analytics(t.return_requests, t.shop_orders, t.order_lines, t.catalog_products)


def return_risk(spark: SparkSession, path: str) -> DataFrame:
    """Abuse risk score and decision per return."""
    t = Tables(spark, path)
    return op.return_risk(t.return_requests, t.shop_orders)
