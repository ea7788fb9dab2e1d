"""Seller jobs: the thirty-day scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.core import ts
from martflow.operators import sellers as op
from martflow.sources import Tables

AS_OF = "2025-07-01"


def seller_scorecard(spark: SparkSession, path: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Score, tier and suspension per seller over the ``days`` before ``as_of``."""
    t = Tables(spark, path)
    return op.seller_scorecard(t.shop_orders, t.order_lines, t.return_requests, t.product_reviews, ts(as_of), days)
