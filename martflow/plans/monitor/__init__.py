"""Monitoring jobs: data-quality checks, event loss, metric anomalies and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import monitor as op
from martflow.sources import Tables

AS_OF = "2025-07-01"


def data_quality_checks(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Null, uniqueness, range, freshness and reference checks over the core tables."""
    t = Tables(spark, path)
    return op.data_quality(t.shop_orders, t.order_lines, t.payments, t.catalog_products, t.tracking_events, as_of)


def event_loss_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Event types whose daily count dropped below 80% of the prior week's mean."""
    return op.event_loss(Tables(spark, path).tracking_events)


def metric_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """15-minute metric values with a z-score above 3."""
    return op.anomalies(Tables(spark, path).tracking_events)


def feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Throughput, repeats, missing ids and delivery lag per feed and hour."""
    t = Tables(spark, path)
    return op.feed_health(t.tracking_events, t.domain_events)


# rule_id, metric, window_minutes, comparison, threshold, severity
ALERT_RULES = (
    (1, "payment_failure_rate", 60, "above", 0.05, "critical"),
    (2, "cancellation_rate", 1440, "above", 0.1, "warning"),
    (3, "orders", 60, "below", 1.0, "critical"),
)


def evaluate_alerts(spark: SparkSession, path: str, rules=ALERT_RULES) -> DataFrame:
    """Alerts of a table of rules over payments and orders."""
    t = Tables(spark, path)
    schema = "rule_id long, metric string, window_minutes int, comparison string, threshold double, severity string"
    return op.evaluate_alerts(spark.createDataFrame(list(rules), schema), t.payments, t.shop_orders)


def support_sla(spark: SparkSession, path: str) -> DataFrame:
    """Support volume, response, resolution and satisfaction by channel and agent."""
    return op.support_sla(Tables(spark, path).support_tickets)
