"""Experiment jobs: variant assignment and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import experiments as op
from martflow.sources import Tables


def experiment_assignment(spark: SparkSession, path: str, experiment: str = "hp_banner", variants=op.DEFAULT_VARIANTS) -> DataFrame:
    """Sticky variant per customer."""
    return op.assign(Tables(spark, path).shoppers, experiment, variants)


def experiment_results(spark: SparkSession, path: str, experiment: str = "hp_banner") -> DataFrame:
    """Conversion, order value and significance per variant."""
    t = Tables(spark, path)
    return op.results(t.tracking_events, t.shop_orders, experiment)


def experiment_guardrails(spark: SparkSession, path: str, experiment: str = "hp_banner", variants=op.DEFAULT_VARIANTS) -> DataFrame:
    """Hourly stop, pause or continue per treatment variant against control."""
    t = Tables(spark, path)
    return op.guardrails(op.hourly_guardrail_metrics(t.tracking_events, t.payments, experiment, variants))
