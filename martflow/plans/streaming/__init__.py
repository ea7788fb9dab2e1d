"""Streaming jobs over the shop's feeds, replayed from the Parquet tables.

Each job reads its table as a file stream with the declared schema, runs to
the end of the available input (``availableNow``) with a checkpoint, and
returns what it stored.  ``store`` / ``checkpoint`` default to fresh folders
under the cluster's checkpoint directory; pass the same ones again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from martflow.sources import Tables, scratch_dir
from martflow.streaming import documents, live

AVAILABLE_NOW = {"availableNow": True}


def _dirs(spark: SparkSession, job: str, root: str | None) -> str:
    return root or scratch_dir(spark, job)


def live_metrics(spark: SparkSession, path: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily GMV, orders, page views, sessions and conversion kept current from the clickstream."""
    root = _dirs(spark, "live_metrics", root)
    t = Tables(spark, path)
    live.run_live_metrics(t.stream("tracking_events"), f"{root}/facts", f"{root}/daily", f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    return spark.read.parquet(f"{root}/daily").select("day", "gmv", "orders", "page_views", "sessions", "conversion")


def metric_alerts(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """15-minute business alerts from the clickstream and the payment events: those
    of closed windows as appended by the stream, and those of windows still open."""
    root = _dirs(spark, "metric_alerts", root)
    t = Tables(spark, path)
    live.run_metric_alerts(t.stream("tracking_events"), t.stream("domain_events"), f"{root}/facts", f"{root}/alerts", f"{root}/checkpoint")
    return live.current_alerts(spark, f"{root}/facts", f"{root}/alerts")


def online_users(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Approximate signed-in users per 5-minute window sliding every minute."""
    root = _dirs(spark, "online_users", root)
    t = Tables(spark, path)
    live.run_online_users(t.stream("tracking_events"), f"{root}/windows", f"{root}/checkpoint")
    return live.latest_windows(spark.read.parquet(f"{root}/windows"))
