"""Clickstream jobs: active users (exact and sketched), funnels, cart
abandonment, checkout drop-off, attribution, recently viewed and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import journeys as op
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_snapshot


def active_users(spark: SparkSession, path: str) -> DataFrame:
    """Exact daily active users, page views, sessions, bounce rate and session length."""
    return op.active_users(Tables(spark, path).tracking_events)


def active_users_approx(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Approximate daily and monthly active users.

    Daily HyperLogLog sketches are stored (``store``, by default a fresh folder
    under the checkpoint directory); months are merged from the stored days,
    so a month can be recomputed from its days without rescanning events.
    """
    t = Tables(spark, path)
    store = store or scratch_dir(spark, "user_sketches")
    sketches = write_snapshot(op.daily_user_sketches(t.tracking_events), store)
    return op.active_users_from_sketches(sketches)


def stage_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Sessions reaching each of the five stages, in any order."""
    return op.stage_funnel(Tables(spark, path).tracking_events)


def ordered_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Ordered five-step funnel per device."""
    return op.ordered_funnel(Tables(spark, path).tracking_events)


def cart_abandonment(spark: SparkSession, path: str, timeout_hours: int = 24) -> DataFrame:
    """Carts with no purchase within the timeout, with their products."""
    return op.cart_abandonment(Tables(spark, path).tracking_events, timeout_hours)


def checkout_dropoff_errors(spark: SparkSession, path: str) -> DataFrame:
    """Checkout sessions without a later purchase, by the error that followed."""
    return op.checkout_dropoff_errors(Tables(spark, path).tracking_events)


def channel_attribution(spark: SparkSession, path: str, lookback_days: int = 30) -> DataFrame:
    """Purchases and revenue credited to sources by first, last and linear touch."""
    return op.attribution(Tables(spark, path).tracking_events, lookback_days)


def recently_viewed(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """Each signed-in user's most recently viewed distinct products."""
    return op.recently_viewed(Tables(spark, path).tracking_events, n)


def sessionize_events(spark: SparkSession, path: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions from a 30-minute inactivity gap per user or tracker session."""
    return op.sessionize(Tables(spark, path).tracking_events, gap_minutes)
