"""Jobs whose rules need built rows: redaction, guardrails, scorecards, carts, trees and alerts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martflow.functions.core import ts
from martflow.operators.experiments import guardrails
from martflow.operators.finance import redact_gateway_responses
from martflow.operators.journeys import cart_abandonment
from martflow.operators.monitor import evaluate_alerts
from martflow.operators.sellers import seller_scorecard
from martflow.plans import monitor


# Gateway responses made up for this test.
def test_card_digits_never_stay(spark):
    stored = [
        {"card": {"bin": {"a": 1}, "last4": "1234"}, "amount": 12.5},
        {"card": {"note": "a } brace", "last4": "1234"}},
        {"old": {"card": {"last4": "9999"}}, "card": {"last4": "1234", "x": None}},
        {"old": {"card": {"last4": "9999"}}},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(stored)] + [(4, '{"card"'), (5, None)]
    got = redact_gateway_responses(spark.createDataFrame(rows, "payment_id long, gateway_response string")).collect()
    for r in sorted(got, key=lambda r: r.payment_id):
        if r.payment_id > 3:
            assert r.gateway_response_masked is None and not r.was_masked
            continue
        want = stored[r.payment_id]
        assert r.was_masked == ("card" in want)
        if r.was_masked:
            want["card"]["last4"] = "****"
        assert json.loads(r.gateway_response_masked) == want


def test_guardrails_follow_their_limits(spark):
    schema = "hour int, variant string, checkouts long, checkout_errors long, latency_p95 double, payments long, failed_payments long"
    rows = []
    for hour, errors, latency, failed in [(0, 20, 500.0, 10), (1, 21, 500.0, 10), (2, 20, 701.0, 10), (3, 20, 700.0, 12)]:
        rows += [(hour, "control", 100, 10, 500.0, 1000, 1), (hour, "b", 100, errors, latency, 1000, failed)]
    got = {r.hour: r.action for r in guardrails(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: "continue", 1: "stop", 2: "stop", 3: "pause"}


def test_sellers_are_suspended_after_three_low_months(spark):
    end = dt.datetime(2025, 7, 1)
    orders, lines = [], []
    for seller, months in ((1, 3), (2, 2)):
        for m in range(3):
            bad = m < months
            made, n = end - dt.timedelta(days=30 * m + 5), len(orders)
            orders.append((n, "cancelled" if bad else "delivered", made, None if bad else made + dt.timedelta(days=1)))
            lines.append((n, n, n, seller, 1))
    o = spark.createDataFrame(orders, "order_id int, status string, created_at timestamp, delivered_at timestamp")
    li = spark.createDataFrame(lines, "item_id int, order_id int, product_id int, seller_id int, quantity int")
    returned = li.select("item_id", "quantity")
    reviews = spark.createDataFrame([], "product_id int, status string, created_at timestamp, rating double")
    got = {r.seller_id: r for r in seller_scorecard(o, li, returned, reviews, ts("2025-07-01")).collect()}
    assert got[1].suspended and not got[2].suspended
    assert got[1].score == 0 and got[1].tier == "under_observation"


def test_carts_wait_for_the_whole_timeout(spark):
    start = dt.datetime(2025, 1, 1, 20)
    rows = [("a", "add_to_cart", 1, "s1", 7, start), ("b", "purchase", 1, "s2", None, start + dt.timedelta(hours=58))]
    schema = "event_id string, event_type string, user_id long, session_id string, product_id long, occurred_at timestamp"
    events = spark.createDataFrame(rows, schema).withColumn("received_at", F.col("occurred_at"))
    assert [r.abandoned for r in cart_abandonment(events, 72).collect()] == [False]
    assert [r.abandoned for r in cart_abandonment(events, 48).collect()] == [True]


def test_alert_rules_are_checked(spark, small_dir):
    with pytest.raises(ValueError, match="unknown alert metrics"):
        monitor.evaluate_alerts(spark, small_dir, [(1, "mood", 60, "above", 0.5, "warning")])
    facts = spark.createDataFrame([], "created_at timestamp, status string")
    schema = "rule_id long, metric string, window_minutes int, comparison string, threshold double, severity string"
    rules = spark.createDataFrame(list(monitor.ALERT_RULES), schema)
    assert evaluate_alerts(rules, facts, facts).count() == 0
