"""Alerts are appended when their window closes and never rewritten."""

import datetime as dt
import random
from decimal import Decimal

from martflow.sources.schemas import SCHEMAS
from martflow.streaming import live

T0 = dt.datetime(2025, 5, 1)


def made_up_feeds():
    """Clicks and payments of ten days in order of arrival, some of them late or sent twice."""
    rng = random.Random(2)
    clicks, payments = [], []
    for i in range(900):
        at = T0 + dt.timedelta(minutes=16 * i)
        late = at + dt.timedelta(hours=rng.choice([0, 0, 1, 40, 48, 49]))
        kind = rng.choice(["purchase", "search", "checkout", "checkout_error"])
        click = {"event_id": f"e{i}", "event_type": kind, "revenue": rng.randint(1, 90), "metadata": '{"results": 0}'}
        clicks.append({**click, "occurred_at": at, "received_at": late})
        if i % 9 == 0:
            clicks.append({**clicks[-1], "received_at": late + dt.timedelta(hours=1)})
        data = '{"status": "%s"}' % rng.choice(["failed", "captured"])
        payments.append({"event_id": f"p{i}", "event_type": "payment.processed", "data": data, "event_time": at, "received_at": late})
    return (sorted(rows, key=lambda r: r["received_at"]) for rows in (clicks, payments))


def test_closed_windows_stay_as_written(spark, tmp_path):
    clicks, payments = made_up_feeds()
    folder = {n: str(tmp_path / n) for n in ("tracking_events", "domain_events", "facts", "alerts", "state")}

    def frame(name, rows):
        names = SCHEMAS[name].names
        rows = [{**r, "revenue": Decimal(r["revenue"])} if "revenue" in r else r for r in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name]).coalesce(1)

    written = set()
    for days in (4, 7, 99):
        lo, hi = T0 + dt.timedelta(days={4: -1, 7: 4, 99: 7}[days]), T0 + dt.timedelta(days=days)
        for name, rows in (("tracking_events", clicks), ("domain_events", payments)):
            frame(name, [r for r in rows if lo <= r["received_at"] < hi]).write.mode("append").parquet(folder[name])
        feeds = [spark.readStream.schema(SCHEMAS[n]).parquet(folder[n]) for n in ("tracking_events", "domain_events")]
        live.run_metric_alerts(*feeds, folder["facts"], folder["alerts"], folder["state"])
        now = {tuple(r) for r in spark.read.parquet(folder["alerts"]).drop("batch_id").collect()}
        assert written < now
        written = now
    got = sorted(map(tuple, live.current_alerts(spark, folder["facts"], folder["alerts"]).collect()))
    facts = live.tracking_facts(frame("tracking_events", clicks)), live.payment_facts(frame("domain_events", payments))
    assert got == sorted(map(tuple, live.window_alerts(*facts).collect()))
    assert len(written) < len(got)
