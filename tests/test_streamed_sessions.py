"""Sessions from the stream equal those of the batch job, however the feed is cut."""

import datetime as dt
import random

from martflow.operators.journeys import sessionize
from martflow.streaming import sessions

T0 = dt.datetime(2025, 3, 1)
ROW = "event_id string, event_type string, user_id long, session_id string, occurred_at timestamp, received_at timestamp"


def made_up_feed():
    rng = random.Random(4)
    rows, at = [], T0
    for i in range(300):
        at += dt.timedelta(minutes=rng.choice([0, 1, 7, 10, 30]))
        user, tracker = rng.choice([(1, "a"), (1, None), (2, "b"), (None, "a"), (None, None)])
        kind = rng.choice([" Purchase", "page_view", "search", None])
        rows.append((rng.choice([f"e{i}", f"e{i}", None]), kind, user, tracker, at, at))
    # Exactly the gap, and a microsecond more.
    edge = at + dt.timedelta(days=1)
    for n, late in enumerate([0, 1800 * 10**6, 3600 * 10**6 + 1]):
        rows.append((f"edge{n}", "search", 3, None, edge + dt.timedelta(microseconds=late), edge))
    return rows


def test_stream_equals_batch_after_a_restart(spark, tmp_path):
    rows = made_up_feed()
    source, out, state = (str(tmp_path / n) for n in ("feed", "sessions", "state"))
    end = rows[-1][4] + dt.timedelta(days=30)
    # The second part repeats events of the first; the last event lets all others close.
    repeats = [r for r in rows[140:150] if r[0]]
    for part in (rows[:150], repeats + rows[150:], [("last", "login", 99, None, end, end)]):
        spark.createDataFrame(part, ROW).coalesce(1).write.mode("append").parquet(source)
        sessions.run_sessions(spark.readStream.schema(ROW).parquet(source), out, state)
    got = sessions.numbered_sessions(spark.read.parquet(out)).collect()
    want = sessionize(spark.createDataFrame(rows, ROW)).collect()
    assert len(got) > 20
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
