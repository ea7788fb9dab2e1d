"""Streams that stop between two writes or lose patience keep their results right."""

import datetime as dt
import json

import pandas as pd

from martflow.streaming import live

DAY = dt.date(2025, 1, 1)


def test_replayed_batch_stores_nothing_twice_and_names_its_days_again(spark, tmp_path):
    store = str(tmp_path / "facts")

    def facts(*rows):
        return spark.createDataFrame([(i, DAY + dt.timedelta(days=d)) for i, d in rows], "event_id string, day date")

    assert live.store_facts(facts(("a", 0), (None, 0)), 0, store) == [DAY]
    later = facts(("a", 0), ("b", 1), (None, 1))
    first = live.store_facts(later, 1, store)
    assert sorted(live.store_facts(later, 1, store)) == sorted(first) == [DAY, DAY + dt.timedelta(days=1)]
    kept = [(r.event_id, r.day, r.batch_id) for r in spark.read.parquet(store).collect()]
    second = DAY + dt.timedelta(days=1)
    assert sorted(kept, key=repr) == sorted([("a", DAY, 0), (None, DAY, 0), ("b", second, 1), (None, second, 1)], key=repr)


class HeldState:
    """Stands in for the state that a stream keeps for one order."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.deadline = None, False, False, None

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutTimestamp(self, at):
        self.deadline = at
