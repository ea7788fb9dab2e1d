"""Privacy jobs: erasure of personal fields and data-access exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_snapshot
from martflow.functions.core import ts
from pyspark.sql import functions as F

# One value of a record may be as long as a Spark string can be: by default the
# reader gives up on long ones and returns the whole record as nulls.
WHOLE_RECORDS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}

# Example request: three accounts that exist in every table set, one repeated, and one unknown id.
EXAMPLE_REQUEST = (1000000000001, 1000000000002, 1000000000003, 1000000000002, 42)


def latest_time(tracking: DataFrame, domain: DataFrame, orders: DataFrame):
    """The latest event or order time across the retained tables, as a literal
    (carried as epoch microseconds, so no time zone is involved)."""
    micros = (
        tracking.select(F.unix_micros("occurred_at").alias("t"))
        .unionByName(domain.select(F.unix_micros("event_time").alias("t")))
        .unionByName(orders.select(F.unix_micros("created_at").alias("t")))
        .agg(F.max("t"))
        .first()[0]
    )
    return F.timestamp_micros(F.lit(micros))
