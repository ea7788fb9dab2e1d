"""Customer jobs: base and retention, lifetime profiles, frequent buyers,
cohorts, RFM segments and their changes, rule segments, guest-order linking
and profile completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables

AS_OF = "2025-07-01"
PERIOD_START = "2025-04-01"
PERIOD_END = "2025-07-01"
