"""Order jobs: order facts from events, current status, transition audit,
overdue deadlines, shipping SLA, source comparison, fulfilment splits and
total audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables

AS_OF = "2025-07-01"
