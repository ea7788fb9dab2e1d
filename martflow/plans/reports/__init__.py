"""Report jobs: revenue, channels, order status, headline numbers, sales mix,
top products, product performance and activity rollups."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.core import ts
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_partitions

PERIOD_START = "2025-06-01"
PERIOD_END = "2025-07-01"
