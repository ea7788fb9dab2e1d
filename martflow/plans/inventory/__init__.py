"""Inventory jobs: alerts, summary, turnover, replenishment, ABC classes,
batch allocation, rebalancing, reservation outcomes and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables
from martflow.functions.core import ts

AS_OF = "2025-07-01"
