"""Fulfilment jobs: quality-control selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables
