"""Recommendation jobs: products bought together per-customer recommendations and similar pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables
