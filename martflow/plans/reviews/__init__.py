"""Review jobs: rating summaries, moderation and verified purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables
