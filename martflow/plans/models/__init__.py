"""Model jobs: category demand forecast and the review rejection model."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables, scratch_dir
