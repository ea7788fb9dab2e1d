"""Catalog jobs: typed attribute columns, attribute validation and the category closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.operators import exchange
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_snapshot


def merge_sources(spark: SparkSession, path: str) -> DataFrame:
    """This shop's products merged with those of a second shop."""
    shop = Tables(spark, path).records("reference_records")
    return exchange.merge_sources(shop("synced_products"), shop("incoming_products"))


def bulk_import_products(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every line of sellers' product files."""
    t = Tables(spark, path)
    return exchange.import_products(t.records("service_records")("product_import_rows"), t.catalog_products)
