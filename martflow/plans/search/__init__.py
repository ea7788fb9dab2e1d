"""Search jobs: documents, filtering, facets, paging, the term index,
autocomplete, typo correction, search effectiveness and trending queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_snapshot

AS_OF = "2025-07-01"
# Example filters: Electronics between 100k and 10m, in stock at warehouse 11.
FILTERS = {"category": "Electronics", "min_price": 100_000, "max_price": 10_000_000, "warehouse_id": 11}
# Example facet request: the same, narrowed to two brands.
FACET_FILTERS = {**FILTERS, "brands": ("Novaro", "Ostrid")}
