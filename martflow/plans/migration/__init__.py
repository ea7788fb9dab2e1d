"""Migration jobs: stable ids for legacy integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import migration as op
from martflow.sources import Tables, scratch_dir

# Key columns of orders and the entity each one names.
ORDER_KEYS = {"order_id": "order", "customer_id": "customer"}


def remap_legacy_ids(spark: SparkSession, path: str, id_map: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Orders with ``order_id`` and ``customer_id`` replaced by stable ids.

    The id map (empty when none is given) is extended with the orders' new
    keys and written as a new snapshot under ``out``; the orders are then
    remapped from the written map, so both agree.
    """
    t = Tables(spark, path)
    orders = t.shop_orders
    base = id_map if id_map is not None else spark.createDataFrame([], op.ID_MAP_SCHEMA)
    keys = {entity: orders.select(c) for c, entity in ORDER_KEYS.items()}
    target = f"{out or scratch_dir(spark, 'id_map')}/id_map"
    op.extend_id_map(base, keys).write.mode("errorifexists").parquet(target)
    return op.remap(orders, spark.read.parquet(target), ORDER_KEYS)
