"""Search documents kept current from the product, price and stock change feed.

The document store is partitioned into hash buckets of ``product_id``.  Each
micro-batch reduces its changes to the newest per product (or per SKU and
warehouse), reads only the buckets those products live in, applies the
changes whose sequence number is newer than the one the document last took,
and rewrites only those buckets.  A change whose sequence number is not newer
is stale and ignored, so replays and out-of-order deliveries are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id, money
from martflow.functions.events import is_object, vint, vnum, vstr, vtext
from martflow.sources.store import write_partitions

BUCKETS = 64
CHANGE_TYPES = ("product.created", "product.updated", "product.deleted", "price.updated", "stock.updated")


def bucket_of(product_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(product_id), F.lit(buckets)).cast("int")


def seed_store(docs: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """Write built documents as the bucketed store, with no sequence taken yet."""
    out = docs.select(
        "*",
        F.lit(None).cast("long").alias("product_seq"),
        F.lit(None).cast("long").alias("price_seq"),
        F.create_map().cast("map<bigint,bigint>").alias("stock_seqs"),
        bucket_of(F.col("product_id"), buckets).alias("bucket"),
    )
    write_partitions(out.repartition("bucket"), store, ["bucket"])


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The change with the highest sequence number per key (ties: latest event time, then id)."""
    order = F.struct("seq", "event_time", "event_id")
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("c")).select(*keys, "c.*")


def changes(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product, global price and stock changes, newest per key, from raw envelopes."""
    ev = dedupe_by_id(events.filter(F.col("event_type").isin(*CHANGE_TYPES))).withColumn("v", F.try_parse_json("data"))
    ev = ev.filter(is_object(F.col("v")) & F.col("sequence_number").isNotNull())
    v = F.col("v")
    base = ["event_id", "event_time", F.col("sequence_number").alias("seq")]
    product = ev.filter(F.col("event_type").startswith("product.")).select(
        vtext(v, "product_id").try_cast("long").alias("product_id"),
        (F.col("event_type") == "product.deleted").alias("deleted"),
        vstr(v, "name").alias("name"),
        vstr(v, "brand").alias("brand"),
        vstr(v, "status").alias("status"),
        *base,
    ).filter(F.col("product_id").isNotNull())
    price = ev.filter((F.col("event_type") == "price.updated") & vtext(v, "warehouse_id").isNull()).select(
        vtext(v, "product_id").try_cast("long").alias("product_id"),
        money(vnum(v, "price")).alias("price"),
        vstr(v, "currency").alias("currency"),
        *base,
    ).filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    stock = ev.filter(F.col("event_type") == "stock.updated").select(
        vstr(v, "sku").alias("sku"),
        vtext(v, "warehouse_id").try_cast("long").alias("warehouse_id"),
        vint(v, "quantity").cast("int").alias("quantity"),
        *base,
    ).filter(F.col("sku").isNotNull() & F.col("warehouse_id").isNotNull() & F.col("quantity").isNotNull())
    return _newest(product, ["product_id"]), _newest(price, ["product_id"]), _newest(stock, ["sku", "warehouse_id"])


def _newer(seq: Column, taken: Column) -> Column:
    return seq.isNotNull() & (taken.isNull() | (seq > taken))


def apply_changes(docs: DataFrame, product: DataFrame, price: DataFrame, stock: DataFrame) -> DataFrame:
    """Documents after the newer changes; deleted or de-listed products drop out."""
    d = docs.join(product.select("product_id", F.struct("deleted", "name", "brand", "status", "seq").alias("pc")), "product_id", "left")
    fresh_p = _newer(F.col("pc.seq"), F.col("product_seq"))
    gone = fresh_p & (F.col("pc.deleted") | F.coalesce(F.lower(F.col("pc.status")) != "active", F.lit(False)))
    d = d.filter(~F.coalesce(gone, F.lit(False))).withColumn("name", F.when(fresh_p, F.coalesce("pc.name", "name")).otherwise(F.col("name")))
    d = d.withColumn("brand", F.when(fresh_p, F.coalesce("pc.brand", "brand")).otherwise(F.col("brand")))
    d = d.withColumn("product_seq", F.when(fresh_p, F.col("pc.seq")).otherwise(F.col("product_seq"))).drop("pc")

    d = d.join(price.select("product_id", F.struct("price", "currency", "seq").alias("pr")), "product_id", "left")
    fresh_r = _newer(F.col("pr.seq"), F.col("price_seq"))
    d = d.withColumn("display_price", F.when(fresh_r, F.col("pr.price")).otherwise(F.col("display_price")))
    d = d.withColumn("currency", F.when(fresh_r, F.coalesce("pr.currency", "currency")).otherwise(F.col("currency")))
    d = d.withColumn("price_seq", F.when(fresh_r, F.col("pr.seq")).otherwise(F.col("price_seq"))).drop("pr")

    per_sku = stock.groupBy("sku").agg(
        F.map_from_entries(F.collect_list(F.struct("warehouse_id", F.struct("quantity", "seq")))).alias("upd")
    )
    d = d.join(per_sku, "sku", "left")
    upd = F.coalesce(F.col("upd"), F.create_map().cast("map<bigint,struct<quantity:int,seq:bigint>>"))
    fresh_upd = F.map_filter(upd, lambda wh, u: _newer(u["seq"], F.col("stock_seqs")[wh]))
    entry_type = "struct<warehouse_id:bigint,in_stock:boolean,quantity:int,effective_price:decimal(18,2)>"
    updated = F.transform(
        F.coalesce(F.col("warehouse_stock"), F.array().cast(f"array<{entry_type}>")),
        lambda e: F.when(
            fresh_upd[e["warehouse_id"]].isNotNull(),
            F.struct(
                e["warehouse_id"].alias("warehouse_id"),
                (fresh_upd[e["warehouse_id"]]["quantity"] > 0).alias("in_stock"),
                fresh_upd[e["warehouse_id"]]["quantity"].alias("quantity"),
                e["effective_price"].alias("effective_price"),
            ),
        ).otherwise(e),
    )
    seqs = F.map_concat(
        F.map_filter(F.col("stock_seqs"), lambda wh, s: ~F.map_contains_key(fresh_upd, wh)),
        F.transform_values(fresh_upd, lambda wh, u: u["seq"]),
    )
    d = d.withColumn("warehouse_stock", updated).withColumn("stock_seqs", seqs).drop("upd")
    return d.withColumn("in_stock", F.exists("warehouse_stock", lambda e: F.coalesce(e["in_stock"], F.lit(False))))


def run_document_updates(stream: DataFrame, store: str, staging: str, checkpoint: str, trigger: dict | None = None, buckets: int = BUCKETS) -> None:
    """Apply each micro-batch of the change feed to the touched buckets of the store."""

    def batch(events: DataFrame, batch_id: int) -> None:
        spark: SparkSession = events.sparkSession
        product, price, stock = changes(events)
        docs = spark.read.parquet(store)
        sku_owner = docs.select("sku", "product_id").distinct()
        touched = (
            product.select("product_id")
            .unionByName(price.select("product_id"))
            .unionByName(stock.select("sku").join(sku_owner, "sku").select("product_id"))
            .select(bucket_of(F.col("product_id"), buckets).alias("bucket"))
            .distinct()
        )
        hit = [r[0] for r in touched.collect()]
        if not hit:
            return
        current = docs.filter(F.col("bucket").isin(hit))
        cols = current.columns
        out = f"{staging}/batch={batch_id}"
        apply_changes(current, product, price, stock).select(*cols).write.mode("overwrite").parquet(out)
        write_partitions(spark.read.parquet(out).repartition("bucket"), store, ["bucket"])

    (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )
