"""Cart jobs: which promotions apply, what each takes off, and how they combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import carts as op
from martflow.operators import checkout
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import write_snapshot


def promotion_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Promotions that each cart may use."""
    t = Tables(spark, path)
    kept, shop = t.records("service_records"), t.records("reference_records")
    return op.eligible_promotions(
        kept("carts"),
        kept("cart_lines"),
        shop("promotions"),
        shop("promotion_products"),
        kept("promotion_usages"),
        t.shoppers,
    )


def promotion_discounts(spark: SparkSession, path: str) -> DataFrame:
    """Discount of each promotion granted to a cart."""
    t = Tables(spark, path)
    kept, shop = t.records("service_records"), t.records("reference_records")
    return op.promotion_discounts(
        kept("cart_promotions"), kept("carts"), kept("cart_lines"), shop("promotions"), shop("promotion_products")
    )


def promotion_stacking(spark: SparkSession, path: str) -> DataFrame:
    """One combined discount per cart."""
    kept = Tables(spark, path).records("service_records")
    return op.resolve_stacking(kept("cart_discounts"), kept("cart_lines"))


def unit_offers(spark: SparkSession, path: str) -> DataFrame:
    """Buy-X-get-Y and single-item offers of each cart."""
    t = Tables(spark, path)
    kept, shop = t.records("service_records"), t.records("reference_records")
    return op.unit_offers(kept("cart_promotions"), kept("cart_lines"), shop("promotions"), shop("promotion_products"))


def price_checkout_carts(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Every cart with goods, priced to its final total at ``as_of``, by default its latest update in the table."""
    t = Tables(spark, path)
    kept, shop = t.records("service_records"), t.records("reference_records")
    as_of = as_of or kept("carts").agg(F.max("updated_at")).first()[0]
    folder = scratch_dir(spark, "checkout")
    # Prices, shipping and promotions all read these two, so they are computed once.
    lines = write_snapshot(checkout.current_lines(kept("cart_lines"), t.price_list, as_of), f"{folder}/lines")
    carts = checkout.ship_carts(
        checkout.with_country(kept("carts"), t.shoppers), lines, t.catalog_products, shop("carrier_rates")
    )
    carts = write_snapshot(carts, f"{folder}/carts")
    discounts = checkout.cart_discounts(
        carts, lines, shop("promotions"), shop("promotion_products"), kept("promotion_usages"), t.shoppers
    )
    discounts = write_snapshot(discounts, f"{folder}/discounts")
    return checkout.checkout_totals(carts, lines, discounts, t.catalog_products)
