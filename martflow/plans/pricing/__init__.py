"""Pricing and promotion jobs: price resolution, volume bands, tax, guardrails,
price statistics and history, cart revalidation, redemption limits, campaign
reporting and coupon issuing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import pricing as op
from martflow.operators import promotions as promo
from martflow.sources import Tables

AS_OF = "2025-07-01"


def resolve_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price in force for every order line at order time."""
    t = Tables(spark, path)
    return op.resolve_prices(t.shop_orders, t.order_lines, t.price_list)


def volume_pricing(spark: SparkSession, path: str) -> DataFrame:
    """Order lines repriced by quantity band."""
    return op.volume_price(Tables(spark, path).order_lines)


def compute_tax(spark: SparkSession, path: str, rules=op.DEFAULT_TAX_RULES) -> DataFrame:
    """Line tax from country and category rules, compared with stored tax."""
    t = Tables(spark, path)
    return op.compute_tax(t.shop_orders, t.order_lines, t.catalog_products, rules)


def price_guardrails(spark: SparkSession, path: str, as_of: str = AS_OF, min_margin: float = 0.10) -> DataFrame:
    """Prices below cost or margin, or with a sale price above base."""
    return op.price_guardrails(Tables(spark, path).price_list, as_of, min_margin)


def price_stats(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Count, mean, lowest and highest effective price per category."""
    t = Tables(spark, path)
    return op.price_stats(t.catalog_products, t.price_list, as_of)


def price_history(spark: SparkSession, path: str) -> DataFrame:
    """Validity intervals and changes from price update events."""
    return op.price_history(Tables(spark, path).domain_events)


def revalidate_carts(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Open cart items checked against current price, stock and status."""
    t = Tables(spark, path)
    return op.revalidate_carts(t.domain_events, t.catalog_products, t.price_list, t.stock_levels, as_of)


def enforce_promotion_limits(
    spark: SparkSession, path: str, per_customer_limit: int = 1, total_limit: int = 1000
) -> DataFrame:
    """Coupon redemptions accepted or rejected by per-customer and total limits."""
    return promo.enforce_limits(Tables(spark, path).shop_orders, per_customer_limit, total_limit)


def campaign_report(spark: SparkSession, path: str) -> DataFrame:
    """Uses, customers, voucher discount, GMV and revenue per coupon code."""
    t = Tables(spark, path)
    return promo.campaign_report(t.shop_orders, t.order_lines)


def issue_coupons(spark: SparkSession, path: str, promotion: str = "summer-sale", secret: str = "change-me") -> DataFrame:
    """One unique, reproducible coupon code per consenting active customer."""
    return promo.issue_coupons(Tables(spark, path).shoppers, promotion, secret)


# Example catalog rules: a summer sale on electronics capped at 500,000, a
# brand promotion that ends the chain, and a clearance that has not started yet.
CATALOG_RULES = (
    {"name": "summer-electronics", "priority": 1, "kind": "percent", "value": 10, "category": "Electronics",
     "starts": "2025-06-01", "ends": "2025-08-01", "max_discount": 500_000},
    {"name": "qorvex-week", "priority": 2, "kind": "fixed", "value": 20_000, "brand": "Qorvex",
     "starts": "2025-06-25", "ends": "2025-07-08", "stop": True},
    {"name": "books-clearance", "priority": 3, "kind": "percent", "value": 25, "category": "Books", "starts": "2025-09-01"},
    {"name": "fashion-markdown", "priority": 4, "kind": "percent", "value": 5, "category": "Fashion"},
)
# Example repricing rules after the stock and demand bands.
REPRICING_RULES = (
    {"name": "round-down-2pct", "priority": 1, "kind": "percent", "value": 2},
    {"name": "loyalty-fixed", "priority": 2, "kind": "fixed", "value": 1_000, "category": None},
)


def catalog_price_index(spark: SparkSession, path: str, as_of: str = AS_OF, rules=CATALOG_RULES) -> DataFrame:
    """Promoted price per live product at ``as_of`` from catalog rules."""
    t = Tables(spark, path)
    return op.catalog_price_index(t.catalog_products, t.price_list, as_of, rules)


def dynamic_price_rules(spark: SparkSession, path: str, as_of: str = AS_OF, rules=REPRICING_RULES) -> DataFrame:
    """New price per product and currency from stock and demand bands, then rules."""
    t = Tables(spark, path)
    return op.dynamic_prices(t.price_list, t.stock_levels, as_of, rules)
