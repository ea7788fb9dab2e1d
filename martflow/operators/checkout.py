"""Checkout: carts priced from current prices to their final totals, and guests' carts merged at login."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import half_up, money, top_category
from martflow.operators.carts import UNIT_OFFERS, eligible_promotions, promotion_discounts, resolve_stacking, unit_offers
from martflow.operators.pricing import DEFAULT_TAX_RULES, global_price_at, tax_rate
from martflow.operators.shipping import rate_shop

MAX_QUANTITY = 99
HOME_COUNTRY = "VN"


def current_lines(lines: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """The units of each product in a cart at its current price, the sale price if there is one.

    A product without a price in force keeps the price that the cart shows.
    """
    held = lines.filter("quantity > 0").groupBy("cart_id", "product_id")
    held = held.agg(F.sum("quantity").alias("quantity"), F.max("unit_price").alias("shown"))
    now = global_price_at(prices, as_of, "VND").select("product_id", F.coalesce("sale_price", "base_price").alias("price"))
    unit_price = money(F.coalesce("price", "shown")).alias("unit_price")
    return held.join(now, "product_id", "left").select("cart_id", "product_id", "quantity", unit_price)


def ship_carts(carts: DataFrame, lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """``carts`` with ``shipping_amount`` from the cheapest carrier rate for their goods.

    Where no rate fits, the cart keeps its estimate; so does one with a product of unknown weight.
    """
    weights = products.select("product_id", "weight_grams")
    goods = lines.join(weights, "product_id", "left").groupBy("cart_id").agg(
        money(F.sum(F.expr("unit_price * quantity"))).alias("total_amount"),
        F.sum(F.expr("weight_grams * quantity")).alias("weight_grams"),
        F.count_if(F.col("weight_grams").isNull()).alias("unknown"),
    )
    sent = carts.join(goods, "cart_id").filter("unknown = 0")
    packages = sent.select(
        F.col("cart_id").alias("package_id"),
        F.col("cart_id").alias("order_id"),
        F.lit(None).cast("long").alias("warehouse_id"),
        "weight_grams",
        F.lit(None).cast("string").alias("service"),
    )
    orders = sent.select(
        F.col("cart_id").alias("order_id"), F.col("country_code").alias("shipping_country"), F.lit("VND").alias("currency"), "total_amount"
    )
    found = rate_shop(packages, orders, rates).select(F.col("package_id").alias("cart_id"), "price")
    amount = money(F.coalesce("price", "shipping_amount"))
    return carts.join(found, "cart_id", "left").withColumn("shipping_amount", amount).drop("price")


def cart_discounts(
    carts: DataFrame,
    lines: DataFrame,
    promotions: DataFrame,
    promotion_products: DataFrame,
    usages: DataFrame,
    shoppers: DataFrame,
) -> DataFrame:
    """``discount`` on the goods and ``shipping_discount`` of each cart that has any.

    All promotions that the cart may use compete: those without a coupon add up, one with
    a coupon stands alone, and the better of the two counts, up to the goods' amount.
    Of the promotions for free shipping, the best one counts besides.
    """
    granted = eligible_promotions(carts, lines, promotions, promotion_products, usages, shoppers)
    offers = unit_offers(granted, lines, promotions, promotion_products).select("cart_id", "promotion_id", "kind", "discount")
    found = promotion_discounts(granted, carts, lines, promotions.filter(~F.col("kind").isin(*UNIT_OFFERS)), promotion_products)
    found = found.unionByName(offers).filter("discount > 0")
    rules = promotions.select("promotion_id", "priority", F.col("coupon_code").isNull().alias("is_stackable"))
    proposed = found.filter("kind != 'free_shipping'").join(rules, "promotion_id").select(
        "cart_id",
        F.col("promotion_id").alias("cart_discount_id"),
        F.col("discount").alias("amount"),
        "priority",
        "is_stackable",
        F.lit(False).alias("stops_further"),
    )
    goods = resolve_stacking(proposed, lines).select("cart_id", "discount")
    free = found.filter("kind = 'free_shipping'").groupBy("cart_id").agg(F.max("discount").alias("shipping_discount"))
    return goods.join(free, "cart_id", "full")


def spread(amount: Column, part: Column, keys: list[str], order: list[str]) -> Column:
    """``amount`` shared out over the rows of ``keys`` in proportion to ``part``, to the last cent.

    Each row gets what the rounded running share grows by, so the shares add up exactly.
    """
    rows = Window.partitionBy(*keys)
    upto = F.sum(part).over(rows.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(part).over(rows)

    def share(of: Column) -> Column:
        return half_up((amount * of.cast("decimal(18,2)")) / F.nullif(total, F.lit(0)).cast("decimal(18,2)"))

    return money(F.coalesce(share(upto) - share(upto - part), F.lit(0)))


def checkout_totals(
    carts: DataFrame, lines: DataFrame, discounts: DataFrame, products: DataFrame, tax_rules=DEFAULT_TAX_RULES
) -> DataFrame:
    """The final total of each cart: goods less discounts, taxed once, plus shipping.

    The discount on the goods is shared out over the lines before tax, since lines
    may be taxed at different rates.  A cart for a country without a tax rule is
    ``no_tax_rule`` and has neither tax nor total: a missing rate is not a rate of zero.
    """
    rows = (
        lines.join(carts.select("cart_id", "country_code"), "cart_id")
        .join(discounts.select("cart_id", "discount"), "cart_id", "left")
        .join(products.select("product_id", top_category().alias("category")), "product_id", "left")
        .withColumn("amount", money(F.expr("unit_price * quantity")))
    )
    off = spread(F.coalesce("discount", money(F.lit(0))), F.col("amount"), ["cart_id"], ["product_id"])
    rows = rows.withColumn("off", off).withColumn("rate", tax_rate(F.col("country_code"), F.col("category"), tax_rules))
    tax = half_up((F.col("amount") - F.col("off")) * F.col("rate"))
    sums = rows.groupBy("cart_id").agg(
        F.sum("quantity").alias("units"),
        money(F.sum("amount")).alias("subtotal"),
        money(F.sum("off")).alias("discount"),
        money(F.sum(tax)).alias("tax"),
    )
    taxed = F.col("country_code").isin(*{country for country, _, _ in tax_rules})
    free = discounts.select("cart_id", "shipping_discount")
    priced = carts.join(sums, "cart_id").join(free, "cart_id", "left")
    shipping_discount = money(F.least(F.coalesce("shipping_discount", F.lit(0)), "shipping_amount"))
    priced = priced.withColumns({"shipping_discount": shipping_discount, "tax": F.when(taxed, F.col("tax"))})
    total = F.expr("subtotal - discount + tax + shipping_amount - shipping_discount")
    return priced.select(
        "cart_id",
        "customer_id",
        "country_code",
        "units",
        "subtotal",
        "discount",
        "tax",
        "shipping_amount",
        "shipping_discount",
        money(total).alias("total"),
        F.when(taxed, "ready").otherwise("no_tax_rule").alias("status"),
    )


def with_country(carts: DataFrame, shoppers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """``carts`` with their shopper's country; guests buy from ``home``."""
    country = shoppers.select("customer_id", F.upper(F.trim("country_code")).alias("country_code"))
    joined = carts.join(country, "customer_id", "left")
    return joined.withColumn("country_code", F.coalesce("country_code", F.lit(home)))


def merge_guest_carts(carts: DataFrame, lines: DataFrame, logins: DataFrame, limit: int = MAX_QUANTITY) -> DataFrame:
    """Every remaining cart and product after guests' carts went into their customers' at login.

    ``logins`` names the guest's cart and the cart it goes into; those guest carts are no
    longer active.  Units of a product add up, to at most ``limit``, and all other products
    are kept.  ``guest_quantity`` is what the guest's cart brought, before the limit.
    """
    held = lines.filter("quantity > 0").groupBy("cart_id", "product_id").agg(F.sum("quantity").alias("units"))
    moves = logins.select(F.col("guest_cart_id").alias("cart_id"), F.col("cart_id").alias("into"))
    moved = held.join(moves, "cart_id", "left").groupBy(F.coalesce("into", "cart_id").alias("cart_id"), "product_id")
    guest = F.sum(F.when(F.col("into").isNotNull(), F.col("units")).otherwise(0))
    merged = moved.agg(F.least(F.sum("units"), F.lit(limit)).cast("long").alias("quantity"), guest.cast("long").alias("guest_quantity"))
    return merged.join(carts.select("cart_id", "customer_id"), "cart_id").select(
        "cart_id", "customer_id", "product_id", "quantity", "guest_quantity"
    )
