"""Cart promotions: eligibility, discounts, stacking and offers on single units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import money

UNIT_OFFERS = ("buy_x_get_y", "cheapest_item", "most_expensive_item")


def _code(c: str) -> Column:
    """A coupon code as compared: trimmed, upper case, empty for none."""
    return F.upper(F.trim(F.coalesce(F.col(c), F.lit(""))))


def _cart_products(lines: DataFrame) -> DataFrame:
    """Units per cart, product and price; lines without units count for nothing."""
    sold = lines.filter("quantity > 0")
    return sold.groupBy("cart_id", "product_id", "unit_price").agg(F.sum("quantity").alias("quantity"))


def _roles(products: DataFrame) -> DataFrame:
    return products.groupBy("promotion_id", "product_id").agg(F.collect_set("role").alias("roles"))


def promotion_lines(pairs: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The units of a cart that each of its promotions covers.

    A promotion with included products covers these alone, and none covers a
    product that it excludes.
    """
    included = products.filter("role = 'include'").select("promotion_id", F.lit(True).alias("limited")).distinct()
    covered = (
        pairs.select("cart_id", "promotion_id")
        .join(included, "promotion_id", "left")
        .join(_cart_products(lines), "cart_id")
        .join(_roles(products), ["promotion_id", "product_id"], "left")
    )
    roles = F.coalesce("roles", F.array().cast("array<string>"))
    wanted = F.col("limited").isNull() | F.array_contains(roles, "include")
    return covered.filter(wanted & ~F.array_contains(roles, "exclude")).drop("limited", "roles")


def eligible_promotions(
    carts: DataFrame,
    lines: DataFrame,
    promotions: DataFrame,
    products: DataFrame,
    usages: DataFrame,
    shoppers: DataFrame,
) -> DataFrame:
    """Every promotion that a cart may use, with the cart's amount and the part it covers.

    A promotion must be active at the cart's time, ask for no coupon or for the
    cart's own, reach its minimum amount, name the shopper's group if it names any,
    cover some unit of the cart, and have recorded uses left, in total and for the
    shopper.  Guests belong to no group and have no limit of their own.
    """
    amounts = _cart_products(lines).groupBy("cart_id").agg(money(F.sum(F.expr("unit_price * quantity"))).alias("cart_amount"))
    own = _code("coupon_code")
    asked = (
        carts.join(amounts, "cart_id")
        .join(shoppers.select("customer_id", "customer_group"), "customer_id", "left")
        .select("cart_id", "customer_id", "customer_group", "updated_at", "cart_amount", F.explode(F.array_distinct(F.array(F.lit(""), own))).alias("code"))
    )
    total = usages.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("uses"))
    mine = usages.filter("customer_id IS NOT NULL").groupBy("promotion_id", "customer_id").agg(F.count(F.lit(1)).alias("own_uses"))
    rules = promotions.filter("is_active").join(total, "promotion_id", "left").withColumn("code", _code("coupon_code"))
    rules = rules.filter("total_usage_limit IS NULL OR coalesce(uses, 0) < total_usage_limit")
    open_pairs = (
        asked.join(rules, "code")
        .filter("updated_at >= starts_at AND (ends_at IS NULL OR updated_at < ends_at)")
        .filter("cart_amount >= coalesce(minimum_amount, 0)")
        .filter("customer_groups IS NULL OR coalesce(array_contains(customer_groups, customer_group), false)")
        .join(mine, ["promotion_id", "customer_id"], "left")
        .filter("customer_usage_limit IS NULL OR coalesce(own_uses, 0) < customer_usage_limit")
        .select("cart_id", "promotion_id", "kind", "priority", "cart_amount")
    )
    covered = promotion_lines(open_pairs, lines, products).groupBy("cart_id", "promotion_id")
    part = covered.agg(money(F.sum(F.expr("unit_price * quantity"))).alias("covered_amount"))
    return open_pairs.join(part, ["cart_id", "promotion_id"])


def _bundle_savings(pairs: DataFrame, lines: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """What complete bundles save against single prices, each product at its lowest."""
    parts = products.filter("role = 'bundle'").select("promotion_id", "product_id").distinct()
    needed = parts.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("needed"))
    held = _cart_products(lines).groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.min("unit_price").alias("price")
    )
    sets = (
        pairs.select("cart_id", "promotion_id")
        .join(parts, "promotion_id")
        .join(held, ["cart_id", "product_id"])
        .groupBy("cart_id", "promotion_id")
        .agg(F.count(F.lit(1)).alias("found"), F.min("quantity").alias("sets"), F.sum("price").alias("single"))
        .join(needed, "promotion_id")
        .filter("found = needed")
        .join(promotions.select("promotion_id", "discount_value"), "promotion_id")
    )
    saved = F.expr("sets * greatest(single - discount_value, 0)")
    return sets.select("cart_id", "promotion_id", money(saved).alias("bundle_saving"))


def promotion_discounts(
    granted: DataFrame, carts: DataFrame, lines: DataFrame, promotions: DataFrame, products: DataFrame
) -> DataFrame:
    """The discount of each promotion granted to a cart, at most its maximum.

    Percentages, fixed amounts and tiers apply to the units that the promotion
    covers, the highest tier reached counting; bundles replace single prices by
    the bundle's; free shipping takes off the shipping amount.  A pair granted twice
    counts once.  Offers on single units are left to :func:`unit_offers`.
    """
    pairs = granted.select("cart_id", "promotion_id").distinct()
    rules = promotions.filter(~F.col("kind").isin(*UNIT_OFFERS))
    pairs = pairs.join(rules.select("promotion_id", "kind"), "promotion_id")
    covered = promotion_lines(pairs, lines, products).groupBy("cart_id", "promotion_id")
    covered = covered.agg(F.sum(F.expr("unit_price * quantity")).alias("covered"))
    bundles = _bundle_savings(pairs.filter("kind = 'bundle'"), lines, promotions, products)
    both = ["cart_id", "promotion_id"]
    rows = (
        pairs.drop("kind")
        .join(rules, "promotion_id")
        .join(carts.select("cart_id", "shipping_amount"), "cart_id")
        .join(covered, both, "left")
        .join(bundles, both, "left")
        .withColumn("covered", F.coalesce(money("covered"), money(F.lit(0))))
    )
    tier = F.expr("array_max(transform(filter(tiers, t -> t.threshold <= covered), t -> struct(t.threshold, t.percent))).percent")
    raw = (
        F.when(F.col("kind") == "percentage", F.expr("covered * discount_value / 100"))
        .when(F.col("kind") == "fixed", F.least("discount_value", "covered"))
        .when(F.col("kind") == "tiered", F.col("covered") * F.coalesce(tier, F.lit(0)) / 100)
        .when(F.col("kind") == "bundle", F.coalesce("bundle_saving", money(F.lit(0))))
        .when(F.col("kind") == "free_shipping", F.col("shipping_amount"))
    )
    return rows.select(
        "cart_id", "promotion_id", "kind", money(F.least(raw, "maximum_discount")).alias("discount")
    )


def resolve_stacking(discounts: DataFrame, lines: DataFrame) -> DataFrame:
    """One discount per cart from all that are proposed for it.

    Discounts are taken by falling priority until one stops further ones.  The cart
    gets the sum of the stackable ones or the best other one, whichever is
    larger, and never more than its amount.
    """
    order = Window.partitionBy("cart_id").orderBy(F.desc("priority"), "cart_discount_id")
    earlier = F.max("stops_further").over(order.rowsBetween(Window.unboundedPreceding, -1))
    taken = discounts.withColumn("_stopped", F.coalesce(earlier, F.lit(False))).filter("NOT _stopped")

    def of(kind: str, how) -> Column:
        return money(F.coalesce(how(F.when(F.expr(kind), F.col("amount"))), F.lit(0)))

    sums = taken.groupBy("cart_id").agg(
        of("is_stackable", F.sum).alias("stackable_total"), of("NOT is_stackable", F.max).alias("best_single")
    )
    amounts = _cart_products(lines).groupBy("cart_id").agg(F.sum(F.expr("unit_price * quantity")).alias("a"))
    amount = money(F.coalesce("a", F.lit(0)))
    return sums.join(amounts, "cart_id", "left").select(
        "cart_id",
        amount.alias("cart_amount"),
        "stackable_total",
        "best_single",
        F.least(F.greatest("stackable_total", "best_single"), amount).alias("discount"),
    )


def _running(units: DataFrame, amount: str, order: list, into: str) -> DataFrame:
    """The sum of ``amount`` over the earlier rows of a cart's promotion."""
    before = Window.partitionBy("cart_id", "promotion_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return units.withColumn(into, F.coalesce(F.sum(amount).over(before), F.lit(0)))


def unit_offers(granted: DataFrame, lines: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Units that each granted offer discounts in a cart, and the discount.

    *Buy X get Y* applies as often as the cart has X units to buy and Y others to get;
    a unit that could serve as either serves once.  The cheapest units to get are
    discounted, leaving enough to buy.  *Cheapest* and *most expensive item*
    discount one covered unit.  Units of equal price count together, so the work
    follows the lines of a cart, not its units.
    """
    both = ["cart_id", "promotion_id"]
    rules = promotions.filter(F.col("kind").isin(*UNIT_OFFERS))
    pairs = granted.select(*both).distinct().join(rules.select("promotion_id", "kind"), "promotion_id")
    gets = pairs.filter("kind = 'buy_x_get_y'")
    roles = _roles(products.filter("role IN ('buy', 'get')"))
    units = (
        gets.join(_cart_products(lines), "cart_id")
        .join(roles, ["promotion_id", "product_id"])
        .join(rules.select("promotion_id", F.col("buy_quantity").alias("x"), F.col("get_quantity").alias("y")), "promotion_id")
        .withColumns({"buy": F.array_contains("roles", "buy"), "get": F.array_contains("roles", "get")})
    )
    whole = Window.partitionBy(*both)
    for name, which in (("b", "buy"), ("g", "get"), ("u", "true")):
        units = units.withColumn(name, F.coalesce(F.sum(F.when(F.expr(which), F.col("quantity"))).over(whole), F.lit(0)))
    units = units.withColumn("times", F.expr("least(b div x, g div y, u div (x + y))")).filter("get AND times > 0")
    price = ["unit_price", "product_id"]
    # Of the units in both sets, only those that the purchase can spare may be had.
    units = units.withColumn("shared", F.when(F.col("buy"), F.col("quantity")).otherwise(0))
    units = _running(units, "shared", price, "shared_before")
    spare = F.expr("greatest(0, least(quantity, b - times * x - shared_before))")
    units = units.withColumn("usable", F.when(F.col("buy"), spare).otherwise(F.col("quantity")))
    units = _running(units, "usable", price, "before")
    got = units.withColumn("units", F.expr("greatest(0, least(usable, times * y - before))"))

    singles = promotion_lines(pairs.filter("kind != 'buy_x_get_y'"), lines, products).join(pairs, both)
    lowest, highest = F.min("unit_price").over(whole), F.max("unit_price").over(whole)
    singles = singles.withColumn("chosen", F.when(F.col("kind") == "cheapest_item", lowest).otherwise(highest))
    singles = singles.groupBy(*both).agg(F.first("chosen").alias("unit_price")).withColumn("units", F.lit(1))
    found = got.select(*both, "unit_price", "units").unionByName(singles)
    limits = rules.select("promotion_id", "kind", "discount_value", "maximum_discount")
    sums = found.filter("units > 0").groupBy(*both).agg(
        F.sum("units").cast("long").alias("units"), F.sum(F.expr("unit_price * units")).alias("worth")
    )
    discount = F.least(F.expr("worth * discount_value / 100"), "maximum_discount")
    return sums.join(limits, "promotion_id").select(*both, "kind", "units", money(discount).alias("discount"))
