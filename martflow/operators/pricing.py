"""Pricing: effective-dated price resolution, volume bands, tax, guardrails,
price statistics, price history and cart revalidation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import RATE, distinct_lines, half_up, money, ratio, top_category, ts
from martflow.functions.events import domain_events, is_object, vnum, vtext


def valid_at(t: Column) -> Column:
    """Active price versions whose ``[effective_from, effective_to)`` holds ``t``."""
    return (
        F.col("is_active")
        & (F.col("effective_from") <= t)
        & (F.col("effective_to").isNull() | (t < F.col("effective_to")))
    )


def effective_price() -> Column:
    """The lower of base and sale price; a missing sale price is ignored."""
    return F.least("base_price", "sale_price")


def latest_version_order() -> Column:
    """Among valid versions: the latest ``effective_from``, then the highest ``price_id``."""
    return F.struct((-F.unix_micros("effective_from")).alias("f"), (-F.col("price_id")).alias("p"))


def resolve_prices(orders: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """The price in force for each order line at order time, in the order's currency.

    Fallback levels: 1 same SKU and warehouse, 2 same SKU global, 3 same
    product and warehouse, 4 same product global.  Lines meet candidate
    versions through two equi-joins (on SKU and on product), never a range
    join without a key; the best candidate per line is one ``min_by``.
    """
    ln = distinct_lines(lines).join(orders.select("order_id", "created_at", "currency"), "order_id")
    pv = prices.select(
        "price_id",
        F.col("product_id").alias("p_product_id"),
        F.col("sku").alias("p_sku"),
        F.col("warehouse_id").alias("p_warehouse_id"),
        F.col("currency").alias("p_currency"),
        "base_price",
        "sale_price",
        "effective_from",
        "effective_to",
        "is_active",
    )
    keep = ["item_id", "price_id", "level", "resolved", "effective_from"]

    def candidates(key_cond: Column, level_wh: int, level_global: int) -> DataFrame:
        j = ln.join(pv, key_cond & (F.col("currency") == F.col("p_currency")))
        j = j.filter(valid_at(F.col("created_at")))
        level = (
            F.when(F.col("p_warehouse_id") == F.col("warehouse_id"), level_wh)
            .when(F.col("p_warehouse_id").isNull(), level_global)
        )
        return (
            j.withColumn("level", level)
            .filter(F.col("level").isNotNull())
            .withColumn("resolved", F.coalesce("sale_price", "base_price"))
            .select(*keep)
        )

    by_sku = candidates(F.col("sku") == F.col("p_sku"), 1, 2)
    by_product = candidates(F.col("product_id") == F.col("p_product_id"), 3, 4)
    best = (
        by_sku.unionByName(by_product)
        .groupBy("item_id")
        .agg(
            F.min_by(
                F.struct("level", "price_id", "resolved"),
                F.struct("level", (-F.unix_micros("effective_from")).alias("f"), (-F.col("price_id")).alias("p")),
            ).alias("b")
        )
    )
    return (
        ln.select("item_id", "unit_price")
        .join(best, "item_id", "left")
        .select(
            "item_id",
            F.col("b.level").cast("int").alias("level"),
            F.col("b.price_id").alias("price_id"),
            money("b.resolved").alias("resolved_price"),
            "unit_price",
            (F.col("b.resolved").isNotNull() & (F.col("b.resolved") != F.col("unit_price"))).alias("differs"),
        )
    )


# Quantity bands: (lowest quantity of the band, share of the unit price paid).
VOLUME_BANDS = ((1, 1.00), (10, 0.90), (50, 0.80))


def volume_price(lines: DataFrame, bands=VOLUME_BANDS) -> DataFrame:
    """Reprice each line by the band its quantity reaches; below 1 gets band 0."""
    band = F.lit(0)
    factor = F.lit(None).cast("decimal(5,4)")
    for i, (lo, share) in enumerate(bands, 1):
        hit = F.col("quantity") >= lo
        band = F.when(hit, i).otherwise(band)
        factor = F.when(hit, F.lit(share).cast("decimal(5,4)")).otherwise(factor)
    unit = money(half_up(F.col("unit_price") * factor))
    return distinct_lines(lines).select(
        "item_id",
        "quantity",
        band.cast("int").alias("band"),
        unit.alias("volume_unit_price"),
        money(unit * F.col("quantity")).alias("volume_total"),
    )


# Default tax rules: (country, top-level category or None for all, rate).
DEFAULT_TAX_RULES = (
    ("VN", None, 0.10),
    ("VN", "Electronics", 0.05),
    ("SG", None, 0.09),
    ("TH", None, 0.07),
)


def tax_rate(country: Column, category: Column, rules=DEFAULT_TAX_RULES) -> Column:
    """Sum of the rates of all matching rules; a rule without a category matches all."""
    total = F.lit(0).cast(RATE)
    for c, cat, rate in rules:
        hit = country == F.lit(c)
        if cat is not None:
            hit = hit & (category == F.lit(cat))
        total = total + F.when(hit, F.lit(rate).cast(RATE)).otherwise(F.lit(0).cast(RATE))
    return total.cast(RATE)


def compute_tax(orders: DataFrame, lines: DataFrame, products: DataFrame, rules=DEFAULT_TAX_RULES) -> DataFrame:
    """Each line's tax from rules on shipping country and top-level category,
    rates added and applied once, compared with the stored tax."""
    j = (
        distinct_lines(lines)
        .join(orders.select("order_id", "shipping_country"), "order_id")
        .join(products.select("product_id", top_category().alias("category")), "product_id", "left")
    )
    rate = tax_rate(F.col("shipping_country"), F.col("category"), rules)
    taxable = F.col("total_price") - F.col("discount_amount")
    tax = money(half_up(taxable * rate))
    return j.select(
        "item_id",
        rate.alias("tax_rate"),
        money(taxable).alias("taxable"),
        tax.alias("tax"),
        money("tax_amount").alias("stored_tax"),
        (tax != F.col("tax_amount")).alias("differs"),
    )


def price_guardrails(prices: DataFrame, as_of, min_margin: float = 0.10) -> DataFrame:
    """Valid price versions below cost, below a minimum margin, or with a sale price above base."""
    p = prices.filter(valid_at(ts(as_of))).withColumn("eff", effective_price())
    cost = F.col("cost_price")
    margin = F.try_divide((F.col("eff") - cost).cast("double"), F.col("eff").cast("double"))
    issues = F.array_compact(
        F.array(
            F.when(cost.isNotNull() & (F.col("eff") < cost), F.lit("below_cost")),
            F.when(cost.isNotNull() & (F.col("eff") >= cost) & (margin < min_margin), F.lit("low_margin")),
            F.when(F.col("sale_price") > F.col("base_price"), F.lit("sale_above_base")),
        )
    )
    return p.select(
        "price_id",
        "product_id",
        F.explode(issues).alias("issue"),
        money("eff").alias("effective_price"),
        money("cost_price").alias("cost_price"),
    )


def global_price_at(prices: DataFrame, as_of, currency: str | None = None) -> DataFrame:
    """Each product's global (warehouse-less) version in force at ``as_of``."""
    p = prices.filter(F.col("warehouse_id").isNull() & valid_at(ts(as_of)))
    if currency:
        p = p.filter(F.col("currency") == currency)
    return p.groupBy("product_id").agg(
        F.min_by(
            F.struct("price_id", "currency", "base_price", "sale_price"), latest_version_order()
        ).alias("v")
    ).select(
        "product_id",
        F.col("v.price_id").alias("price_id"),
        F.col("v.currency").alias("currency"),
        F.col("v.base_price").alias("base_price"),
        F.col("v.sale_price").alias("sale_price"),
    )


def is_live(as_of_col: Column) -> Column:
    """Active (status ``active`` in any case, trimmed) and not deleted at the time."""
    return (F.lower(F.trim("status")) == "active") & (
        F.col("deleted_at").isNull() | (F.col("deleted_at") > as_of_col)
    )


def price_stats(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Priced products and their mean, lowest and highest effective price per category and currency."""
    live = products.filter(is_live(ts(as_of)) & F.col("category_id").isNotNull()).select("product_id", "category_id")
    p = global_price_at(prices, as_of).withColumn("eff", effective_price())
    return (
        live.join(p, "product_id")
        .groupBy("category_id", "currency")
        .agg(
            F.count("*").alias("products"),
            F.avg(F.col("eff").cast("double")).alias("mean_price"),
            F.min("eff").alias("min_price"),
            F.max("eff").alias("max_price"),
        )
        .select(
            "category_id",
            "currency",
            F.col("products").cast("long"),
            "mean_price",
            money("min_price").alias("min_price"),
            money("max_price").alias("max_price"),
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Validity intervals and percentage changes from price update events (a type-2 history)."""
    ev = domain_events(events, ("price.updated",))
    v = F.col("v")
    rows = ev.filter(is_object(v)).select(
        "event_id",
        vtext(v, "product_id").alias("product_id"),
        vtext(v, "warehouse_id").alias("warehouse_id"),
        vtext(v, "price_type").alias("price_type"),
        F.col("event_time").alias("valid_from"),
        "sequence_number",
        money(half_up(vnum(v, "price"))).alias("price"),
    ).filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    w = Window.partitionBy("product_id", "warehouse_id", "price_type").orderBy(
        "valid_from", F.col("sequence_number").asc_nulls_last(), F.col("event_id").asc_nulls_last()
    )
    prev = F.lag("price").over(w)
    return rows.select(
        "event_id",
        "product_id",
        "warehouse_id",
        "price_type",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "price",
        prev.alias("previous_price"),
        (ratio(F.col("price") - prev, prev) * 100.0).alias("change_pct"),
    )


def revalidate_carts(events: DataFrame, products: DataFrame, prices: DataFrame, stock: DataFrame, as_of) -> DataFrame:
    """Open cart items rechecked against the current price, stock and product status."""
    now = ts(as_of)
    ev = domain_events(events, ("cart.item_added",)).filter(F.col("event_time") <= now)
    v = F.col("v")
    items = ev.filter(is_object(v)).select(
        vtext(v, "cart_id").alias("cart_id"),
        vtext(v, "product_id").alias("product_id"),
        F.coalesce(vnum(v, "quantity", "long"), F.lit(0)).alias("qty"),
        vnum(v, "price").alias("price"),
        "event_time",
        "event_id",
    ).filter(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull())
    cart = items.groupBy("cart_id", "product_id").agg(
        F.sum("qty").alias("quantity"),
        F.max_by("price", F.struct("event_time", F.col("event_id").isNotNull(), "event_id")).alias("cart_price"),
    )
    cur = global_price_at(prices, as_of, "VND").select(
        F.col("product_id").cast("string").alias("product_id"),
        F.coalesce("sale_price", "base_price").alias("current_price"),
    )
    avail = stock.groupBy(F.col("product_id").cast("string").alias("product_id")).agg(
        F.sum(F.col("quantity_available") - F.col("quantity_reserved")).alias("available")
    )
    prod = products.select(
        F.col("product_id").cast("string").alias("product_id"),
        (F.col("deleted_at").isNull() & (F.lower(F.trim("status")) == "active")).alias("sellable"),
    )
    j = cart.join(cur, "product_id", "left").join(avail, "product_id", "left").join(prod, "product_id", "left")
    return j.select(
        "cart_id",
        "product_id",
        F.col("quantity").cast("long"),
        money(half_up("cart_price")).alias("cart_price"),
        money("current_price").alias("current_price"),
        (F.col("current_price").isNotNull() & ~F.col("current_price").eqNullSafe(half_up("cart_price"))).alias(
            "price_changed"
        ),
        (F.coalesce("available", F.lit(0)) < F.col("quantity")).alias("short_of_stock"),
        (~F.coalesce("sellable", F.lit(False))).alias("discontinued"),
    )


RULE_TYPE = (
    "struct<name:string,priority:int,kind:string,value:double,category:string,brand:string,"
    "starts:timestamp,ends:timestamp,stop:boolean,max_discount:double>"
)


def rules_literal(rules) -> Column:
    """Price rules (dicts) as one array literal, sorted by priority.

    Rules are configuration: their number is fixed by whoever writes them,
    not by the data, so they travel inside the expression.
    """
    items = []
    for r in sorted(rules, key=lambda r: (r.get("priority", 0), r["name"])):
        items.append(
            F.struct(
                F.lit(r["name"]).alias("name"),
                F.lit(int(r.get("priority", 0))).alias("priority"),
                F.lit(r["kind"]).alias("kind"),
                F.lit(float(r["value"])).alias("value"),
                F.lit(r.get("category")).cast("string").alias("category"),
                F.lit(r.get("brand")).cast("string").alias("brand"),
                (ts(r["starts"]) if r.get("starts") else F.lit(None).cast("timestamp")).alias("starts"),
                (ts(r["ends"]) if r.get("ends") else F.lit(None).cast("timestamp")).alias("ends"),
                F.lit(bool(r.get("stop", False))).alias("stop"),
                F.lit(r.get("max_discount")).cast("double").alias("max_discount"),
            )
        )
    return F.array(*items).cast(f"array<{RULE_TYPE}>") if items else F.array().cast(f"array<{RULE_TYPE}>")


def apply_rules(price: Column, rules: Column) -> Column:
    """Apply rules in order to a price: ``percent`` takes ``value`` percent
    off, ``fixed`` takes ``value`` off, ``markup`` adds ``value`` percent; a
    rule's cut is capped at ``max_discount``; a rule with ``stop`` ends the
    chain.  Returns ``struct(price, applied)``; the price never goes below 0."""
    init = F.struct(price.cast("double").alias("price"), F.lit(False).alias("stopped"), F.array().cast("array<string>").alias("applied"))

    def step(acc, r):
        p = acc["price"]
        cut = (
            F.when(r["kind"] == "percent", p * r["value"] / 100.0)
            .when(r["kind"] == "fixed", r["value"])
            .when(r["kind"] == "markup", -p * r["value"] / 100.0)
            .otherwise(F.lit(0.0))
        )
        cut = F.when(r["max_discount"].isNotNull() & (cut > r["max_discount"]), r["max_discount"]).otherwise(cut)
        new = F.struct(
            F.greatest(p - cut, F.lit(0.0)).alias("price"), r["stop"].alias("stopped"), F.array_append(acc["applied"], r["name"]).alias("applied")
        )
        return F.when(acc["stopped"], acc).otherwise(new)

    out = F.aggregate(rules, init, step)
    return F.struct(out["price"].alias("price"), out["applied"].alias("applied"))


def catalog_price_index(products: DataFrame, prices: DataFrame, as_of, rules, currency: str | None = None) -> DataFrame:
    """Each live product's promoted price at ``as_of`` from catalog rules.

    The product's global price version in force is the start; rules in force
    at ``as_of`` whose category (top level) and brand match, or are open,
    apply in priority order.  One row per product and currency, a map-only
    step after the price lookup's single aggregate.
    """
    t = ts(as_of)
    base = global_price_at(prices, as_of, currency)
    p = products.filter(is_live(t)).select("product_id", top_category().alias("category"), "brand")
    j = p.join(base, "product_id")
    matching = F.filter(
        rules_literal(rules),
        lambda r: (r["starts"].isNull() | (r["starts"] <= t))
        & (r["ends"].isNull() | (r["ends"] > t))
        & (r["category"].isNull() | (r["category"] == F.col("category")))
        & (r["brand"].isNull() | (r["brand"] == F.col("brand"))),
    )
    start = effective_price()
    res = apply_rules(start, matching)
    return j.select(
        "product_id",
        "currency",
        money(start).alias("price"),
        money(res["price"]).alias("promoted_price"),
        money(start - res["price"]).alias("discount"),
        res["applied"].alias("applied_rules"),
    )


# Stock bands by units free to sell, lowest first: (upper bound, percent change).
STOCK_BANDS = ((5, 5.0), (20, 0.0), (200, -5.0))
OVERSTOCK_CHANGE = -10.0
# Demand bands by the share of stock already reserved: (lower bound, percent change), highest first.
DEMAND_BANDS = ((0.5, 8.0), (0.2, 3.0))


def dynamic_prices(
    prices: DataFrame,
    stock: DataFrame,
    as_of,
    rules=(),
    stock_bands=STOCK_BANDS,
    overstock_change: float = OVERSTOCK_CHANGE,
    demand_bands=DEMAND_BANDS,
    floor_at_cost: bool = True,
) -> DataFrame:
    """Prices adjusted by stock and demand bands, then by rules in priority order.

    Free units (available less reserved, over all warehouses) pick a stock
    band; the reserved share of stock picks a demand band; both changes are
    percentages of the current price.  Rules (see :func:`apply_rules`) then
    run in priority order.  With ``floor_at_cost`` no price goes below the
    version's cost price.  Stock is reduced to one row per product before the
    join with the price versions.
    """
    base = global_price_at_with_cost(prices, as_of)
    s = stock.groupBy("product_id").agg(
        F.sum(F.coalesce("quantity_available", F.lit(0))).alias("available"),
        F.sum(F.coalesce("quantity_reserved", F.lit(0))).alias("reserved"),
    )
    j = base.join(s, "product_id", "left")
    free = F.coalesce(F.col("available"), F.lit(0)) - F.coalesce(F.col("reserved"), F.lit(0))
    stock_change = F.lit(float(overstock_change))
    for upper, change in reversed(stock_bands):
        stock_change = F.when(free < upper, F.lit(float(change))).otherwise(stock_change)
    share = ratio("reserved", "available")
    demand_change = F.lit(0.0)
    for lower, change in reversed(demand_bands):
        demand_change = F.when(share >= lower, F.lit(float(change))).otherwise(demand_change)
    start = effective_price().cast("double")
    banded = start * (1.0 + (stock_change + demand_change) / 100.0)
    res = apply_rules(banded, rules_literal(rules))
    final = res["price"]
    if floor_at_cost:
        final = F.when(F.col("cost_price").isNotNull(), F.greatest(final, F.col("cost_price").cast("double"))).otherwise(final)
    return j.select(
        "product_id",
        "currency",
        money(start).alias("price"),
        free.cast("long").alias("free_units"),
        stock_change.alias("stock_change_pct"),
        demand_change.alias("demand_change_pct"),
        money(banded).alias("banded_price"),
        res["applied"].alias("applied_rules"),
        money(final).alias("new_price"),
    )


def global_price_at_with_cost(prices: DataFrame, as_of) -> DataFrame:
    """Each product's global version in force at ``as_of`` per currency, with its cost price."""
    p = prices.filter(F.col("warehouse_id").isNull() & valid_at(ts(as_of)))
    return p.groupBy("product_id", "currency").agg(
        F.min_by(F.struct("base_price", "sale_price", "cost_price"), latest_version_order()).alias("v")
    ).select("product_id", "currency", "v.*")
