"""Offers on single units against trying every split of a cart, and discount kinds on built carts."""

import random
from itertools import combinations

from martflow.operators import carts as op

PROMOTION = (
    "promotion_id long, kind string, discount_value decimal(18,2), tiers array<struct<threshold: long, percent: int>>, "
    "buy_quantity int, get_quantity int, maximum_discount decimal(18,2)"
)
LINE = "cart_id long, product_id long, quantity int, unit_price decimal(18,2)"


def money_rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema.replace("decimal(18,2)", "double")).selectExpr(
        *[f"CAST({f.split()[0]} AS {f.split()[1]}) AS {f.split()[0]}" for f in schema.split(", ") if "<" not in f and ">" not in f]
    )


def best_split(units, buy, get, x, y):
    """Worth of the units got: as many times as possible, then the cheapest."""
    can_get = [i for i, (p, _) in enumerate(units) if p in get]
    for times in range(len(units) // (x + y), 0, -1):
        worths = [
            sum(units[i][1] for i in got)
            for got in combinations(can_get, times * y)
            if sum(p in buy for i, (p, _) in enumerate(units) if i not in got) >= times * x
        ]
        if worths:
            return min(worths)
    return 0


def test_buy_x_get_y_never_uses_a_unit_twice(spark):
    rng = random.Random(5)
    lines, roles, promotions, granted, want = [], [], [], [], {}
    for cart in range(40):
        x, y = rng.randint(1, 3), rng.randint(1, 2)
        promotions.append((cart, "buy_x_get_y", 100, None, x, y, None))
        granted += [(cart, cart)] * 2
        sets = {role: {p for p in range(5) if rng.random() < 0.6} for role in ("buy", "get")}
        roles += [(cart, role, p) for role, ps in sets.items() for p in ps]
        units = []
        for product in range(5):
            quantity, price = rng.randint(0, 2), rng.randint(1, 9)
            lines.append((cart, product, quantity, price))
            units += [(product, price)] * quantity
        want[cart] = best_split(units, sets["buy"], sets["get"], x, y)
    got = op.unit_offers(
        spark.createDataFrame(granted, "cart_id long, promotion_id long"),
        money_rows(spark, [(*r[:3], float(r[3])) for r in lines], LINE),
        spark.createDataFrame(promotions, PROMOTION.replace("decimal(18,2)", "long")),
        spark.createDataFrame(roles, "promotion_id long, role string, product_id long"),
    )
    found = {r.cart_id: float(r.discount) for r in got.collect()}
    assert found == {k: v for k, v in want.items() if v}
    assert len(found) > 10


def test_discount_kinds(spark):
    promotions = [
        (1, "percentage", 10, None, None, None, 5),
        (2, "fixed", 500, None, None, None, None),
        (3, "tiered", 0, [(50, 3), (100, 7), (1000, 50)], None, None, None),
        (4, "bundle", 60, None, None, None, None),
        (5, "free_shipping", 0, None, None, None, 15),
    ]
    roles = [(1, "exclude", 8), (2, "include", 8), (4, "bundle", 7), (4, "bundle", 8)]
    got = op.promotion_discounts(
        spark.createDataFrame([(1, p) for p in range(1, 6)], "cart_id long, promotion_id long"),
        spark.createDataFrame([(1, 20)], "cart_id long, shipping_amount long"),
        money_rows(spark, [(1, 7, 2, 30.0), (1, 8, 1, 40.0), (1, 9, 0, 99.0)], LINE),
        spark.createDataFrame(promotions, PROMOTION.replace("decimal(18,2)", "long")),
        spark.createDataFrame(roles, "promotion_id long, role string, product_id long"),
    )
    assert {r.promotion_id: float(r.discount) for r in got.collect()} == {1: 5.0, 2: 40.0, 3: 7.0, 4: 10.0, 5: 15.0}
