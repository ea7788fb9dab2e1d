"""Price rule chains against a plain-Python evaluation."""

import datetime as dt
from decimal import Decimal

import pytest

from martflow.operators import pricing as op

RULES = (
    {"name": "ten-off", "priority": 1, "kind": "percent", "value": 10, "category": "Electronics", "max_discount": 15},
    {"name": "brand", "priority": 2, "kind": "fixed", "value": 5, "brand": "Qorvex", "stop": True},
    {"name": "late", "priority": 3, "kind": "percent", "value": 50, "starts": "2025-08-01"},
    {"name": "all", "priority": 4, "kind": "fixed", "value": 1},
)
PRODUCTS = [
    (1, "Electronics", "Qorvex"),
    (2, "Electronics", None),
    (3, "Books", "Qorvex"),
    (4, None, None),
    (5, "Electronics", "Novaro"),
]
BASE = {1: 100.0, 2: 300.0, 3: 3.0, 4: 0.5, 5: 120.0}


def expected(pid, category, brand, as_of):
    price, applied = BASE[pid], []
    for r in sorted(RULES, key=lambda r: r["priority"]):
        if r.get("starts") and dt.datetime.fromisoformat(r["starts"]) > as_of:
            continue
        if r.get("category") not in (None, category) or r.get("brand") not in (None, brand):
            continue
        cut = price * r["value"] / 100 if r["kind"] == "percent" else r["value"]
        if r.get("max_discount") is not None:
            cut = min(cut, r["max_discount"])
        price = max(price - cut, 0.0)
        applied.append(r["name"])
        if r.get("stop"):
            break
    return round(price, 2), applied


def test_catalog_index_matches_rule_chain(spark):
    products = spark.createDataFrame(
        [(p, ["Root", c] if c else None, b, "active", None) for p, c, b in PRODUCTS],
        "product_id long, category_path array<string>, brand string, status string, deleted_at timestamp",
    )
    prices = spark.createDataFrame(
        [(10 + p, p, None, "VND", Decimal(str(v)), None, dt.datetime(2025, 1, 1), None, True) for p, v in BASE.items()]
        + [(99, 1, None, "VND", Decimal("999"), None, dt.datetime(2024, 1, 1), None, True)],  # an older version
        "price_id long, product_id long, warehouse_id long, currency string, base_price decimal(18,2), "
        "sale_price decimal(18,2), effective_from timestamp, effective_to timestamp, is_active boolean",
    )
    as_of = dt.datetime(2025, 7, 1)
    got = {r.product_id: r for r in op.catalog_price_index(products, prices, "2025-07-01", RULES).collect()}
    assert set(got) == set(BASE)
    for pid, cat, brand in PRODUCTS:
        price, applied = expected(pid, cat, brand, as_of)
        assert float(got[pid].promoted_price) == pytest.approx(price), pid
        assert got[pid].applied_rules == applied, pid
