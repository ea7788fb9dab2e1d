"""Change-feed updates of search documents: newest sequence wins, stale ignored."""

import datetime as dt
import json
from decimal import Decimal

from martflow.streaming import documents as docs_op

T0 = dt.datetime(2025, 1, 1)
ENTRY = "struct<warehouse_id:bigint,in_stock:boolean,quantity:int,effective_price:decimal(18,2)>"


def ev(eid, etype, seq, minutes, data):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, etype, seq, t, t, json.dumps(data))


def test_newest_changes_apply_and_stale_ones_do_not(spark):
    docs = spark.createDataFrame(
        [
            (1, "A", "Lamp", "Qorvex", Decimal("10.00"), "VND", True, [(1, True, 5, Decimal("10.00")), (2, True, 1, Decimal("10.00"))], None, None, {}),
            (2, "B", "Chair", "Orla", Decimal("7.00"), "VND", False, [], None, None, {}),
        ],
        f"product_id long, sku string, name string, brand string, display_price decimal(18,2), currency string, "
        f"in_stock boolean, warehouse_stock array<{ENTRY}>, product_seq long, price_seq long, stock_seqs map<bigint,bigint>",
    )
    events = spark.createDataFrame(
        [
            ev("p1", "price.updated", 5, 1, {"product_id": "1", "price": 20.0, "currency": "VND", "warehouse_id": None}),
            ev("p2", "price.updated", 3, 9, {"product_id": "1", "price": 99.0, "currency": "VND", "warehouse_id": None}),  # stale
            ev("p3", "price.updated", 6, 2, {"product_id": "1", "price": 5.0, "currency": "VND", "warehouse_id": "1"}),  # warehouse price
            ev("s1", "stock.updated", 2, 1, {"sku": "A", "warehouse_id": "1", "quantity": 0}),
            ev("s1", "stock.updated", 2, 1, {"sku": "A", "warehouse_id": "1", "quantity": 0}),  # repeated delivery
            ev("s2", "stock.updated", None, 3, {"sku": "A", "warehouse_id": "2", "quantity": 0}),  # no sequence number
            ev("d1", "product.deleted", 1, 1, {"product_id": "2"}),
            ev("u1", "product.updated", 4, 1, {"product_id": "1", "name": "Desk Lamp", "status": "active"}),
        ],
        "event_id string, event_type string, sequence_number long, event_time timestamp, received_at timestamp, data string",
    )
    product, price, stock = docs_op.changes(events)
    got = {r.product_id: r for r in docs_op.apply_changes(docs, product, price, stock).collect()}
    assert set(got) == {1}
    d = got[1]
    assert d.display_price == Decimal("20.00") and d.price_seq == 5
    assert d.name == "Desk Lamp" and d.brand == "Qorvex" and d.product_seq == 4
    assert [(e.warehouse_id, e.in_stock, e.quantity) for e in d.warehouse_stock] == [(1, False, 0), (2, True, 1)]
    assert d.stock_seqs == {1: 2} and d.in_stock
    again = docs_op.apply_changes(
        docs_op.apply_changes(docs, product, price, stock), product, price, stock
    ).collect()
    assert [(r.display_price, r.name, r.stock_seqs) for r in again] == [(d.display_price, d.name, d.stock_seqs)]
