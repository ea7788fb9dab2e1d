"""Id map extension keeps issued ids and adds one id per new key."""

from martflow.operators import migration as op


def test_extend_keeps_issued_ids_and_adds_new(spark):
    id_map = spark.createDataFrame([("order", 1, "kept-1"), ("customer", 7, "kept-7")], op.ID_MAP_SCHEMA)
    orders = spark.createDataFrame(
        [(1, 7), (2, 7), (2, 7), (3, None)],  # a repeated row and a guest order without a customer
        "order_id long, customer_id long",
    )
    extended = op.extend_id_map(id_map, {"order": orders.select("order_id"), "customer": orders.select("customer_id")})
    got = {(r.entity, r.legacy_id): r.stable_id for r in extended.collect()}
    assert len(got) == extended.count() == 4
    assert got[("order", 1)] == "kept-1" and got[("customer", 7)] == "kept-7"
    assert got[("order", 2)] != got[("order", 3)]
    assert all(len(v) == 36 for k, v in got.items() if k in {("order", 2), ("order", 3)})
    remapped = op.remap(orders, extended, {"order_id": "order", "customer_id": "customer"})
    assert remapped.columns == ["order_id_uid", "customer_id_uid"]
    rows = sorted((r.order_id_uid, r.customer_id_uid) for r in remapped.collect())
    assert len(rows) == 4
    assert ("kept-1", "kept-7") in rows
    assert (got[("order", 3)], None) in rows
