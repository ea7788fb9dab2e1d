"""Carrier choice and warehouse reach on small built rows."""

from martflow.operators import shipping


def test_rates_respect_weight_service_country_and_least_amount(spark):
    rates = spark.createDataFrame(
        [
            (1, "a", "economy", "VN", "table_rate", None, 0, 500, 20, 5, True),
            (2, "a", "economy", "VN", "table_rate", None, 500, None, 40, 5, True),
            (3, "b", "express", "VN", "flat_rate", None, 0, 2000, 60, 1, True),
            (4, "b", "economy", "VN", "free", 100, 0, 2000, 0, 9, True),
            (5, "c", "economy", "VN", "flat_rate", None, 0, None, 1, 1, False),
        ],
        "rate_id long, carrier string, service string, country_code string, rate_kind string, min_order_amount long, "
        "weight_from_grams long, weight_to_grams long, price long, transit_days int, is_enabled boolean",
    )
    orders = spark.createDataFrame(
        [(1, "VN", "VND", 99), (2, "VN", "VND", 100), (3, "US", "USD", 500)],
        "order_id long, shipping_country string, currency string, total_amount long",
    )
    packages = spark.createDataFrame(
        [(1, 1, 7, 500, None), (2, 1, 7, 501, None), (3, 1, 7, 501, "express"), (4, 2, 7, 501, None), (5, 3, 7, 10, None), (6, 2, 7, None, None)],
        "package_id long, order_id long, warehouse_id long, weight_grams long, service string",
    )
    cheapest = {r.package_id: r.rate_id for r in shipping.rate_shop(packages, orders, rates).collect()}
    assert cheapest == {1: 1, 2: 2, 3: 3, 4: 4, 5: None, 6: 2}
    fastest = {r.package_id: r.rate_id for r in shipping.rate_shop(packages, orders, rates, "fastest").collect()}
    assert fastest == {1: 3, 2: 3, 3: 3, 4: 3, 5: None, 6: 2}


def test_coverage_finds_every_warehouse_within_the_radius(spark):
    places = [(i, 8 + i * 0.7, 105.0 + i % 3) for i in range(20)] + [(99, None, None)]
    depots = [(i, 8.5 + i * 1.9, 105.5, 2, 10, True) for i in range(8)]
    destinations = spark.createDataFrame(places, "order_id long, latitude double, longitude double")
    warehouses = spark.createDataFrame(
        depots, "warehouse_id long, latitude double, longitude double, handling_hours int, cost_per_order long, is_active boolean"
    )
    pairs = destinations.withColumnRenamed("latitude", "y").withColumnRenamed("longitude", "x").crossJoin(warehouses)
    near = pairs.filter(shipping.distance_km("y", "x", "latitude", "longitude") <= 250)
    want = {(r.order_id, r.warehouse_id) for r in near.collect()}
    got = {(r.order_id, r.warehouse_id) for r in shipping.delivery_coverage(destinations, warehouses, 250).collect()}
    assert got == want and len(got) > 20
