"""Cart totals and merged carts on built rows, and the laws of totals on the shop's carts."""

from decimal import Decimal

from martflow.operators import checkout
from martflow.plans import carts as jobs

CART = "cart_id long, customer_id long, country_code string, shipping_amount decimal(18,2)"
LINE = "cart_id long, product_id long, quantity int, unit_price decimal(18,2)"
OFF = "cart_id long, discount decimal(18,2), shipping_discount decimal(18,2)"


def D(x):
    return Decimal(str(x))


def test_discounts_are_spread_before_tax_to_the_last_cent(spark):
    carts = spark.createDataFrame([(1, 7, "VN", D(30)), (2, None, "VN", D(20)), (3, 8, "US", D(20))], CART)
    lines = spark.createDataFrame(
        [(1, 1, 1, D(100)), (1, 2, 1, D(100)), (1, 3, 1, D(100)), (2, 1, 2, D("0.01")), (3, 1, 1, D(50))], LINE
    )
    off = spark.createDataFrame([(1, D(100), D(50)), (3, D(1), None)], OFF)
    products = spark.createDataFrame(
        [(1, ["All", "Electronics"]), (2, ["All", "Books"])], "product_id long, category_path array<string>"
    )
    got = {r.cart_id: r for r in checkout.checkout_totals(carts, lines, off, products).collect()}
    # Shares of 33.33, 33.34 and 33.33; electronics are taxed at 15 percent, all else at 10.
    tax = D("10.00") + D("6.67") + D("6.67")
    assert (got[1].subtotal, got[1].discount, got[1].tax) == (300, 100, tax)
    assert (got[1].shipping_discount, got[1].total) == (30, 200 + tax)
    assert (got[2].tax, got[2].total) == (0, D("20.02"))
    assert (got[3].status, got[3].tax, got[3].total) == ("no_tax_rule", None, None)


def test_totals_of_the_shop_add_up(spark, sf_dir):
    rows = jobs.price_checkout_carts(spark, sf_dir).collect()
    carts = spark.read.parquet(f"{sf_dir}/service_records.parquet")
    filled = carts.filter("cart_lines.quantity > 0").select("cart_lines.cart_id").distinct()
    assert sorted(r.cart_id for r in rows) == sorted(r.cart_id for r in filled.collect())
    for r in rows:
        assert 0 <= r.discount <= r.subtotal and 0 <= r.shipping_discount <= r.shipping_amount
        if r.status == "ready":
            assert r.total == r.subtotal - r.discount + r.tax + r.shipping_amount - r.shipping_discount
            assert r.tax <= (r.subtotal - r.discount) * D("0.15") + 1
    assert any(r.discount for r in rows) and any(r.shipping_discount for r in rows)


def test_current_price_replaces_the_one_in_the_cart(spark):
    lines = spark.createDataFrame([(1, 1, 2, D(9)), (1, 1, 1, D(9)), (1, 2, 1, D(5)), (1, 3, 0, D(5))], LINE)
    prices = spark.createDataFrame(
        [(1, 1, None, None, "VND", D(10), D(8), "2025-01-01", None, True), (2, 1, None, None, "VND", D(7), None, "2024-01-01", None, True)],
        "price_id long, product_id long, sku string, warehouse_id long, currency string, base_price decimal(18,2), "
        "sale_price decimal(18,2), effective_from string, effective_to string, is_active boolean",
    ).selectExpr("* EXCEPT (effective_from, effective_to)", "timestamp(effective_from) effective_from", "timestamp(effective_to) effective_to")
    got = {tuple(r) for r in checkout.current_lines(lines, prices, "2025-06-01").collect()}
    assert got == {(1, 1, 3, D("8.00")), (1, 2, 1, D("5.00"))}


def test_merged_quantities_stop_at_the_limit(spark):
    carts = spark.createDataFrame([(1, None), (2, 5), (3, None)], "cart_id long, customer_id long")
    lines = spark.createDataFrame([(1, 1, 60, D(1)), (2, 1, 50, D(1)), (1, 2, 3, D(1)), (3, 2, 4, D(1)), (9, 2, 4, D(1))], LINE)
    logins = spark.createDataFrame([(1, 2)], "guest_cart_id long, cart_id long")
    got = {tuple(r) for r in checkout.merge_guest_carts(carts, lines, logins).collect()}
    assert got == {(2, 5, 1, 99, 60), (2, 5, 2, 3, 3), (3, None, 2, 4, 0)}
