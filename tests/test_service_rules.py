"""Message limits, points balances, imports, merging and picture search on small built rows."""

import datetime as dt

from martflow.functions.core import ts
from martflow.operators import exchange, loyalty, notifications


def at(text):
    return dt.datetime.fromisoformat(text)


def test_messages_are_held_back_by_the_first_rule(spark):
    requests = [
        (1, 1, "push", "restock", "A", at("2025-01-01 12:00:00")),
        (2, 1, "push", "restock", "A", at("2025-01-03 12:00:00")),
        (3, 1, "push", "restock", "A", at("2025-01-04 12:00:00")),  # 72 hours after the one sent, 24 after the one held
        (4, 1, "push", "marketing", None, at("2025-01-01 23:00:00")),
        (5, 1, "email", "marketing", None, at("2025-01-01 23:00:00")),
        *[(10 + i, 2, "push", "marketing", None, at(f"2025-01-01 1{i}:00:00")) for i in range(5)],
        (20, 3, "push", "order", None, at("2025-01-01 12:00:00")),
    ]
    schema = "request_id long, customer_id long, channel string, category string, sku string, requested_at timestamp"
    settings = spark.createDataFrame(
        [(3, ["push:order"], None, None), (2, [], 10, 11)],
        "customer_id long, opted_out array<string>, quiet_from_hour int, quiet_to_hour int",
    )
    got = notifications.throttle(spark.createDataFrame(requests, schema), settings)
    assert {r.request_id: r.decision for r in got.collect()} == {
        1: "sent", 2: "cooldown", 3: "sent", 4: "quiet_hours", 5: "sent",
        10: "quiet_hours", 11: "sent", 12: "sent", 13: "sent", 14: "daily_limit", 20: "opted_out",
    }


def test_oldest_points_are_spent_first_and_the_rest_expires(spark):
    earnings = spark.createDataFrame(
        [(1, 300, at("2022-01-01 00:00:00")), (1, 500, at("2023-06-01 00:00:00")), (2, 50, at("2024-01-01 00:00:00"))],
        "customer_id long, points long, earned_at timestamp",
    )
    redemptions = spark.createDataFrame(
        [
            (1, 9, 200, at("2023-07-01 00:00:00"), False),
            (1, 9, 99, at("2023-07-02 00:00:00"), False),  # too few
            (1, 9, 501, at("2023-07-03 00:00:00"), False),  # over half the order
            (1, 9, 100, at("2023-07-04 00:00:00"), True),  # given back
            (1, 9, 450, at("2024-07-01 00:00:00"), False),
        ],
        "customer_id long, order_id long, points long, redeemed_at timestamp, checkout_failed boolean",
    )
    orders = spark.createDataFrame([(9, "VND", 1000)], "order_id long, currency string, total_amount long")
    rows = loyalty.balances(earnings, redemptions, orders, ts("2025-01-01")).collect()
    got = {r.customer_id: (r.earned, r.spent, r.expired, r.refused, r.balance) for r in rows}
    assert got == {1: (800, 650, 100, 2, 50), 2: (50, 0, 0, 0, 50)}


def test_import_keeps_good_lines_and_names_all_errors(spark):
    rows = spark.createDataFrame(
        [
            (1, 5, " a-1 ", "Lamp", "10.50", "7"),
            (2, 5, "A-1", "Lamp 2", "11", None),
            (3, 5, "B-2", "Desk", "20", ""),
            (4, 5, None, " ", "x", "y"),
            (5, 5, "C-3", "Chair", "0", None),
        ],
        "row_id long, seller_id long, sku string, name string, price string, category_id string",
    )
    products = spark.createDataFrame(
        [(70, "A-1", 5, None)], "product_id long, sku string, seller_id long, deleted_at timestamp"
    )
    got = {r.row_id: r for r in exchange.import_products(rows, products).collect()}
    assert [got[i].outcome for i in range(1, 6)] == ["superseded", "updated", "created", "rejected", "rejected"]
    assert got[4].errors == ["sku missing", "name missing", "price malformed or missing", "category malformed"]


def test_merge_takes_the_newer_name_and_keeps_this_shops_stock(spark):
    schema = (
        "product_id long, name string, name_updated_at timestamp, brand string, brand_updated_at timestamp, "
        "stock_quantity long, list_price long, coupon_uses long"
    )
    old, new = at("2025-01-01 00:00:00"), at("2025-02-01 00:00:00")
    here = spark.createDataFrame([(1, "a", old, "b", old, 5, 10, 2), (2, "c", old, None, None, 1, 1, 0)], schema)
    there = spark.createDataFrame([(1, "A", new, "B", old, 6, 11, 3), (3, "n", old, "m", old, 4, 4, 4)], schema)
    got = {r.product_id: r for r in exchange.merge_sources(here, there).collect()}
    assert tuple(got[1])[1:] == ("A", "b", 5, 10, 5, "update", True, True)
    assert (got[2].change, got[3].change) == ("same", "insert") and len(got) == 3
