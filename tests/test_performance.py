"""Seller, cohort and delivery-time reports on hand-built rows."""

import datetime as dt
from decimal import Decimal

from marketlens.plans.performance import customer_cohorts, delivery_time_by_state, seller_performance


def at(text):
    return dt.datetime.fromisoformat(text)


ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"


def test_seller_performance(spark):
    items = spark.createDataFrame(
        [
            ("o1", "s1", Decimal("10.00"), Decimal("1.00")),
            ("o1", "s1", Decimal("10.00"), None),
            ("o2", "s1", Decimal("5.50"), Decimal("2.00")),
            ("o2", None, Decimal("1.00"), None),
            ("o9", "s2", Decimal("3.00"), Decimal("0.00")),
        ],
        "order_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)",
    )
    orders = spark.createDataFrame(
        [
            ("o1", "c1", at("2018-01-01"), at("2018-01-09"), at("2018-01-05")),
            ("o2", "c2", at("2018-01-01"), at("2018-01-03"), at("2018-01-05")),
        ],
        ORDERS,
    )
    got = {r.seller_id: tuple(r)[1:] for r in seller_performance(items, orders).collect()}
    assert got == {
        "s1": (3, Decimal("25.50"), Decimal("3.00"), 0.5),
        None: (1, Decimal("1.00"), Decimal("0.00"), 0.0),
        "s2": (1, Decimal("3.00"), Decimal("0.00"), None),
    }


def test_customer_cohorts_list_months_without_purchases(spark):
    spend = spark.createDataFrame(
        [("a", at("2018-01-31")), ("a", at("2018-03-01")), ("a", at("2018-03-02")), ("b", at("2018-01-02")), ("c", at("2018-03-05")), (None, at("2018-05-01"))],
        "customer_unique_id string, order_purchase_timestamp timestamp_ntz",
    )
    january, february, march = (dt.date(2018, m, 1) for m in (1, 2, 3))
    got = {tuple(r) for r in customer_cohorts(spend).collect()}
    assert got == {(january, january, 2, 2), (january, february, 2, 0), (january, march, 2, 1), (march, march, 1, 1)}


def test_delivery_time_by_state(spark):
    orders = spark.createDataFrame(
        [(f"o{d}", "c1" if d < 9 else "c9", at("2018-01-05T23:00"), at("2018-01-05") + dt.timedelta(days=d), None) for d in (-1, 1, 2, 4, 9)]
        + [("open", "c1", at("2018-01-05"), None, None)],
        ORDERS,
    )
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    got = {r.customer_state: tuple(r)[1:] for r in delivery_time_by_state(orders, customers).collect()}
    assert got["SP"][:2] == (4, 1.5) and abs(got["SP"][2] - 3.4) < 1e-9 and got[None] == (1, 9.0, 9.0)
