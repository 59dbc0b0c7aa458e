"""Hand-built micro tables (ids like c1, o1, p1 are made up for the test) with expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import dashboard, reports, warehouse
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.sources.tables import table_path

T = dt.datetime.fromisoformat
D = dt.date.fromisoformat
M = Decimal


def _rows(table, header, data):
    cols = [f.name for f in SOURCE_SCHEMAS[table].fields]
    return [tuple(dict(zip(header, r)).get(c) for c in cols) for r in data]


MICRO = {
    "raw_customers": _rows(
        "raw_customers",
        ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
        [("c1", "u1", " Sao Paulo ", "sp"), ("c2", "u1", "Rio", "RJ"), ("c3", "u2", "Rio", "RJ"), ("c3", "u2", "Rio", "RJ"),
         ("c4", "u3", "Belem", "PA"), ("c5", "u4", "Natal", "RN"), ("c6", "u5", "Santos", "SP"), ("c7", "u6", "Santos", "SP"),
         ("c8", "u1", "Rio", "RJ"), (None, "u7", "Natal", "RN")],
    ),
    "raw_products": _rows(
        "raw_products",
        ["product_id", "product_category_name", "product_weight_g", "product_length_cm"],
        [("p1", " Toys ", 500, 10), ("p2", None, 0, -1), ("p3", "books", 300, 20)],
    ),
    "raw_orders": _rows(
        "raw_orders",
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
         "order_delivered_customer_date", "order_estimated_delivery_date"],
        [("o1", "c1", "delivered", T("2017-01-01 23:00:00"), T("2017-01-02 01:00:00"), T("2017-01-10 09:00:00"), T("2017-01-10 00:00:00")),
         ("o2", "c2", "delivered", T("2017-03-01 10:30:00"), None, T("2017-03-05 12:00:00"), T("2017-03-20 00:00:00")),
         ("o3", "c3", "delivered", T("2017-03-01 15:00:00"), T("2017-03-01 16:00:00"), T("2017-03-20 00:00:00"), T("2017-03-20 00:00:00")),
         ("o4", "c4", "shipped", T("2017-04-10 10:00:00"), None, None, T("2017-04-30 00:00:00")),
         ("o5", "c5", "canceled", T("2017-05-01 09:00:00"), None, None, None),
         ("o6", "c6", "processing", T("2017-06-01 20:00:00"), None, None, None),
         ("o7", "c7", "processing", T("2017-07-01 08:00:00"), None, None, None),
         ("o8", "c8", "canceled", T("2017-04-15 15:00:00"), None, None, None),
         ("o9", "c1", "delivered", None, None, None, None)],
    ),
    "raw_order_items": _rows(
        "raw_order_items",
        ["order_id", "order_item_id", "product_id", "price", "freight_value"],
        [("o1", 1, "p1", M("10.00"), M("2.00")), ("o1", 2, "p2", M("20.00"), M("3.00")), ("o2", 1, "p1", M("12.00"), M("2.00")),
         ("o3", 1, "p1", M("15.00"), M("2.00")), ("o3", 1, "p1", M("15.00"), M("2.00")), ("o4", 1, "p1", M("15.00"), M("4.00")),
         ("o4", 2, "p9", M("7.00"), M("1.00")), ("o4", 3, "p2", M("0.00"), M("1.00")), ("o5", 1, "p1", M("10.00"), M("2.00")),
         ("o8", 1, "p2", M("20.00"), M("3.00"))],
    ),
    "raw_order_payments": _rows(
        "raw_order_payments",
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        [("o1", 1, "credit_card", 1, M("30.00")), ("o1", 2, "voucher", 1, M("5.00")), ("o2", 1, "boleto", 1, M("14.00")),
         ("o2", 1, "boleto", 1, M("14.00")), ("o3", 1, "credit_card", 2, M("17.00")), ("o3", 2, "voucher", 1, M("-1.00")),
         ("o4", 2, "voucher", 1, M("27.00")), ("o5", 1, "credit_card", 1, M("12.00")), ("o6", 1, "voucher", 1, M("0.00")),
         ("o8", 1, "credit_card", 1, M("23.00"))],
    ),
}


@pytest.fixture(scope="module")
def micro(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("micro"))
    for table, rows in MICRO.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(table_path(root, table))
    return root


def test_dim_product(spark, micro, scratch):
    got = [
        (r.product_key, r.product_id, r.product_category_name, r.product_price, r.dw_start_date, r.dw_end_date)
        for r in warehouse.dim_product_build(spark, micro, scratch).orderBy("product_key").collect()
    ]
    end = D("9999-12-31")
    assert got == [
        (1, "p1", "toys", 10.0, D("2017-01-01"), D("2017-02-28")),
        (2, "p1", "toys", 12.0, D("2017-03-01"), D("2017-02-28")),
        (3, "p1", "toys", 15.0, D("2017-03-01"), D("2017-04-30")),
        (4, "p1", "toys", 10.0, D("2017-05-01"), end),
        (5, "p2", "unknown", 20.0, D("2017-01-01"), end),
        (6, "p9", None, 7.0, D("2017-04-10"), end),
    ]


def test_dim_customer(spark, micro, scratch):
    got = [
        (r.cust_key, r.customer_unique_id, r.customer_city, r.customer_state, r.recency, r.frequency, r.monetary, r.RFM_SCORE, r.Segment)
        for r in warehouse.dim_customer_build(spark, micro, scratch).orderBy("cust_key").collect()
    ]
    assert got == [
        (1, "u1", "sao paulo", "SP", 122, 2, 49.0, "433", "Potential Loyalists"),
        (2, "u2", "rio", "RJ", 122, 1, 17.0, "311", "Others"),
        (3, "u3", "belem", "PA", 82, 1, 27.0, "522", "Potential Loyalists"),
    ]


def test_fact_sales(spark, micro, scratch):
    got = [
        (r.sales_key, r.order_id, r.cust_key, r.product_key, r.price, r.payment_value)
        for r in warehouse.fact_sales_build(spark, micro, scratch).orderBy("sales_key").collect()
    ]
    assert got == [
        (1, "o1", 1, 1, 10.0, 30.0),
        (2, "o1", 1, 5, 20.0, 30.0),
        (3, "o2", 1, 3, 12.0, 14.0),
        (4, "o3", 2, 3, 15.0, 17.0),
        (5, "o4", 3, 3, 15.0, None),
        (6, "o4", 3, 6, 7.0, None),
        (7, "o8", 1, 5, 20.0, 23.0),
    ]


def test_reports(spark, micro):
    assert reports.total_customers_job(spark, micro).collect()[0][0] == 3
    assert reports.total_orders_job(spark, micro).collect()[0][0] == 5
    assert reports.avg_orders_per_customer_job(spark, micro).collect()[0][0] == 1.67
    assert [tuple(r) for r in reports.top_states_job(spark, micro).collect()] == [("PA", 1), ("RJ", 1), ("SP", 1)]
    assert [tuple(r) for r in reports.quarterly_orders_job(spark, micro).collect()] == [("2017-Q1", 3), ("2017-Q2", 2)]
    assert [tuple(r) for r in reports.top_categories_job(spark, micro).collect()] == [("toys", 4), ("unknown", 2)]
    assert [tuple(r) for r in reports.busiest_hours_job(spark, micro).collect()] == [(10, 2), (15, 2), (23, 1)]
    assert [tuple(r) for r in reports.status_breakdown_job(spark, micro).collect()] == [
        ("delivered", 3), ("canceled", 1), ("shipped", 1)
    ]
    revenue = dashboard.total_revenue_job(spark, micro).collect()[0]
    assert (revenue.revenue, revenue.fact_payment_sum) == (116.0, 114.0)
