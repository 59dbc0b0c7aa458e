"""Changes of price versions by a new batch of lines and orders.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from marketlens.streaming.price_versions import (
    CHANGES,
    ITEMS,
    LANDED_ITEMS,
    LANDED_ORDERS,
    ORDERS,
    changed_versions,
    landed_rows,
    price_changes,
)


def test_a_batch_exchanges_only_what_it_changes(spark):
    def order(name, day, batch, customer="c"):
        return (name, customer, "shipped", dt.datetime(2018, 1, day), None, None, None, None, batch)

    def line(name, product, price, batch, seller="s"):
        return (name, 1, product, seller, None, Decimal(price), Decimal(1), batch)

    # "a" moves to an earlier day, the line of "b" turns out to be of another product, "c" gets its order late, "d" stays, "e" changes its price.
    orders = [order("a", 5, 0), order("b", 6, 0, "z"), order("d", 7, 0), order("e", 8, 0), order("a", 4, 1), order("c", 2, 1)]
    lines = [line("a", "p", 10, 0), line("b", "q", 20, 0), line("c", "p", 30, 0), line("d", "r", 40, 0), line("e", "p", 50, 0, "t")]
    lines += [line("b", "o", 21, 1), line("e", "p", 60, 1)]

    def landed(rows, schema, kept):
        rows = spark.createDataFrame(rows, StructType([*schema.fields]).add("batch_id", "long"))
        return landed_rows(rows, StructType([*kept.fields]).add("batch_id", "long"))

    tables = landed(lines, ITEMS, LANDED_ITEMS), landed(orders, ORDERS, LANDED_ORDERS)
    changes = [price_changes(*tables, batch) for batch in (0, 1)]
    found = {(bytes(r.product_id)[-1:].decode(), r.price_date.day, int(r.product_price), r.n) for r in changes[1].collect()}
    assert found == {("p", 5, 10, -1), ("p", 4, 10, 1), ("q", 6, 20, -1), ("o", 6, 21, 1), ("p", 2, 30, 1), ("p", 8, 50, -1), ("p", 8, 60, 1)}

    rows = [(*r, batch) for batch, df in enumerate(changes) for r in df.collect()]
    versions = changed_versions(spark.createDataFrame(rows, StructType([*CHANGES.fields]).add("batch_id", "long")), 1)
    got = {(r.product_id, r.product_price and int(r.product_price), r.dw_start_date and r.dw_start_date.day) for r in versions.collect()}
    assert got == {("p", 30, 2), ("p", 10, 4), ("p", 60, 8), ("o", 21, 6), ("q", None, None)}
