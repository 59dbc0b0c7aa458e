"""Changes of a day's orders and revenue by a new batch.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from marketlens.streaming.daily_revenue import ORDERS, PAYMENTS, day_changes, summed_days


def test_a_batch_changes_only_the_days_of_its_orders(spark):
    first, moved = dt.datetime(2018, 1, 5, 12), dt.datetime(2018, 1, 4, 9)

    def order(name, bought, batch):
        return (name, "c1", "shipped", bought, None, None, None, None, batch)

    orders = [order("a", first, 0), order("b", first, 0), order("a", moved, 1), order(None, first, 1), order("late", first, 2)]
    payments = [("a", 1, "card", 1, 5, 0), ("b", 1, "card", 1, 7, 0), ("b", 1, "card", 1, 7, 1), ("a", 2, "card", 1, 2, 1), ("early", 1, "card", 1, 9, 1)]
    payments = [(*r[:4], Decimal(r[4]), r[5]) for r in payments]
    landed = [
        spark.createDataFrame(rows, StructType([*schema.fields]).add("batch_id", "long"))
        for rows, schema in ((orders, ORDERS), (payments, PAYMENTS))
    ]
    changes = day_changes(*landed, 1)
    found = {r.purchase_date.day: (r.orders, r.revenue) for r in changes.collect()}
    # "a" moves to the day before with both payments; the copy for "b" changes nothing.
    assert found == {5: (-1, Decimal(-5)), 4: (1, Decimal(7))}
    total = summed_days(day_changes(*landed, 0).unionByName(changes))
    assert {r.purchase_date.day: (r.orders, r.revenue) for r in total.collect()} == {5: (1, Decimal(7)), 4: (1, Decimal(7))}
